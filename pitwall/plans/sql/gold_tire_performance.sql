SELECT race_year, race_round, session, tire_compound, avg(lap_time_ms) AS avg_lap_time_ms, count(*) AS laps_run
FROM lap_times GROUP BY ALL
