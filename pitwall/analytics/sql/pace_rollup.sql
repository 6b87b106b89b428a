SELECT CASE grouping(race_year, race_round, session) WHEN 0 THEN 'session' WHEN 1 THEN 'race' WHEN 3 THEN 'season'
            ELSE 'all' END AS grain,
       race_year, race_round, session, count(*) AS laps, count(DISTINCT driver) AS drivers,
       avg(lap_time_ms) AS avg_lap_time_ms, min(lap_time_ms) AS fastest_lap_ms
FROM lap_times GROUP BY ROLLUP (race_year, race_round, session)
