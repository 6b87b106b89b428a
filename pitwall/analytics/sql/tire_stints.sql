-- uses: stint_laps
SELECT race_year, race_round, session, driver, stint_no, tire_compound, min(lap_number) AS first_lap,
       max(lap_number) AS last_lap, count(*) AS laps, avg(lap_time_ms) AS avg_lap_time_ms,
           min(lap_time_ms) AS fastest_lap_ms
FROM stint_laps GROUP BY ALL
