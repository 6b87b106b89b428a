-- The driver pace table of the silver laps in $rows.
SELECT race_year, race_round, session, driver, avg(lap_time_ms) AS avg_lap_time_ms, min(lap_time_ms) AS fastest_lap_ms,
       stddev_samp(lap_time_ms) AS lap_std_dev_ms, count(*) AS laps_completed
FROM $rows GROUP BY ALL
