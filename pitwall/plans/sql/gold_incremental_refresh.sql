-- uses: silver_lap_times
SELECT race_year, race_round, session, driver, avg(lap_time_ms) AS avg_lap_time_ms, min(lap_time_ms) AS fastest_lap_ms,
       stddev_samp(lap_time_ms) AS lap_std_dev_ms, count(*) AS laps_completed,
       sum(count(added)) OVER (PARTITION BY race_year, race_round, session) > 0 AS refreshed
FROM (
    SELECT * FROM lap_times
    UNION ALL BY NAME SELECT *, true AS added FROM silver_lap_times ANTI JOIN lap_times USING (record_id)
)
GROUP BY race_year, race_round, session, driver
