-- uses: published_laps
SELECT race_year, race_round, session, driver, avg(lap_time_ms) AS avg_lap_time_ms, min(lap_time_ms) AS fastest_lap_ms,
       stddev_samp(lap_time_ms) AS lap_std_dev_ms, count(*) AS laps_completed, count(added) AS laps_added
FROM (
    SELECT * FROM lap_times
    UNION ALL BY NAME
    SELECT *, true AS added FROM published_laps ANTI JOIN lap_times USING (record_id)
    WHERE race_year = 2026 AND race_round = 1 AND session = 'Q'
)
GROUP BY ALL
