-- The three gold tables of the silver laps in $rows, below each other.
-- uses: pace = pace_per_driver($rows)
SELECT gold_table, race_year, race_round, session, driver, tire_compound, avg_lap_time_ms, fastest_lap_ms,
       lap_std_dev_ms, laps_completed, laps_run, avg_sector1_ms, avg_sector2_ms, avg_sector3_ms
FROM (
    SELECT 'driver_pace' AS gold_table, * FROM pace
    UNION ALL BY NAME
    SELECT 'tire_performance' AS gold_table, race_year, race_round, session, tire_compound,
           avg(lap_time_ms) AS avg_lap_time_ms, count(*) AS laps_run
    FROM $rows GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sector_analysis' AS gold_table, race_year, race_round, session, driver,
           avg(sector1_ms) AS avg_sector1_ms, avg(sector2_ms) AS avg_sector2_ms, avg(sector3_ms) AS avg_sector3_ms
    FROM $rows GROUP BY ALL
)
