-- uses: silver_incremental_merge, stored = stacked_gold(lap_times), rebuilt = stacked_gold(silver_incremental_merge)
WITH compared AS (
    SELECT gold_table, race_year, race_round, session, driver, tire_compound,
           any_value(measures) FILTER (NOT is_rebuilt) AS old, any_value(measures) FILTER (is_rebuilt) AS new
    FROM (
        SELECT *, [avg_lap_time_ms, fastest_lap_ms, lap_std_dev_ms, laps_completed, laps_run,
                   avg_sector1_ms, avg_sector2_ms, avg_sector3_ms] AS measures
        FROM (SELECT *, false AS is_rebuilt FROM stored UNION ALL SELECT *, true FROM rebuilt)
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (old, new),
       CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'orphaned' ELSE 'stale' END AS finding,
       new[1] AS avg_lap_time_ms, new[2]::BIGINT AS fastest_lap_ms, new[3] AS lap_std_dev_ms,
       new[4]::BIGINT AS laps_completed, new[5]::BIGINT AS laps_run,
       new[6] AS avg_sector1_ms, new[7] AS avg_sector2_ms, new[8] AS avg_sector3_ms
FROM compared
WHERE list_bool_or([
    coalesce(abs(old[i] - new[i]) > 1e-9 * greatest(abs(old[i]), abs(new[i])), (old[i] IS NULL) <> (new[i] IS NULL))
    FOR i IN range(1, 9)
])
