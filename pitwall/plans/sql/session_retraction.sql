-- uses: shard_records, retained_records, laps = earliest_valid_laps(retained_records), gold = stacked_gold(laps)
SELECT race_year, race_round, session,
       count(*) FILTER (layer = 'before') - count(*) FILTER (layer = 'bronze') AS records_removed,
       count(*) FILTER (layer = 'bronze') AS bronze_records, count(*) FILTER (layer = 'silver') AS silver_laps,
       count(*) FILTER (layer = 'driver_pace') AS pace_rows, count(*) FILTER (layer = 'tire_performance') AS tire_rows,
       count(*) FILTER (layer = 'sector_analysis') AS sector_rows
FROM (
    SELECT race_year, race_round, session, 'before' AS layer FROM shard_records
    UNION ALL SELECT race_year, race_round, session, 'bronze' FROM retained_records
    UNION ALL SELECT race_year, race_round, session, 'silver' FROM laps
    UNION ALL SELECT race_year, race_round, session, gold_table FROM gold
)
GROUP BY ALL
