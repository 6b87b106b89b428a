-- uses: bronze_shard_scan, silver = earliest_valid_laps(bronze_shard_scan)
SELECT * FROM silver
