-- uses: shard_records
SELECT * EXCLUDE (line_id) FROM shard_records
