-- The bronze records that are not of the session that is retracted by default.
-- uses: shard_records
SELECT * FROM shard_records WHERE (race_year = 2026 AND race_round = 1 AND session = 'Q') IS NOT TRUE
