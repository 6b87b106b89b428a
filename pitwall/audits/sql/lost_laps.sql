-- uses: typed = typed_records(bronze_laps)
SELECT race_year, race_round, session, count(*) AS rejected_records, count(*) - count(record_id) AS without_id,
       count(DISTINCT record_id) FILTER (is_saved) AS laps_saved,
       count(DISTINCT record_id) FILTER (NOT is_saved) AS laps_lost
FROM (SELECT *, record_id IN (SELECT record_id FROM typed WHERE reasons = '') AS is_saved FROM typed)
WHERE reasons <> '' GROUP BY ALL
