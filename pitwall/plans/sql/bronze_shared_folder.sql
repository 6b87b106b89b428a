-- The second run clears what the first landed for session Q, so only other messages count twice.
-- uses: line_texts, fields = payload_fields(line_texts), landed_messages
SELECT file_prefix, session, driver, sum(copies)::BIGINT AS records
FROM (
    SELECT 'laps.ndjson' AS file_prefix, session, driver, 1 AS copies FROM fields WHERE read_by_silver AND NOT is_blank
    UNION ALL
    SELECT 'replay.ndjson', session, driver, 1 FROM fields
    WHERE file_name GLOB 'replay.ndjson.session-*.driver-*.ndjson' AND NOT is_blank
      AND NOT starts_with(file_name, 'replay.ndjson.session-Q.driver-')
    UNION ALL
    SELECT 'replay.ndjson', session, driver, CASE session_token WHEN 'Q' THEN 1 ELSE 2 END FROM landed_messages
)
GROUP BY file_prefix, session, driver
