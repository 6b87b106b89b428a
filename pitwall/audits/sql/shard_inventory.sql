-- uses: line_texts, fields = payload_fields(line_texts)
SELECT file_name, read_by_silver, session_token, driver_token, run_token, count(payload) AS records,
       count(*) FILTER (is_blank) AS blank_lines, count(*) FILTER (payload IS NULL AND NOT is_blank) AS broken_lines,
       CASE WHEN session_token IS NOT NULL
            THEN count(payload) FILTER (shard <> [session_token, driver_token]) END AS misrouted
FROM fields GROUP BY file_name, read_by_silver, session_token, driver_token, run_token
