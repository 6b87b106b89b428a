-- uses: line_texts
SELECT session_token, driver_token, count(DISTINCT file_name) AS files_before, count(*) AS lines_before,
       count(*) FILTER (kept) AS lines_after, coalesce(sum(strlen(line_text)) FILTER (kept), 0)::BIGINT AS bytes_after
FROM (
    SELECT *, NOT is_blank AND row_number() OVER (PARTITION BY session_token, driver_token, line_text) = 1 AS kept
    FROM line_texts WHERE session_token IS NOT NULL
)
GROUP BY ALL
