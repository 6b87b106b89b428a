-- uses: line_texts, landed_messages
SELECT session_token, driver_token, sum(old)::BIGINT AS lines_before,
       sum(old * (session_token = 'Q')::INT)::BIGINT AS lines_cleared,
       sum(old * (session_token <> 'Q')::INT + new)::BIGINT AS lines_after
FROM (
    SELECT session_token, driver_token, (NOT is_blank)::INT AS old, 0 AS new
    FROM line_texts WHERE session_token IS NOT NULL
    UNION ALL SELECT session_token, driver_token, 0, 1 FROM landed_messages
)
GROUP BY session_token, driver_token
