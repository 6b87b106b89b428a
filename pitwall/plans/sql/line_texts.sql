-- Each archived line with what its file name says, and its text as `payload` if it is a JSON object.
SELECT line_id, file_name, line_text, regexp_full_match(line_text, '[\s\pZ]*') AS is_blank,
       file_name GLOB 'laps.ndjson.session-*.driver-*.ndjson' AS read_by_silver,
       nullif(tokens.s, '') AS session_token, nullif(tokens.d, '') AS driver_token, nullif(tokens.r, '') AS run_token,
       CASE WHEN json_valid(line_text) THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END END AS payload
FROM (
    SELECT *, regexp_extract(
        file_name, '^laps\.ndjson\.session-([\w-]+)\.driver-([\w-]+)(?:\.run-([\w-]+))?\.ndjson$', ['s', 'd', 'r']
    ) AS tokens
    FROM shard_lines
)
