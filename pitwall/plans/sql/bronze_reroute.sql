-- uses: line_texts, fields = payload_fields(line_texts)
WITH moves AS (
    SELECT [coalesce(session_token, ''), coalesce(driver_token, '')] AS source,
           if(payload IS NULL, source, shard) AS target
    FROM fields WHERE read_by_silver
)
SELECT shard[1] AS session_token, shard[2] AS driver_token, count(*) FILTER (shard = source) AS lines_before,
       count(*) FILTER (shard <> target) AS moved_out, count(*) FILTER (shard <> source) AS moved_in,
       count(*) FILTER (shard = target) AS lines_after
FROM (SELECT *, unnest(list_distinct([source, target])) AS shard FROM moves) WHERE shard[1] <> '' GROUP BY shard
