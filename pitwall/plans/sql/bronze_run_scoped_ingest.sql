-- uses: landed_messages
WITH latest AS (
    SELECT topic, msg_partition, max(msg_offset) AS last_before
    FROM lap_messages WHERE msg_timestamp < TIMESTAMPTZ '2026-11-20 00:00:00+00' GROUP BY ALL
)
SELECT session_token, driver_token, '' AS run_token, count(*) AS records FROM landed_messages GROUP BY ALL
UNION ALL
SELECT session_token, driver_token, '20261120T000000', count(*)
FROM landed_messages LEFT JOIN latest USING (topic, msg_partition)
WHERE last_before IS NULL OR msg_offset > last_before GROUP BY ALL
