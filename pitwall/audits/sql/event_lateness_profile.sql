-- uses: landed_messages, typed = typed_records(landed_messages)
WITH lateness AS (
    SELECT topic, msg_partition, max(epoch_us(event_timestamp)) OVER (
        PARTITION BY topic, msg_partition ORDER BY msg_offset
    ) - epoch_us(event_timestamp) AS late_us
    FROM typed WHERE event_timestamp IS NOT NULL
)
SELECT topic, msg_partition, allowed_seconds, count(*) AS messages,
       count(*) FILTER (late_us > allowed_seconds * 1000000::BIGINT) AS late_messages, max(late_us) AS max_lateness_us
FROM (SELECT *, unnest([1, 10, 60, 600, 3600, 86400]) AS allowed_seconds FROM lateness) GROUP BY ALL
