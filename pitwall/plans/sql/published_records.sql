-- The published events as bronze records, with placeholders for what depends on the moment of sending.
-- uses: published_events
SELECT *, '2000-01-01' AS event_ts, '' AS _kafka_topic, 0 AS _kafka_partition, 0 AS _kafka_offset,
       0 AS _kafka_timestamp, '2000-01-01' AS _bronze_written_at
FROM published_events
