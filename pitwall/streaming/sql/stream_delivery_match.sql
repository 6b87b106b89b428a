-- uses: typed = typed_records(bronze_laps)
SELECT topic, msg_partition, msg_offset, count(_kafka_offset) AS copies, min(bronze_written_at) AS first_written_at,
       CASE WHEN copies = 0 THEN 'missing' WHEN first_written_at IS NULL THEN 'untimed'
            WHEN first_written_at <= msg_timestamp + INTERVAL 60 SECOND THEN 'on_time' ELSE 'late' END AS status
FROM lap_messages LEFT JOIN typed ON _kafka_topic = topic AND _kafka_partition = msg_partition
    AND _kafka_offset = msg_offset
GROUP BY topic, msg_partition, msg_offset, msg_timestamp
