-- Of each lap on the topic, the valid message that was sent first.
-- uses: landed_messages, typed = typed_records(landed_messages)
SELECT race_year, race_round, session, driver_id AS driver, lap_time_ms FROM typed WHERE reasons = ''
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _kafka_timestamp, msg_partition, msg_offset, topic) = 1
