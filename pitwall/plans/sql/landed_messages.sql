-- The bronze record of every message that can land, with its shard but without a time of arrival.
-- uses: message_texts, fields = payload_fields(message_texts)
SELECT *, topic AS _kafka_topic, msg_partition AS _kafka_partition, msg_offset AS _kafka_offset,
       epoch_us(msg_timestamp) // 1000 AS _kafka_timestamp, NULL::VARCHAR AS _bronze_written_at,
       shard[1] AS session_token, shard[2] AS driver_token
FROM fields WHERE payload IS NOT NULL
