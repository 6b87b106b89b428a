-- uses: offset_gap_audit, silver_lap_times, landed_messages, refilled = typed_records(landed_messages)
SELECT g._kafka_topic, g._kafka_partition, first_missing, last_missing, count(r.msg_offset) AS landed,
       count(m.msg_offset) - count(r.msg_offset) AS quarantined, offsets_missing - count(m.msg_offset) AS unavailable,
       count(DISTINCT r.record_id) FILTER (r.reasons = '' AND known.record_id IS NULL) AS laps_gained
FROM offset_gap_audit g
LEFT JOIN lap_messages m ON m.topic = g._kafka_topic AND m.msg_partition = g._kafka_partition
    AND m.msg_offset BETWEEN first_missing AND last_missing
LEFT JOIN refilled r ON r.topic = m.topic AND r.msg_partition = m.msg_partition AND r.msg_offset = m.msg_offset
LEFT JOIN silver_lap_times known ON known.record_id = r.record_id
GROUP BY g._kafka_topic, g._kafka_partition, first_missing, last_missing, offsets_missing
