-- The bronze record of each archived line that silver reads.
-- uses: line_texts, fields = payload_fields(line_texts)
SELECT line_id, driver, lapnumber, laptime, sector1time, sector2time, sector3time, compound, event_ts,
       race_year, race_round, session, record_id, payload ->> '_kafka_topic' AS _kafka_topic,
       CASE WHEN json_type(payload, '_kafka_partition') LIKE '%BIGINT'
            THEN try_cast(payload ->> '_kafka_partition' AS INT) END AS _kafka_partition,
       CASE WHEN json_type(payload, '_kafka_offset') LIKE '%BIGINT'
            THEN try_cast(payload ->> '_kafka_offset' AS BIGINT) END AS _kafka_offset,
       CASE WHEN json_type(payload, '_kafka_timestamp') LIKE '%BIGINT'
            THEN try_cast(payload ->> '_kafka_timestamp' AS BIGINT) END AS _kafka_timestamp,
       payload ->> '_bronze_written_at' AS _bronze_written_at
FROM fields WHERE read_by_silver AND NOT is_blank
