-- uses: closed_messages, fields = payload_fields(closed_messages)
SELECT topic AS _kafka_topic, msg_partition AS _kafka_partition, msg_offset AS _kafka_offset,
       coalesce(record_id, sha1(concat_ws('|', race_year, race_round, session, driver, lapnumber, laptime)))
           AS record_id,
       race_year, race_round, session, driver, lapnumber, laptime
FROM fields
WHERE race_year IS NOT NULL AND race_round IS NOT NULL AND session IS NOT NULL
  AND driver IS NOT NULL AND lapnumber IS NOT NULL AND laptime IS NOT NULL
