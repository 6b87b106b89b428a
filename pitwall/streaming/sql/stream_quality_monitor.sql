-- uses: landed_messages, typed = typed_records(landed_messages)
SELECT topic, to_timestamp(epoch_us(m.msg_timestamp) // 3600000000 * 3600) AS hour_start, count(*) AS messages,
       count(*) - count(reasons) AS undecodable, count(*) FILTER (reasons <> '') AS rejected,
       count(*) FILTER (reasons = '') AS accepted, (undecodable + rejected) * 50 > messages AS alert
FROM lap_messages m LEFT JOIN typed USING (topic, msg_partition, msg_offset) GROUP BY topic, hour_start
