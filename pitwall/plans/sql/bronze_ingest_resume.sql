-- uses: message_texts, group_positions
SELECT topic, msg_partition, resumed_from,
       count(*) FILTER (taken AND payload IS NOT NULL) AS landed,
       count(*) FILTER (taken AND payload IS NULL) AS quarantined,
       min(msg_offset) FILTER (taken) AS first_offset,
       coalesce(max(msg_offset) FILTER (taken) + 1, resumed_from) AS next_offset
FROM (
    SELECT m.*, p.next_offset AS resumed_from, coalesce(msg_offset >= p.next_offset, true) AS taken
    FROM message_texts m LEFT JOIN group_positions p
      ON p.group_name = 'bronze-consumer-v1' AND p.topic = m.topic AND p.msg_partition = m.msg_partition
)
GROUP BY topic, msg_partition, resumed_from
