-- uses: group_positions
SELECT group_name, topic, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (msg_offset >= next_offset) AS unread_messages,
       min(msg_timestamp) FILTER (msg_offset >= next_offset) AS oldest_unread_at,
       CASE WHEN count(msg_offset) > 0 THEN greatest(min(msg_offset) - next_offset, 0) END AS expired_offsets
FROM group_positions LEFT JOIN lap_messages USING (topic, msg_partition)
GROUP BY group_name, topic, msg_partition, next_offset
