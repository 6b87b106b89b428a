-- uses: message_texts
SELECT topic, msg_partition, msg_offset, msg_timestamp,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value' WHEN text IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(text) THEN 'not_json' ELSE 'not_object' END AS reason,
       octet_length(msg_value) AS value_bytes
FROM message_texts WHERE payload IS NULL
