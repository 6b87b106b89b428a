-- Of each message that is no JSON, the longest beginning that a brace makes an object. Every length is tried.
-- A beginning may end in a digit only if a comma shows that the number was whole.
-- uses: message_texts
SELECT topic, msg_partition, msg_offset, arg_max(text[:kept] || '}', kept) AS payload
FROM (SELECT *, unnest(generate_series(1, length(text))) AS kept FROM message_texts WHERE NOT json_valid(text))
WHERE json_valid(text[:kept] || '}') AND (text[kept] NOT BETWEEN '0' AND '9' OR text[kept + 1] = ',')
GROUP BY ALL
