-- Each message with its text, and that text as `payload` if it is a JSON object.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS payload
FROM (SELECT *, try(decode(msg_value)) AS text FROM lap_messages)
