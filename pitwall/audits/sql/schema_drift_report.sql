-- uses: message_texts
WITH expected (field_name, types) AS (
    SELECT unnest(['Driver', 'LapTime', 'Sector1Time', 'Sector2Time', 'Sector3Time', 'Compound', 'event_ts',
                   'session', 'record_id']), ['string']
    UNION ALL SELECT unnest(['race_year', 'race_round']), ['integer']
    UNION ALL SELECT 'LapNumber', ['integer', 'number']
), fields AS (
    SELECT msg_timestamp, payload,
           unnest(list_distinct(json_keys(payload) || (SELECT list(field_name) FROM expected))) AS field_name
    FROM message_texts WHERE payload IS NOT NULL
), typed AS (
    SELECT *, CASE coalesce(json_type(payload, '/' || field_name), 'MISSING')
                  WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
                  WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'MISSING' THEN 'missing'
                  ELSE lower(json_type(payload, '/' || field_name)) END AS kind
    FROM fields
)
SELECT field_name, kind AS json_type,
       CASE WHEN types IS NULL THEN 'unknown' WHEN kind IN ('null', 'missing') THEN 'absent'
            WHEN list_contains(types, kind) THEN 'ok' ELSE 'wrong_type' END AS status,
       count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM typed LEFT JOIN expected USING (field_name) GROUP BY ALL
