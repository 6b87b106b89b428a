SELECT expected_id, record_id,
       CASE WHEN record_id IS NULL THEN 'missing' WHEN lower(record_id) = expected_id THEN 'wrong_case'
            ELSE 'mismatch' END AS status,
       count(*) AS records
FROM (
    SELECT record_id, sha1(array_to_string([coalesce(part, 'None') FOR part IN [
        race_year::VARCHAR, race_round::VARCHAR, session, driver, lapnumber::VARCHAR, laptime
    ]], '|')) AS expected_id
    FROM bronze_laps
)
WHERE record_id IS DISTINCT FROM expected_id GROUP BY ALL
