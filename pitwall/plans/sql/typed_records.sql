-- The bronze records in $rows with their typed values, and the `reasons` for which silver rejects them.
-- uses: durations = duration_values($rows)
WITH timed AS (
    SELECT *, [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                    THEN try_cast(t AS TIMESTAMP) AT TIME ZONE 'UTC'
                    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                    THEN try_cast(t AS TIMESTAMPTZ) END
               FOR t IN [trim(event_ts), trim(_bronze_written_at)]] AS instants
    FROM $rows
)
SELECT r.*, instants[1] AS event_timestamp, instants[2] AS bronze_written_at,
       upper(trim(r.driver, ' ')) AS driver_id, try_cast(trunc(lapnumber) AS INT) AS lap_number,
       lap.duration_ms AS lap_time_ms, s1.duration_ms AS sector1_ms, s2.duration_ms AS sector2_ms,
       s3.duration_ms AS sector3_ms, upper(trim(compound, ' ')) AS tire_compound,
       concat_ws(',',
           CASE WHEN record_id IS NULL THEN 'no_record_id' END,
           CASE WHEN event_timestamp IS NULL THEN 'bad_event_ts' END,
           CASE WHEN coalesce(driver_id, '') = '' THEN 'no_driver' END,
           CASE WHEN lap_number IS NULL THEN 'bad_lap_number' END,
           CASE WHEN lap_time_ms IS NULL THEN 'bad_lap_time' END) AS reasons
FROM timed r
LEFT JOIN durations lap ON lap.duration_text = laptime
LEFT JOIN durations s1 ON s1.duration_text = sector1time
LEFT JOIN durations s2 ON s2.duration_text = sector2time
LEFT JOIN durations s3 ON s3.duration_text = sector3time
