-- uses: durations = duration_values(bronze_laps)
WITH rounded AS (
    SELECT duration_text, floor(seconds * 10000)::HUGEINT AS whole, seconds * 10000 - whole AS rest,
           (whole + (rest > 0.5 OR (rest = 0.5 AND whole % 2 = 1))::INT)::BIGINT AS t
    FROM durations WHERE form = 'legacy'
), rewritten AS (
    SELECT duration_text, printf('%02d:%02d:%02d:%04d', t // 36000000, t // 600000 % 60, t // 10000 % 60, t % 10000)
        AS modern
    FROM rounded
)
SELECT b.record_id AS old_record_id,
       CASE WHEN lap.modern IS NULL THEN b.record_id ELSE sha1(array_to_string([coalesce(part, 'None') FOR part IN [
           race_year::VARCHAR, race_round::VARCHAR, session, driver, lapnumber::VARCHAR, lap.modern
       ]], '|')) END AS record_id,
       coalesce(lap.modern, laptime) AS laptime, coalesce(s1.modern, sector1time) AS sector1time,
       coalesce(s2.modern, sector2time) AS sector2time, coalesce(s3.modern, sector3time) AS sector3time,
       _kafka_partition, _kafka_offset
FROM bronze_laps b
LEFT JOIN rewritten lap ON lap.duration_text = laptime
LEFT JOIN rewritten s1 ON s1.duration_text = sector1time
LEFT JOIN rewritten s2 ON s2.duration_text = sector2time
LEFT JOIN rewritten s3 ON s3.duration_text = sector3time
WHERE coalesce(lap.modern, s1.modern, s2.modern, s3.modern) IS NOT NULL
