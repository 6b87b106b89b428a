-- Each distinct duration text of the bronze records in $rows: its form, exact seconds and uses.
WITH texts AS (
    SELECT duration_text, count(*) AS uses,
           regexp_extract(duration_text, '^(\d\d):(\d\d):(\d\d:\d{4})$', ['h', 'm', 's']) AS modern,
           regexp_extract(duration_text, '^(?:(\d+)\s+days\s+)?(\d\d):(\d\d):(\d+(?:\.\d+)?)$', ['d', 'h', 'm', 's'])
               AS legacy
    FROM (SELECT unnest([laptime, sector1time, sector2time, sector3time]) AS duration_text FROM $rows)
    WHERE duration_text IS NOT NULL GROUP BY duration_text
)
SELECT duration_text, uses,
       CASE WHEN modern.h <> '' THEN 'modern' WHEN legacy.h <> '' THEN 'legacy' ELSE 'invalid' END AS form,
       coalesce(
           try_cast(modern.h AS INT) * 3600 + try_cast(modern.m AS INT) * 60
               + try_cast(replace(modern.s, ':', '.') AS DECIMAL(30, 14)),
           try_cast('0' || legacy.d AS BIGINT) * 86400 + try_cast(legacy.h AS INT) * 3600
               + try_cast(legacy.m AS INT) * 60 + try_cast(legacy.s AS DECIMAL(30, 14))
       ) AS seconds,
       try_cast(floor(seconds * 1000) AS BIGINT) AS duration_ms
FROM texts
