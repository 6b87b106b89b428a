-- The rows of $rows with the lap event fields of their `payload`, and the shard that these name.
SELECT *, payload ->> 'Driver' AS driver,
       CASE WHEN json_type(payload, 'LapNumber') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (payload ->> 'LapNumber')::DOUBLE END AS lapnumber,
       payload ->> 'LapTime' AS laptime, payload ->> 'Sector1Time' AS sector1time,
       payload ->> 'Sector2Time' AS sector2time, payload ->> 'Sector3Time' AS sector3time,
       payload ->> 'Compound' AS compound, payload ->> 'event_ts' AS event_ts,
       CASE WHEN json_type(payload, 'race_year') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'race_year' AS INT) END AS race_year,
       CASE WHEN json_type(payload, 'race_round') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'race_round' AS INT) END AS race_round,
       payload ->> 'session' AS session, payload ->> 'record_id' AS record_id,
       [coalesce(
            nullif(regexp_replace(regexp_replace(payload ->> name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                '[^\w-]+', '_', 'g'), ''),
            'UNKNOWN_' || upper(name)
        ) FOR name IN ['session', 'Driver']] AS shard
FROM $rows
