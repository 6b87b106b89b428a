WITH filled AS (
    SELECT *, list_count([sector1_ms, sector2_ms, sector3_ms]) AS present,
           lap_time_ms - list_sum([sector1_ms, sector2_ms, sector3_ms]) AS rest,
           CASE WHEN present = 2 AND rest > 0 THEN rest::BIGINT END AS fill
    FROM lap_times
)
SELECT record_id, lap_time_ms, coalesce(sector1_ms, fill) AS sector1_ms, coalesce(sector2_ms, fill) AS sector2_ms,
       coalesce(sector3_ms, fill) AS sector3_ms,
       CASE WHEN present < 2 THEN 'underdetermined' WHEN rest > 0 THEN 'repaired' ELSE 'inconsistent' END AS status
FROM filled WHERE present < 3
