-- Each silver lap with the checks that it fails.
SELECT *, race_year IS NULL OR race_round IS NULL OR session IS NULL AS session_key,
       sector1_ms IS NULL OR sector2_ms IS NULL OR sector3_ms IS NULL AS sectors_present,
       coalesce(tire_compound, '') NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') AS compound_known,
       lap_number < 1 AS lap_number_range,
       lap_time_ms NOT BETWEEN 30000 AND 600000 AS lap_time_range,
       (sector1_ms <= 0 OR sector2_ms <= 0 OR sector3_ms <= 0) IS TRUE AS sector_range,
       (abs(sector1_ms::HUGEINT + sector2_ms + sector3_ms - lap_time_ms) > 1) IS TRUE AS sector_sum,
       count(*) OVER (PARTITION BY race_year, race_round, session, driver, lap_number) > 1 AS lap_unique
FROM lap_times
