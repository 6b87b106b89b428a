-- uses: complete_source_laps
SELECT source_row, race_year, race_round, session, driver, lapnumber, laptime_us / 1e6 AS lap_seconds,
       (sum(laptime_us) OVER (
           PARTITION BY race_year, race_round, session, driver ORDER BY lapnumber, source_row
       ))::BIGINT AS race_time_us
FROM complete_source_laps
