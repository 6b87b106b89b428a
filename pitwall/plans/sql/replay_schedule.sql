-- uses: race_time_cumulative
SELECT * EXCLUDE (lap_seconds), row_number() OVER sent AS send_order,
       race_time_us - lag(race_time_us, 1, 0) OVER sent AS gap_us
FROM race_time_cumulative
WINDOW sent AS (PARTITION BY race_year, race_round, session ORDER BY race_time_us, driver, lapnumber, source_row)
