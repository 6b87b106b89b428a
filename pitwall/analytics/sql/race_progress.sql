-- Each driver's count of laps and total time after every current race lap.
-- uses: current_laps
SELECT race_year, race_round, driver, (row_number() OVER own)::INT AS lap_index, lap_number,
       (sum(lap_time_ms) OVER own)::BIGINT AS race_time_ms
FROM current_laps WHERE session = 'R'
WINDOW own AS (PARTITION BY race_year, race_round, driver ORDER BY lap_number)
