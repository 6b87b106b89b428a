-- uses: current_laps
SELECT race_year, race_round, driver, lap_number AS in_lap, tire_compound AS from_compound,
       lead(tire_compound) OVER own AS to_compound,
       lap_time_ms + lead(lap_time_ms) OVER own
           - 2 * median(lap_time_ms) OVER (PARTITION BY race_year, race_round, driver) AS loss_ms
FROM current_laps WHERE session = 'R'
WINDOW own AS (PARTITION BY race_year, race_round, driver ORDER BY lap_number)
QUALIFY lead(lap_number) OVER own = lap_number + 1::BIGINT AND from_compound <> to_compound
