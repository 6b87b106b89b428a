-- uses: current_laps
SELECT race_year, race_round, session, driver, (rank() OVER field)::INT AS place, lap_time_ms AS best_lap_ms,
       lap_number, tire_compound, lap_time_ms - min(lap_time_ms) OVER field AS gap_ms
FROM (
    SELECT * FROM current_laps WHERE lap_time_ms > 0
    QUALIFY row_number() OVER (PARTITION BY race_year, race_round, session, driver ORDER BY lap_time_ms, lap_number) = 1
)
WINDOW field AS (PARTITION BY race_year, race_round, session ORDER BY lap_time_ms)
