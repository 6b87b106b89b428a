-- uses: current_laps

    SELECT *, best_sector1_ms + best_sector2_ms + best_sector3_ms AS ideal_lap_ms,
       best_lap_ms - ideal_lap_ms AS time_left_ms,
       min(best_sector1_ms) OVER field + min(best_sector2_ms) OVER field
           + min(best_sector3_ms) OVER field AS session_ideal_ms
FROM (
    SELECT race_year, race_round, session, driver, min(lap_time_ms) FILTER (lap_time_ms > 0) AS best_lap_ms,
           min(sector1_ms) FILTER (sector1_ms > 0) AS best_sector1_ms,
           min(sector2_ms) FILTER (sector2_ms > 0) AS best_sector2_ms,
           min(sector3_ms) FILTER (sector3_ms > 0) AS best_sector3_ms
    FROM current_laps GROUP BY ALL
)
WINDOW field AS (PARTITION BY race_year, race_round, session)
