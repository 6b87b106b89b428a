-- uses: current_laps
SELECT race_year, race_round, session, driver, count(*) AS laps, sum(lap_time_ms)::BIGINT AS race_time_ms,
       min(lap_time_ms) FILTER (lap_time_ms > 0) AS best_lap_ms, max(lap_number) AS last_lap_number,
       last(lap_time_ms ORDER BY lap_number) AS last_lap_ms, last(tire_compound ORDER BY lap_number) AS tire_compound
FROM current_laps GROUP BY race_year, race_round, session, driver
