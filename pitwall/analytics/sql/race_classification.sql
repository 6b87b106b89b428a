-- uses: current_laps
SELECT race_year, race_round, driver, (row_number() OVER field)::INT AS place, laps, race_time_ms,
       first_value(laps) OVER field - laps AS laps_behind,
       CASE WHEN laps_behind = 0 THEN race_time_ms - first_value(race_time_ms) OVER field END AS gap_ms
FROM (
    SELECT race_year, race_round, driver, count(*) AS laps, sum(lap_time_ms)::BIGINT AS race_time_ms
    FROM current_laps WHERE session = 'R' GROUP BY ALL
)
WINDOW field AS (PARTITION BY race_year, race_round ORDER BY laps DESC, race_time_ms, driver)
