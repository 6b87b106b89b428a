-- uses: race_progress
SELECT *, lag(place) OVER (PARTITION BY race_year, race_round, driver ORDER BY lap_index) - place AS places_gained
FROM (
    SELECT *, (row_number() OVER field)::INT AS place, race_time_ms - min(race_time_ms) OVER field AS gap_to_leader_ms,
           race_time_ms - lag(race_time_ms) OVER field AS gap_ahead_ms
    FROM race_progress
    WINDOW field AS (PARTITION BY race_year, race_round, lap_index ORDER BY race_time_ms, driver)
)
