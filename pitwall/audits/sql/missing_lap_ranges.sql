SELECT race_year, race_round, session, driver, previous + 1 AS first_missing, lap_number - 1 AS last_missing,
       (lap_number - previous - 1)::BIGINT AS laps_missing
FROM (
    SELECT *, lag(lap_number, 1, 0)
        OVER (PARTITION BY race_year, race_round, session, driver ORDER BY lap_number) AS previous
    FROM lap_times WHERE lap_number >= 1
)
WHERE lap_number - previous > 1
