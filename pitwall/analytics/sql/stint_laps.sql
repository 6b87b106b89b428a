-- The current laps that have a compound, each with the number of its stint.
-- uses: current_laps
SELECT *, (count(*) FILTER (opens)
    OVER (PARTITION BY race_year, race_round, session, driver ORDER BY lap_number))::INT AS stint_no
FROM (
    SELECT *, tire_compound IS DISTINCT FROM lag(tire_compound) OVER (
        PARTITION BY race_year, race_round, session, driver ORDER BY lap_number
    ) AS opens
    FROM current_laps WHERE tire_compound IS NOT NULL
)
