-- uses: current_laps
SELECT race_year, race_round, session, driver, lap_number, lap_time_ms,
       count(*) OVER (own RANGE 4 PRECEDING) AS recent_laps,
       avg(lap_time_ms) OVER (own RANGE 4 PRECEDING) AS rolling_avg_ms,
       lap_time_ms - min(lap_time_ms) OVER (own RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS delta_ms
FROM current_laps WINDOW own AS (PARTITION BY race_year, race_round, session, driver ORDER BY lap_number::BIGINT)
