-- uses: stint_laps
SELECT race_year, race_round, driver, stint_no, tire_compound, count(*) AS laps_used,
       regr_slope(lap_time_ms, lap_number) AS slope_ms_per_lap,
       avg(lap_time_ms) + slope_ms_per_lap * (min(first_lap) - avg(lap_number)) AS start_pace_ms
FROM (
    SELECT *, min(lap_number) OVER stint AS first_lap, min(lap_time_ms) FILTER (lap_time_ms > 0) OVER stint AS best_ms
    FROM stint_laps WHERE session = 'R' WINDOW stint AS (PARTITION BY race_year, race_round, driver, stint_no)
)
WHERE lap_time_ms > 0 AND lap_time_ms * 100 <= best_ms * 107
GROUP BY race_year, race_round, driver, stint_no, tire_compound HAVING count(*) >= 3
