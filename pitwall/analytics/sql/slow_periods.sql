-- uses: current_laps
WITH times AS (
    SELECT *, median(lap_time_ms) OVER (PARTITION BY race_year, race_round) AS normal_ms
    FROM current_laps WHERE session = 'R' AND lap_time_ms > 0
), slow AS (
    SELECT race_year, race_round, lap_number, normal_ms, median(lap_time_ms) AS median_ms
    FROM times GROUP BY ALL HAVING count(*) >= 3 AND median_ms * 5 > normal_ms * 6
)
SELECT race_year, race_round, min(lap_number) AS first_lap, max(lap_number) AS last_lap, normal_ms,
       max(median_ms) AS slowest_median_ms
FROM (SELECT *, lap_number - row_number()
    OVER (PARTITION BY race_year, race_round ORDER BY lap_number) AS run FROM slow)
GROUP BY race_year, race_round, normal_ms, run
