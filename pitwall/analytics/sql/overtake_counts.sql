-- Compares every two drivers on every lap, which only small tables allow.
-- uses: race_progress
WITH moves AS (
    SELECT *, lag(race_time_ms) OVER (PARTITION BY race_year, race_round, driver ORDER BY lap_index) AS before_ms
    FROM race_progress
)
SELECT a.race_year, a.race_round, a.driver,
       count(*) FILTER (a.before_ms > b.before_ms AND a.race_time_ms < b.race_time_ms) AS passes_made,
       count(*) FILTER (a.before_ms < b.before_ms AND a.race_time_ms > b.race_time_ms) AS passes_suffered
FROM moves a JOIN moves b ON a.race_year IS NOT DISTINCT FROM b.race_year
 AND a.race_round IS NOT DISTINCT FROM b.race_round AND a.lap_index = b.lap_index
GROUP BY ALL
