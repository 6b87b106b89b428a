-- uses: current_laps
WITH RECURSIVE clipped AS (
    SELECT race_year, race_round, session, driver, count(*) AS laps, 0 AS rounds, list(lap_time_ms) AS kept
    FROM current_laps GROUP BY ALL
    UNION ALL
    SELECT race_year, race_round, session, driver, laps, rounds + 1,
           [t FOR t IN kept IF abs(t - list_avg(kept)) <= 2 * coalesce(list_stddev_samp(kept), 0) + 1e-6] AS remaining
    FROM clipped WHERE len(remaining) < len(kept)
)
SELECT race_year, race_round, session, driver, laps, len(kept) AS laps_kept, rounds,
       list_avg(kept) AS clipped_avg_ms, list_max(kept) AS slowest_kept_ms
FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY race_year, race_round, session, driver)
