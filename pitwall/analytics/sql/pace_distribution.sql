-- uses: current_laps
SELECT race_year, race_round, session, driver, count(*) AS laps, quantile_cont(lap_time_ms, 0.25) AS p25_ms,
       median(lap_time_ms) AS median_ms, quantile_cont(lap_time_ms, 0.75) AS p75_ms,
       count(*) FILTER (quick) AS quick_laps, avg(lap_time_ms) FILTER (quick) AS avg_quick_ms
FROM (
    SELECT *, 100 * lap_time_ms <= 107 * median(lap_time_ms)
        OVER (PARTITION BY race_year, race_round, session, driver) AS quick
    FROM current_laps WHERE lap_time_ms > 0
)
GROUP BY ALL
