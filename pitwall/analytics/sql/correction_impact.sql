-- uses: current_laps
SELECT l.race_year, l.race_round, l.session, l.driver, count(*) FILTER (versions > 1) AS corrected_laps,
       count(*) AS gold_laps, count(c.record_id) AS current_laps,
       avg(l.lap_time_ms) AS gold_avg_ms, avg(c.lap_time_ms) AS current_avg_ms,
       min(l.lap_time_ms) AS gold_fastest_ms, min(c.lap_time_ms) AS current_fastest_ms
FROM lap_times l LEFT JOIN current_laps c USING (record_id)
GROUP BY ALL HAVING corrected_laps > 0
