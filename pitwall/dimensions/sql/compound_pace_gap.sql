-- uses: current_laps, dim_race
WITH medians AS (
    SELECT (race_year, race_round, session, driver) AS entrant, circuit_id, tire_compound, median(lap_time_ms) AS ms
    FROM current_laps LEFT JOIN dim_race USING (race_year, race_round)
    WHERE lap_time_ms > 0 AND tire_compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') GROUP BY ALL
)
SELECT a.circuit_id, a.tire_compound AS compound_a, b.tire_compound AS compound_b, count(*) AS comparisons,
       count(*) FILTER (a.ms < b.ms) AS a_faster, avg(a.ms / b.ms) AS avg_ratio
FROM medians a JOIN medians b ON a.entrant IS NOT DISTINCT FROM b.entrant AND a.tire_compound < b.tire_compound
GROUP BY ALL
