-- uses: dim_race
SELECT to_timestamp((epoch_us(event_timestamp) // 900000000 - back) * 900) AS window_start, circuit_id, circuit_name,
       tire_compound, count(*) AS laps_run, avg(lap_time_ms) AS avg_lap_time_ms
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM lap_times)
LEFT JOIN (SELECT * FROM dim_race WHERE circuit_name IS NOT NULL) USING (race_year, race_round) GROUP BY ALL
