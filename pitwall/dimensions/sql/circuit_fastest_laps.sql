-- uses: current_laps, dim_race
SELECT circuit_id, circuit_name, (row_number()
    OVER (PARTITION BY circuit_id ORDER BY lap_time_ms, record_id))::INT AS place,
       record_id, race_year, race_round, driver, lap_number, lap_time_ms, tire_compound
FROM current_laps JOIN dim_race USING (race_year, race_round)
WHERE session = 'R' AND lap_time_ms BETWEEN 30000 AND 600000 AND circuit_name IS NOT NULL QUALIFY place <= 10
