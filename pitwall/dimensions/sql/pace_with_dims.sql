-- uses: gold_driver_pace, described = on_race_day(gold_driver_pace)
SELECT race_year, race_round, session, driver, race_name, race_date, circuit_name, full_name, team,
       avg_lap_time_ms, fastest_lap_ms, laps_completed,
       CASE WHEN avg_lap_time_ms > 0 THEN 3600 * length_m::DOUBLE / avg_lap_time_ms END AS avg_speed_kph
FROM described
