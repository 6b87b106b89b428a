-- uses: dim_race
SELECT 'unknown_driver' AS problem, driver, NULL::INT AS race_year, NULL::INT AS race_round, count(*) AS laps,
       min(event_timestamp) AS first_event_at
FROM lap_times WHERE (driver IN (SELECT upper(trim(driver_code, ' ')) FROM driver_roster)) IS NOT TRUE GROUP BY driver
UNION ALL
SELECT 'unknown_race', NULL, race_year, race_round, count(*), min(event_timestamp)
FROM lap_times ANTI JOIN race_calendar USING (race_year, race_round) GROUP BY race_year, race_round
UNION ALL
SELECT 'unknown_circuit', NULL, race_year, race_round, count(*), min(event_timestamp)
FROM lap_times JOIN dim_race USING (race_year, race_round) WHERE circuit_name IS NULL GROUP BY race_year, race_round
