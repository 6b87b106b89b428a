SELECT race_year, race_round, session, driver, lap_number, record_id, event_timestamp, lap_time_ms,
       sector1_ms, sector2_ms, sector3_ms, tire_compound, row_number() OVER published AS versions,
       lap_time_ms - first_value(lap_time_ms) OVER published AS correction_ms
FROM lap_times
WINDOW published AS (PARTITION BY race_year, race_round, session, driver, lap_number
    ORDER BY event_timestamp, record_id)
QUALIFY lead(record_id) OVER published IS NULL
