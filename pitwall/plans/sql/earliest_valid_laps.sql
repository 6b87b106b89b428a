-- The silver table of the bronze records in $rows.
-- uses: typed = typed_records($rows)
SELECT record_id, race_year, race_round, session, event_timestamp, bronze_written_at, driver_id,
       driver_id AS driver, lap_number, lap_time_ms, lap_time_ms AS lap_time, sector1_ms, sector2_ms, sector3_ms,
       tire_compound, _kafka_topic, _kafka_partition, _kafka_offset, _kafka_timestamp
FROM typed WHERE reasons = ''
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY _kafka_timestamp, _kafka_partition, _kafka_offset, bronze_written_at,
        race_year NULLS FIRST, race_round NULLS FIRST, session NULLS FIRST, event_timestamp, driver_id, lap_number,
        lap_time_ms, sector1_ms NULLS FIRST, sector2_ms NULLS FIRST, sector3_ms NULLS FIRST,
        tire_compound NULLS FIRST, _kafka_topic NULLS FIRST
) = 1
