-- uses: typed = typed_records(bronze_laps)
SELECT record_id, driver, lapnumber, laptime, event_ts, _kafka_partition, _kafka_offset, reasons
FROM typed WHERE reasons <> ''
