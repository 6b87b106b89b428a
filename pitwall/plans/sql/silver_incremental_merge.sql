-- uses: silver_lap_times
SELECT * EXCLUDE (incoming),
       CASE WHEN NOT incoming THEN 'kept' WHEN count(*) OVER (PARTITION BY record_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT *, false AS incoming FROM lap_times UNION ALL BY NAME SELECT *, true AS incoming FROM silver_lap_times)
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY _kafka_timestamp, _kafka_partition, _kafka_offset, bronze_written_at, incoming
) = 1
