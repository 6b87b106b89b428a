SELECT _kafka_topic, _kafka_partition, _kafka_offset + 1 AS first_missing, following - 1 AS last_missing,
       following - _kafka_offset - 1 AS offsets_missing
FROM (
    SELECT *, lead(_kafka_offset) OVER (PARTITION BY _kafka_topic, _kafka_partition ORDER BY _kafka_offset) AS following
    FROM bronze_laps WHERE _kafka_topic IS NOT NULL AND _kafka_partition IS NOT NULL
)
WHERE following > _kafka_offset + 1
