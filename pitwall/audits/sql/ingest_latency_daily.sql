-- uses: typed = typed_records(bronze_laps)
SELECT epoch_ms(_kafka_timestamp)::DATE AS sent_date, _kafka_topic, _kafka_partition, count(*) AS records,
       avg(lag) AS avg_lag_ms, list_sort(list(lag))[(count(*) * 50 + 99) // 100] AS p50_lag_ms,
       list_sort(list(lag))[(count(*) * 95 + 99) // 100] AS p95_lag_ms, max(lag) AS max_lag_ms
FROM (SELECT *, epoch_us(bronze_written_at) // 1000 - _kafka_timestamp AS lag FROM typed)
WHERE lag IS NOT NULL GROUP BY ALL
