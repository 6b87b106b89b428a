WITH instants AS (
    SELECT race_year, race_round, session, _kafka_timestamp AS sent_ms, count(*) AS records,
           sent_ms - lag(sent_ms) OVER (PARTITION BY race_year, race_round, session ORDER BY sent_ms) >= 20000 AS opens
    FROM bronze_laps WHERE _kafka_timestamp IS NOT NULL GROUP BY race_year, race_round, session, _kafka_timestamp
)
SELECT race_year, race_round, session, min(sent_ms) AS first_sent_ms, max(sent_ms) AS last_sent_ms,
       sum(records)::BIGINT AS records
FROM (SELECT *, count(*) FILTER (opens)
    OVER (PARTITION BY race_year, race_round, session ORDER BY sent_ms) AS burst FROM instants)
GROUP BY race_year, race_round, session, burst
