-- uses: landed_messages
SELECT race_year, race_round, session, count(*) FILTER (layer = 'topic') AS topic_ids,
       count(*) FILTER (layer = 'bronze') AS bronze_ids, count(*) FILTER (layer = 'silver') AS silver_ids,
       count(*) FILTER (layer = 'topic'
           AND (record_id IN (SELECT record_id FROM bronze_laps)) IS NOT TRUE) AS awaiting_bronze,
       count(*) FILTER (layer = 'bronze' AND record_id NOT IN (SELECT record_id FROM lap_times)) AS awaiting_silver
FROM (
    SELECT race_year, race_round, session, record_id, 'topic' AS layer FROM landed_messages
    UNION SELECT race_year, race_round, session, record_id, 'bronze' FROM bronze_laps
    UNION SELECT race_year, race_round, session, record_id, 'silver' FROM lap_times
)
WHERE record_id IS NOT NULL GROUP BY race_year, race_round, session
