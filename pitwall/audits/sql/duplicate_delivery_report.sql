SELECT record_id, count(*) AS copies, count(DISTINCT (_kafka_topic, _kafka_partition, _kafka_offset)) AS messages,
       copies - messages AS redeliveries, messages - 1 AS replays,
       count(DISTINCT (driver, lapnumber, laptime, sector1time, sector2time, sector3time, compound,
                       race_year, race_round, session)) AS payload_versions
FROM bronze_laps WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
