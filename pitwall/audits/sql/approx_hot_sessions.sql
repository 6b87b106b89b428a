SELECT race_year, race_round, session, count(*) AS est_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM bronze_laps GROUP BY race_year, race_round, session QUALIFY est_records * 200 >= total_records
