SELECT race_year, race_round, race_name, race_date, circuit_id, circuit_name, country, length_m,
       count(*) OVER race AS entries, count(DISTINCT race_date) OVER race > 1 AS rescheduled
FROM race_calendar LEFT JOIN circuits USING (circuit_id)
WINDOW race AS (PARTITION BY race_year, race_round) QUALIFY entry_id = max(entry_id) OVER race
