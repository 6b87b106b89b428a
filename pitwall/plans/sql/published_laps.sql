-- The silver table of everything that the producer publishes. Arrival plays no part in driver pace.
-- uses: published_records, silver = earliest_valid_laps(published_records)
SELECT record_id, race_year, race_round, session, driver, lap_time_ms FROM silver
