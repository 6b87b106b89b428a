-- uses: silver = earliest_valid_laps(bronze_laps)
SELECT * FROM silver
