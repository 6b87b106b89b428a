-- uses: silver_lap_times
SELECT * FROM silver_lap_times
