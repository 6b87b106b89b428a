-- uses: published_laps, pace = pace_per_driver(published_laps)
SELECT * FROM pace
