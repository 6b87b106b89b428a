-- uses: first_sent_laps, pace = pace_per_driver(first_sent_laps)
SELECT * FROM pace
