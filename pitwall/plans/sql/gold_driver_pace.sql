-- uses: pace = pace_per_driver(lap_times)
SELECT * FROM pace
