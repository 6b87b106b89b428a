-- uses: gold = stacked_gold(lap_times)
SELECT * FROM gold
