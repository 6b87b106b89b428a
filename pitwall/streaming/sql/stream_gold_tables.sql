-- uses: gold_rebuild
SELECT * FROM gold_rebuild
