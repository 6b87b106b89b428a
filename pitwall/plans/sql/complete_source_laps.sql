-- The source laps that have all seven lap columns.
SELECT * FROM source_laps
WHERE driver IS NOT NULL AND NOT isnan(lapnumber) AND laptime_us IS NOT NULL AND compound IS NOT NULL
  AND sector1_us IS NOT NULL AND sector2_us IS NOT NULL AND sector3_us IS NOT NULL
