-- uses: tire_stints, race_classification
SELECT s.race_year, s.race_round, strategy, count(*) AS drivers, min(place) AS best_place,
       arg_min(s.driver, place) AS best_driver, avg(place) AS avg_place
FROM (
    SELECT race_year, race_round, driver, string_agg(tire_compound, '>' ORDER BY stint_no) AS strategy
    FROM tire_stints WHERE session = 'R' GROUP BY ALL
) s
JOIN race_classification c
  ON s.race_year IS NOT DISTINCT FROM c.race_year AND s.race_round IS NOT DISTINCT FROM c.race_round
      AND s.driver = c.driver
GROUP BY ALL
