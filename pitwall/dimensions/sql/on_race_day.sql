-- The rows of $rows with their race and their driver's version on its day.
-- uses: dim_race, dim_driver_history
SELECT f.*, race_name, race_date, circuit_id, circuit_name, length_m, full_name, team
FROM $rows f LEFT JOIN dim_race USING (race_year, race_round)
LEFT JOIN dim_driver_history h ON h.driver = f.driver AND valid_from <= race_date
    AND (is_current OR race_date < valid_to)
