-- uses: lap_chart
WITH leaders AS (
    SELECT *, driver IS DISTINCT FROM lag(driver) OVER (PARTITION BY race_year, race_round ORDER BY lap_index) AS is_new
    FROM lap_chart WHERE place = 1
), spells AS (
    SELECT *, (count(*) FILTER (is_new) OVER (PARTITION BY race_year, race_round ORDER BY lap_index))::INT AS spell_no
    FROM leaders
)
SELECT race_year, race_round, spell_no, driver, min(lap_index) AS first_lap_index, max(lap_index) AS last_lap_index,
       count(*) AS laps_led
FROM spells GROUP BY ALL
