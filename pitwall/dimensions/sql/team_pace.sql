-- uses: described = on_race_day(lap_times)
SELECT *, CASE WHEN team IS NOT NULL THEN (rank() OVER (
              PARTITION BY race_year, race_round, session ORDER BY team IS NULL, avg_lap_time_ms
          ))::INT END AS pace_rank
FROM (
    SELECT race_year, race_round, session, team, count(DISTINCT driver) AS drivers, count(*) AS laps,
           avg(lap_time_ms) AS avg_lap_time_ms, min(lap_time_ms) AS fastest_lap_ms
    FROM described GROUP BY ALL
)
