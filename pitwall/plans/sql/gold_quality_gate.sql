-- uses: lap_checks
SELECT race_year, race_round, session, count(*) AS laps, count(*) FILTER (fails) AS failed_laps,
       failed_laps * 20 <= laps AS published,
       CASE WHEN published THEN count(DISTINCT driver) FILTER (NOT fails) ELSE 0 END AS gold_drivers,
       CASE WHEN published THEN laps - failed_laps ELSE 0 END AS gold_laps,
       CASE WHEN published THEN min(lap_time_ms) FILTER (NOT fails) END AS fastest_lap_ms
FROM (SELECT *, session_key OR lap_number_range OR lap_time_range OR sector_sum AS fails FROM lap_checks)
GROUP BY race_year, race_round, session
