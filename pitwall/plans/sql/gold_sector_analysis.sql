SELECT race_year, race_round, session, driver,
       avg(sector1_ms) AS avg_sector1_ms, avg(sector2_ms) AS avg_sector2_ms, avg(sector3_ms) AS avg_sector3_ms
FROM lap_times GROUP BY ALL
