-- uses: session_leaderboard, bests = on_race_day(session_leaderboard)
SELECT race_year, team, a.driver AS driver_a, b.driver AS driver_b, count(*) AS meetings,
       count(*) FILTER (a.best_lap_ms < b.best_lap_ms) AS a_faster,
       count(*) FILTER (a.best_lap_ms > b.best_lap_ms) AS b_faster, avg(a.best_lap_ms - b.best_lap_ms) AS avg_gap_ms
FROM bests a JOIN bests b USING (race_year, race_round, session, team)
WHERE session = 'Q' AND a.driver < b.driver GROUP BY ALL
