-- uses: race_classification, session_leaderboard
SELECT race_year, driver, count(finish.place) AS races, count(*) FILTER (finish.place = 1) AS wins,
       count(*) FILTER (finish.place <= 3) AS podiums, count(*) FILTER (grid.place = 1) AS poles,
       avg(finish.place) AS avg_finish, avg(grid.place - finish.place) AS avg_places_gained
FROM race_classification finish
FULL JOIN (SELECT * FROM session_leaderboard WHERE session = 'Q') grid USING (race_year, race_round, driver)
WHERE race_year IS NOT NULL AND race_round IS NOT NULL GROUP BY ALL
