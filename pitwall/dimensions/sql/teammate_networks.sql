-- uses: named_roster
WITH RECURSIVE reached (driver, other) AS (
    SELECT driver, driver FROM named_roster
    UNION
    SELECT reached.driver, mate.driver
    FROM reached JOIN named_roster own ON own.driver = reached.other JOIN named_roster mate USING (team)
)
SELECT driver, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, teams
FROM (SELECT driver, min(other) AS network_id FROM reached GROUP BY driver)
JOIN (SELECT driver, count(DISTINCT team) AS teams FROM named_roster GROUP BY driver) USING (driver)
