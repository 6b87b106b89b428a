-- uses: named_roster
WITH daily AS (
    SELECT * FROM named_roster WHERE valid_from IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY driver, valid_from)
), changed AS (
    SELECT * FROM daily
    QUALIFY [full_name, team, country] IS DISTINCT FROM lag([full_name, team, country])
        OVER (PARTITION BY driver ORDER BY valid_from)
)
SELECT driver, (row_number() OVER timeline)::INT AS version_no, full_name, team, country, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changed WINDOW timeline AS (PARTITION BY driver ORDER BY valid_from)
