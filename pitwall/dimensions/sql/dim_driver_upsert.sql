-- uses: named_roster
SELECT driver, full_name, team, country, valid_from, change_id, min(valid_from)
    OVER (PARTITION BY driver) AS first_valid_from
FROM named_roster WHERE valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver ORDER BY valid_from DESC, change_id DESC) = 1
