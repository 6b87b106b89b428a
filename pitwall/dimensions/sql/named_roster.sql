-- The roster rows that name a driver.
SELECT *, upper(trim(driver_code, ' ')) AS driver FROM driver_roster WHERE driver <> ''
