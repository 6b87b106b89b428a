-- uses: complete_source_laps
SELECT race_year, race_round, session, count(*) AS laps, count(*) FILTER (NOT complete) AS dropped,
       count(*) - count(driver) AS no_driver, count(*) FILTER (isnan(lapnumber) IS NOT FALSE) AS no_lapnumber,
       count(*) - count(laptime_us) AS no_laptime, count(*) - count(sector1_us) AS no_sector1,
       count(*) - count(sector2_us) AS no_sector2, count(*) - count(sector3_us) AS no_sector3,
       count(*) - count(compound) AS no_compound,
       count(DISTINCT driver) - count(DISTINCT driver) FILTER (complete) AS drivers_lost
FROM (SELECT *, source_row IN (SELECT source_row FROM complete_source_laps) AS complete FROM source_laps)
GROUP BY ALL
