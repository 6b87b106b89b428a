-- The lap event of every complete source lap, without its publishing time.
-- uses: complete_source_laps
WITH rounded AS (
    SELECT *, [CASE WHEN us >= 0 THEN us // 100 + (us % 100 > 50 OR us % 200 = 150)::INT END
               FOR us IN [laptime_us, sector1_us, sector2_us, sector3_us]] AS ticks
    FROM complete_source_laps
), spelled AS (
    SELECT *, [printf('%02d:%02d:%02d:%04d', t // 36000000, t // 600000 % 60, t // 10000 % 60, t % 10000)
               FOR t IN ticks] AS texts
    FROM rounded
)
SELECT driver, lapnumber, texts[1] AS laptime, texts[2] AS sector1time, texts[3] AS sector2time,
       texts[4] AS sector3time, compound, race_year, race_round, session,
       sha1(concat_ws('|', race_year, race_round, session, driver, lapnumber, coalesce(texts[1], 'None'))) AS record_id
FROM spelled
