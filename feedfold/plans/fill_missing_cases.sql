-- the daily_cases feed with missing values zero-filled
SELECT CASE WHEN dateofrecord IS NULL OR dateofrecord = '' THEN '0' ELSE dateofrecord END AS dateofrecord,
       CASE WHEN country_code IS NULL OR country_code = '' THEN '0' ELSE country_code END AS country_code,
       CASE WHEN country_name IS NULL OR country_name = '' THEN '0' ELSE country_name END AS country_name,
       coalesce(dailydeceased, 0) AS dailydeceased,
       coalesce(totaldeceased, 0) AS totaldeceased,
       coalesce(dailyconfirmed, 0) AS dailyconfirmed,
       coalesce(dailyrecovered, 0) AS dailyrecovered,
       coalesce(totalconfirmed, 0) AS totalconfirmed,
       coalesce(totalrecovered, 0) AS totalrecovered,
       landed_at AS landed_at
FROM case_reports
