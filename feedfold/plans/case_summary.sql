-- daily_cases measures per key
WITH filled AS (
SELECT upper(CASE WHEN country_name IS NULL OR country_name = '' THEN '0' ELSE country_name END) AS k,
       coalesce(dailydeceased, 0) AS dailydeceased,
       coalesce(totaldeceased, 0) AS totaldeceased,
       coalesce(dailyconfirmed, 0) AS dailyconfirmed,
       coalesce(dailyrecovered, 0) AS dailyrecovered,
       coalesce(totalconfirmed, 0) AS totalconfirmed,
       coalesce(totalrecovered, 0) AS totalrecovered
FROM case_reports
)
SELECT k AS country_name,
       avg(dailydeceased) AS dailydeceased,
       max(totaldeceased) AS totaldeceased,
       avg(dailyconfirmed) AS dailyconfirmed,
       avg(dailyrecovered) AS dailyrecovered,
       max(totalconfirmed) AS totalconfirmed,
       max(totalrecovered) AS totalrecovered
FROM filled
GROUP BY k
