"""Expected-result SQL (DuckDB dialect) for the epidemic reports, one constant per job."""

from feedfold.plans.covid import INDICATORS
from feedfold.plans.panels_sql import _PANEL, DAILY_COUNTRY_PANEL_SQL
from feedfold.plans.reports_sql import _PARSED, LATEST_REPORT_PER_COUNTRY_DATE_SQL

# Runs of days whose seven-day incidence is at least 50 per 100,000 people.
EPIDEMIC_WAVES_SQL = f"""
WITH latest AS ({LATEST_REPORT_PER_COUNTRY_DATE_SQL}),
people AS (SELECT upper(trim(location)) AS country, max(population) AS population FROM indicator_reports GROUP BY 1 HAVING max(population) > 0),
days AS (
  SELECT country, CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM latest GROUP BY country),
weeks AS (
  SELECT country, report_date, population, coalesce(dailyconfirmed, 0) AS c, coalesce(dailydeceased, 0) AS d,
         sum(coalesce(dailyconfirmed, 0)) OVER (PARTITION BY country ORDER BY report_date ROWS 6 PRECEDING) AS week
  FROM days LEFT JOIN latest USING (country, report_date) JOIN people USING (country)),
runs AS (
  SELECT *, sum(CASE WHEN week * 100000 >= 50 * population THEN 0 ELSE 1 END) OVER (PARTITION BY country ORDER BY report_date) AS run FROM weeks)
SELECT country, min(report_date) AS first_day, max(report_date) AS last_day,
       arg_max(report_date, (week, -epoch(report_date))) AS peak_day, max(week) * 100000.0 / any_value(population) AS peak_incidence,
       CAST(sum(c) AS BIGINT) AS confirmed, CAST(sum(d) AS BIGINT) AS deceased
FROM runs WHERE week * 100000 >= 50 * population GROUP BY country, run
"""

# For every landing month the latest reports that had landed by its end, summed per report month.
CASES_AS_KNOWN_SQL = f"""
WITH usable AS (
  SELECT upper(trim(country_name)) AS country, {_PARSED.format(c='dateofrecord')} AS report_date, * EXCLUDE (country_name, dateofrecord)
  FROM case_reports),
kept AS (SELECT * FROM usable WHERE country <> '' AND report_date IS NOT NULL),
months AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS as_of_month FROM kept),
known AS (
  SELECT * FROM months JOIN kept ON landed_at < as_of_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY as_of_month, country, report_date
    ORDER BY landed_at DESC, dailydeceased DESC NULLS LAST, totaldeceased DESC NULLS LAST, dailyconfirmed DESC NULLS LAST,
             dailyrecovered DESC NULLS LAST, totalconfirmed DESC NULLS LAST, totalrecovered DESC NULLS LAST) = 1)
SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month, as_of_month, CAST(count(*) AS BIGINT) AS n_reports,
       CAST(coalesce(sum(dailyconfirmed), 0) AS BIGINT) AS confirmed, CAST(coalesce(sum(dailydeceased), 0) AS BIGINT) AS deceased
FROM known GROUP BY 1, 2
"""

_PROFILE = INDICATORS.names[INDICATORS.names.index("population"):]

# Periods over which successive landings bring a location the same demographic figure.
COUNTRY_PROFILE_HISTORY_SQL = f"""
WITH cells AS (
  {" UNION ALL ".join(f'''SELECT upper(trim(location)) AS country, '{c}' AS attribute, landed_at, max(CAST({c} AS DOUBLE)) AS value
  FROM indicator_reports WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND trim(location) <> '' GROUP BY ALL''' for c in _PROFILE)}),
periods AS (
  SELECT * FROM cells
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY country, attribute ORDER BY landed_at))
SELECT country, attribute, value, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY country, attribute ORDER BY landed_at) AS valid_to
FROM periods
"""

# Days on which a country's reports name a vaccine, and how many countries had it earlier.
VACCINE_ROLLOUT_SQL = f"""
WITH named AS (
  SELECT DISTINCT upper(trim(unnest(string_split(vaccines, ',')))) AS vaccine, upper(trim(country)) AS country, {_PARSED.format(c='date')} AS day
  FROM vaccination_reports),
reached AS (
  SELECT vaccine, country, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS n_days
  FROM named WHERE vaccine <> '' AND country <> '' AND day IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST((SELECT 1 + count(*) FROM reached o WHERE o.vaccine = r.vaccine AND o.first_day < r.first_day) AS BIGINT) AS position
FROM reached r
"""

# Correlation of each measure with cases and deaths of the same or a later day, per country.
LAGGED_CORRELATIONS_SQL = f"""
WITH panel AS ({DAILY_COUNTRY_PANEL_SQL}),
cells AS (UNPIVOT (SELECT country, report_date, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m, _ in _PANEL)} FROM panel)
          ON COLUMNS(* EXCLUDE (country, report_date)) INTO NAME measure VALUE v)
SELECT a.country, a.measure AS leader, b.measure AS outcome, CAST(lag AS INT) AS lag_days, CAST(count(*) AS BIGINT) AS n_pairs,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
FROM cells a CROSS JOIN (VALUES (0), (7), (14), (21), (28)) lags(lag)
JOIN cells b ON b.country = a.country AND b.report_date = a.report_date + lag AND b.measure <> a.measure
WHERE b.measure IN ('dailyconfirmed', 'dailydeceased')
GROUP BY ALL HAVING count(*) > 1
"""
