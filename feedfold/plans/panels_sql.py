"""Expected-result SQL (DuckDB dialect) for the daily and monthly series, one constant per job."""

from feedfold.plans.reports_sql import _PARSED, LATEST_REPORT_PER_COUNTRY_DATE_SQL

_TOTALS = ("totaldeceased", "totalconfirmed", "totalrecovered")

# Every day of each country's cumulative figures; unknown values lie on a line between known ones.
INTERPOLATE_CASE_TOTALS_SQL = f"""
WITH latest AS ({LATEST_REPORT_PER_COUNTRY_DATE_SQL}),
days AS (
  SELECT country, CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM latest GROUP BY country)
SELECT d.country, d.report_date, l.country IS NOT NULL AS is_reported,
       {", ".join(f'''CASE WHEN a_{m}.report_date = d.report_date THEN CAST(a_{m}.{m} AS DOUBLE)
            ELSE a_{m}.{m} + (b_{m}.{m} - a_{m}.{m})
                 * CAST(d.report_date - a_{m}.report_date AS DOUBLE) / (b_{m}.report_date - a_{m}.report_date) END AS {m}'''
                  for m in _TOTALS)}
FROM days d LEFT JOIN latest l USING (country, report_date)
{" ".join(f'''ASOF LEFT JOIN (SELECT country, report_date, {m} FROM latest WHERE {m} IS NOT NULL) a_{m}
              ON a_{m}.country = d.country AND a_{m}.report_date <= d.report_date
ASOF LEFT JOIN (SELECT country, report_date, {m} FROM latest WHERE {m} IS NOT NULL) b_{m}
              ON b_{m}.country = d.country AND b_{m}.report_date >= d.report_date''' for m in _TOTALS)}
"""

# Monthly sums per country, continent and world over the latest reports.
CONTINENT_MONTH_ROLLUP_SQL = f"""
WITH latest AS ({LATEST_REPORT_PER_COUNTRY_DATE_SQL}),
codes AS (
  SELECT upper(trim(name)) AS country, arg_min(coalesce(nullif(continent, ''), 'unknown'), iso_code) AS continent,
         arg_min(is_aggregate, iso_code) AS is_aggregate
  FROM country_codes GROUP BY 1),
placed AS (
  SELECT l.*, date_trunc('month', report_date) AS month, coalesce(c.continent, 'unknown') AS continent
  FROM latest l LEFT JOIN codes c USING (country) WHERE NOT coalesce(c.is_aggregate, false)),
areas AS (
  SELECT 'country' AS level, country AS area, * FROM placed
  UNION ALL SELECT 'continent', continent, * FROM placed
  UNION ALL SELECT 'world', 'world', * FROM placed)
SELECT level, area, CAST(month AS DATE) AS month, CAST(coalesce(sum(dailydeceased), 0) AS BIGINT) AS deceased,
       CAST(coalesce(sum(dailyconfirmed), 0) AS BIGINT) AS confirmed, CAST(coalesce(sum(dailyrecovered), 0) AS BIGINT) AS recovered,
       CAST(count(DISTINCT country) AS BIGINT) AS n_countries
FROM areas GROUP BY ALL
"""


def _latest_value(measure: str, table: str, key: str, date: str) -> str:
    """One measure's winning value per country and day."""
    return f"""SELECT country, report_date, {measure} FROM (
      SELECT upper(trim({key})) AS country, {_PARSED.format(c=date)} AS report_date, {measure}, landed_at FROM {table}
      WHERE {measure} IS NOT NULL AND NOT isnan(CAST({measure} AS DOUBLE)))
    WHERE country <> '' AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, report_date ORDER BY landed_at DESC, {measure} DESC) = 1"""


_PANEL = [("dailyconfirmed", "case_reports"), ("dailydeceased", "case_reports"), ("daily_vaccinations", "vaccination_reports"),
          ("people_vaccinated", "vaccination_reports"), ("new_tests", "indicator_reports"), ("hosp_patients", "indicator_reports"),
          ("reproduction_rate", "indicator_reports"), ("stringency_index", "indicator_reports")]
_KEYS = {"case_reports": ("country_name", "dateofrecord"), "vaccination_reports": ("country", "date"),
         "indicator_reports": ("location", "Date_noted")}

# Each measure's last landed value per country and day, over every country and day of any feed.
DAILY_COUNTRY_PANEL_SQL = f"""
WITH keys AS (
  {" UNION ".join(f"SELECT upper(trim({k})) AS country, {_PARSED.format(c=d)} AS report_date FROM {t}" for t, (k, d) in _KEYS.items())})
SELECT country, report_date, {", ".join(m for m, _ in _PANEL)}
FROM keys {" ".join(f"LEFT JOIN ({_latest_value(m, t, *_KEYS[t])}) USING (country, report_date)" for m, t in _PANEL)}
WHERE country <> '' AND report_date IS NOT NULL
"""
