"""Expected-result SQL (DuckDB dialect) for the feed reports, one constant per report.

Each statement reads the landed tables as views named after them and states what the
matching Spark job returns.  Tests run both and compare the rows.
"""

# Distinct upper-cased keys per feed.
DISTINCT_COUNTRIES_SQL = """
SELECT DISTINCT 'vaccinations' AS feed, upper(country) AS country FROM vaccination_reports WHERE country IS NOT NULL
UNION
SELECT DISTINCT 'daily_cases', upper(country_name) FROM case_reports WHERE country_name IS NOT NULL
UNION
SELECT DISTINCT 'indicators', upper(location) FROM indicator_reports WHERE location IS NOT NULL
"""

# Upper-cased names found in both the indicator and the daily-case feeds.
COMMON_KEYS_SQL = """
SELECT DISTINCT upper(location) AS country FROM indicator_reports
WHERE location IS NOT NULL
  AND upper(location) IN (SELECT upper(country_name) FROM case_reports WHERE country_name IS NOT NULL)
"""

# Daily-case rows whose upper-cased country is an upper-cased indicator location.
KEEP_COMMON_KEYS_SQL = """
SELECT dateofrecord, country_code, upper(country_name) AS country_name, dailydeceased, totaldeceased,
       dailyconfirmed, dailyrecovered, totalconfirmed, totalrecovered, landed_at
FROM case_reports
WHERE country_name IS NOT NULL
  AND upper(country_name) IN (SELECT upper(location) FROM indicator_reports WHERE location IS NOT NULL)
"""

# Rows and widths of the three feed tables.
TABLE_AUDIT_SQL = """
SELECT 'vaccination_reports' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 16 AS n_columns FROM vaccination_reports
UNION ALL SELECT 'case_reports', CAST(count(*) AS BIGINT), 10 FROM case_reports
UNION ALL SELECT 'indicator_reports', CAST(count(*) AS BIGINT), 60 FROM indicator_reports
"""

# Exact repeated rows per feed.
DUPLICATE_REPORT_SQL = """
SELECT t AS table_name, n AS n_rows, d AS n_distinct, n - d AS n_extra_copies FROM (
  SELECT 'vaccination_reports' AS t, (SELECT count(*) FROM vaccination_reports)::BIGINT AS n,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM vaccination_reports))::BIGINT AS d
  UNION ALL
  SELECT 'case_reports', (SELECT count(*) FROM case_reports)::BIGINT,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM case_reports))::BIGINT
  UNION ALL
  SELECT 'indicator_reports', (SELECT count(*) FROM indicator_reports)::BIGINT,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM indicator_reports))::BIGINT)
"""

# The indicator feed without exact repeats.
DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM indicator_reports"

# Vaccination text values longer than 20 characters.
WIDTH_VIOLATIONS_SQL = """
SELECT column_name, value, CAST(length(value) AS INTEGER) AS n_chars, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT 'country' AS column_name, country AS value FROM vaccination_reports
      UNION ALL SELECT 'iso_code', iso_code FROM vaccination_reports
      UNION ALL SELECT 'vaccines', vaccines FROM vaccination_reports
      UNION ALL SELECT 'source_name', source_name FROM vaccination_reports)
WHERE length(value) > 20
GROUP BY column_name, value
"""

# Every stored key spelling per feed.
KEY_VARIANT_REPORT_SQL = """
SELECT feed, spelling, upper(trim(spelling)) AS norm_key, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT 'vaccinations' AS feed, country AS spelling FROM vaccination_reports
      UNION ALL SELECT 'daily_cases', country_name FROM case_reports
      UNION ALL SELECT 'indicators', location FROM indicator_reports)
WHERE spelling IS NOT NULL
GROUP BY feed, spelling
"""

# Rows per feed for every upper-cased key.
COUNTRY_MATCH_REPORT_SQL = """
SELECT country,
       CAST(count(*) FILTER (WHERE feed = 'v') AS BIGINT) AS n_vaccination_rows,
       CAST(count(*) FILTER (WHERE feed = 'c') AS BIGINT) AS n_case_rows,
       CAST(count(*) FILTER (WHERE feed = 'i') AS BIGINT) AS n_indicator_rows,
       count(*) FILTER (WHERE feed = 'v') > 0 AND count(*) FILTER (WHERE feed = 'c') > 0
         AND count(*) FILTER (WHERE feed = 'i') > 0 AS in_all_feeds
FROM (SELECT 'v' AS feed, upper(country) AS country FROM vaccination_reports WHERE country <> ''
      UNION ALL SELECT 'c', upper(country_name) FROM case_reports WHERE country_name <> ''
      UNION ALL SELECT 'i', upper(location) FROM indicator_reports WHERE location <> '')
GROUP BY country
"""

# Stored spellings matching no name of the country list.
UNKNOWN_COUNTRY_KEYS_SQL = """
SELECT feed, spelling, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT 'vaccinations' AS feed, country AS spelling FROM vaccination_reports
      UNION ALL SELECT 'daily_cases', country_name FROM case_reports
      UNION ALL SELECT 'indicators', location FROM indicator_reports)
WHERE spelling IS NOT NULL AND spelling <> ''
  AND upper(trim(spelling)) NOT IN (SELECT upper(name) FROM country_codes)
GROUP BY feed, spelling
"""

# Report-date text read in one of three layouts, or null.
_PARSED = """CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE
  WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime({c}, '%d-%m-%Y')::DATE
  WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%d/%m/%Y')::DATE
END"""

_DATED = """(SELECT 'vaccination_reports' AS table_name, 'vaccinations' AS feed, country AS key, date AS d, landed_at FROM vaccination_reports
 UNION ALL SELECT 'case_reports', 'daily_cases', country_name, dateofrecord, landed_at FROM case_reports
 UNION ALL SELECT 'indicator_reports', 'indicators', location, Date_noted, landed_at FROM indicator_reports)"""

# Report-date layouts per feed.
DATE_FORMAT_REPORT_SQL = f"""
SELECT table_name, format, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT table_name,
         CASE WHEN d IS NULL OR d = '' THEN 'missing'
              WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
              WHEN regexp_full_match(d, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AND try_strptime(d, '%d-%m-%Y') IS NOT NULL THEN 'dd-MM-yyyy'
              WHEN regexp_full_match(d, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(d, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
              ELSE 'other' END AS format
  FROM {_DATED})
GROUP BY table_name, format
"""

# Rows landed more than seven days after their report date, per feed.
LATE_ROWS_REPORT_SQL = f"""
SELECT table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE rd IS NULL) AS BIGINT) AS n_undated,
       CAST(count(*) FILTER (WHERE rd IS NOT NULL AND epoch_us(landed_at) > epoch_us(rd::TIMESTAMP) + 7 * 86400000000) AS BIGINT) AS n_late
FROM (SELECT table_name, landed_at, {_PARSED.format(c='d')} AS rd FROM {_DATED})
GROUP BY table_name
"""

# Latest readable report date and landing per feed and trimmed key.
COUNTRY_FRESHNESS_SQL = f"""
SELECT feed, upper(trim(key)) AS country, max({_PARSED.format(c='d')}) AS last_report_date,
       max(landed_at) AS last_landed_at, CAST(count(*) AS BIGINT) AS n_rows
FROM {_DATED}
WHERE key IS NOT NULL AND trim(key) <> ''
GROUP BY feed, upper(trim(key))
"""

# Most recently landed daily-case report per trimmed country and report date.
LATEST_REPORT_PER_COUNTRY_DATE_SQL = f"""
SELECT country, report_date, dailydeceased, totaldeceased, dailyconfirmed, dailyrecovered,
       totalconfirmed, totalrecovered, landed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY country, report_date
            ORDER BY landed_at DESC, dailydeceased DESC NULLS LAST, totaldeceased DESC NULLS LAST,
                     dailyconfirmed DESC NULLS LAST, dailyrecovered DESC NULLS LAST,
                     totalconfirmed DESC NULLS LAST, totalrecovered DESC NULLS LAST) AS rn
  FROM (SELECT upper(trim(country_name)) AS country, {_PARSED.format(c='dateofrecord')} AS report_date,
               dailydeceased, totaldeceased, dailyconfirmed, dailyrecovered, totalconfirmed,
               totalrecovered, landed_at
        FROM case_reports)
  WHERE country IS NOT NULL AND country <> '' AND report_date IS NOT NULL)
WHERE rn = 1
"""

# The vaccination feed with its four 20-character text columns cut to width.
ENFORCE_TEXT_WIDTHS_SQL = """
SELECT substring(country, 1, 20) AS country, substring(iso_code, 1, 20) AS iso_code, date,
       total_vaccinations, people_vaccinated, people_fully_vaccinated, daily_vaccinations_raw,
       daily_vaccinations, total_vaccinations_per_hundred, people_vaccinated_per_hundred,
       people_fully_vaccinated_per_hundred, daily_vaccinations_per_million,
       substring(vaccines, 1, 20) AS vaccines, substring(source_name, 1, 20) AS source_name,
       source_website, landed_at
FROM vaccination_reports
"""

# Daily-case rows with no null column.
DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM case_reports
WHERE dateofrecord IS NOT NULL AND country_code IS NOT NULL AND country_name IS NOT NULL
  AND dailydeceased IS NOT NULL AND totaldeceased IS NOT NULL AND dailyconfirmed IS NOT NULL
  AND dailyrecovered IS NOT NULL AND totalconfirmed IS NOT NULL AND totalrecovered IS NOT NULL
  AND landed_at IS NOT NULL
"""

# Weekly confirmed cases from the latest report per country and date, with the previous week.
WEEKLY_CASE_TREND_SQL = f"""
WITH daily AS ({LATEST_REPORT_PER_COUNTRY_DATE_SQL}),
weekly AS (
  SELECT country, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
         CAST(sum(coalesce(dailyconfirmed, 0)) AS BIGINT) AS confirmed, CAST(count(*) AS BIGINT) AS n_days
  FROM daily GROUP BY 1, 2)
SELECT w.country, w.week_start, w.confirmed, w.n_days, p.confirmed AS previous_confirmed,
       w.confirmed - p.confirmed AS change
FROM weekly w LEFT JOIN weekly p ON p.country = w.country AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

# Latest vaccination figures per trimmed country with the indicator feed's largest population.
VACCINATION_COVERAGE_SQL = f"""
WITH v AS (
  SELECT upper(trim(country)) AS country, {_PARSED.format(c='date')} AS report_date, landed_at,
         people_vaccinated, people_fully_vaccinated
  FROM vaccination_reports),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY report_date DESC, landed_at DESC,
             people_vaccinated DESC NULLS LAST, people_fully_vaccinated DESC NULLS LAST) AS rn
    FROM v WHERE country IS NOT NULL AND country <> '' AND report_date IS NOT NULL) WHERE rn = 1),
pop AS (
  SELECT upper(trim(location)) AS country, max(population) AS population FROM indicator_reports
  WHERE location IS NOT NULL AND trim(location) <> '' GROUP BY 1)
SELECT l.country, l.report_date, l.people_vaccinated, l.people_fully_vaccinated, p.population,
       CASE WHEN p.population > 0 THEN l.people_vaccinated / p.population END AS vaccinated_share,
       CASE WHEN p.population > 0 THEN l.people_fully_vaccinated / p.population END AS fully_vaccinated_share
FROM latest l LEFT JOIN pop p ON p.country = l.country
"""

# Summary keys longer than the 30 characters the published table holds.
PUBLISHED_REJECTS_SQL = """
SELECT country, CAST(length(country) AS INTEGER) AS n_chars, 'key longer than 30 characters' AS reason
FROM (SELECT DISTINCT upper(CASE WHEN country IS NULL OR country = '' THEN '0' ELSE country END) AS country
      FROM vaccination_reports) v
WHERE length(country) > 30
  AND country IN (SELECT upper(CASE WHEN country_name IS NULL OR country_name = '' THEN '0' ELSE country_name END) FROM case_reports)
  AND country IN (SELECT upper(CASE WHEN location IS NULL OR location = '' THEN '0' ELSE location END) FROM indicator_reports)
"""

# Per feed and trimmed key, whole days between its latest landing and the feed's latest landing.
STALE_COUNTRIES_SQL = f"""
WITH fresh AS ({COUNTRY_FRESHNESS_SQL}),
feed_latest AS (SELECT feed, max(last_landed_at) AS feed_last_landed_at FROM fresh GROUP BY feed)
SELECT f.feed, f.country, f.last_landed_at, l.feed_last_landed_at,
       CAST(floor((epoch_us(l.feed_last_landed_at) - epoch_us(f.last_landed_at)) / 86400000000) AS BIGINT) AS days_behind,
       floor((epoch_us(l.feed_last_landed_at) - epoch_us(f.last_landed_at)) / 86400000000) > 30 AS is_stale
FROM fresh f JOIN feed_latest l ON l.feed = f.feed
"""
