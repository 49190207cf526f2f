"""Daily and monthly series against SQL, plain Python and the laws they keep."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedfold.plans import panels, panels_sql
from feedfold.plans.reports import latest_report_per_country_date
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (panels.interpolate_case_totals, panels_sql.INTERPOLATE_CASE_TOTALS_SQL, ["country", "report_date"]),
    (panels.continent_month_rollup, panels_sql.CONTINENT_MONTH_ROLLUP_SQL, ["level", "area", "month"]),
    (panels.daily_country_panel, panels_sql.DAILY_COUNTRY_PANEL_SQL, ["country", "report_date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, key, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, path), duckdb_result(path, sql), key=key)


def day(n):
    return dt.date(2021, 1, 1) + dt.timedelta(days=n)


def test_gaps_are_filled_in_a_line(spark):
    # Made-up series: gaps at both ends, a falling total, a single day and a key without any value.
    series = {"A": {0: None, 2: 10, 3: None, 7: 30, 8: 12, 10: None}, "B": {4: 5}, "C": {0: None, 3: None}}
    rows = [(k, day(n), v, None) for k, days in series.items() for n, v in days.items()]
    df = spark.createDataFrame(rows, "k string, report_date date, v long, w long")
    found = {(r.k, r.report_date): (r.is_reported, r.v, r.w) for r in panels.interpolate_daily(df, "k", ["v", "w"]).collect()}
    expected = {}
    for k, days in series.items():
        known = {n: v for n, v in days.items() if v is not None}
        for n in range(min(days), max(days) + 1):
            a, b = max((x for x in known if x <= n), default=None), min((x for x in known if x >= n), default=None)
            value = None if a is None or b is None else known[a] if a == b else known[a] + (known[b] - known[a]) * (n - a) / (b - a)
            expected[k, day(n)] = (n in days, value, None)
    assert found.keys() == expected.keys()
    for key, (reported, value, other) in expected.items():
        assert found[key] == (reported, pytest.approx(value) if value is not None else None, other)


def test_reported_days_keep_their_totals(spark, odd):
    filled = panels.interpolate_case_totals(spark, odd).where("is_reported")
    latest = latest_report_per_country_date(spark, odd)
    both = latest.join(filled.withColumnsRenamed({m: f"f_{m}" for m in panels.CASE_TOTALS}), ["country", "report_date"], "full_outer")
    changed = " or ".join(f"{m} is not null and not {m} <=> f_{m}" for m in panels.CASE_TOTALS)
    assert both.where(f"is_reported is null or landed_at is null or {changed}").count() == 0


def test_levels_add_up_to_the_world(spark, odd):
    sums = defaultdict(lambda: defaultdict(int))
    for r in panels.continent_month_rollup(spark, odd).collect():
        for c in ("deceased", "confirmed", "recovered", "n_countries"):
            sums[r.month, c][r.level] += r[c]
    assert sums and all(len(set(levels.values())) == 1 and len(levels) == 3 for levels in sums.values())


def test_unlisted_countries_and_aggregates(spark):
    # Made-up codes: a repeated name, one without a continent and an aggregate.
    codes = spark.createDataFrame([("B", " aa ", "East", False), ("A", "AA", "West", False), ("C", "bb", "", False), ("W", "all", None, True)],
                                  "iso_code string, name string, continent string, is_aggregate boolean")
    daily = spark.createDataFrame([(c, day(0), 1, None, -2) for c in ("AA", "BB", "CC", "ALL")],
                                  "country string, report_date date, dailydeceased long, dailyconfirmed long, dailyrecovered long")
    rows = {(r.level, r.area): tuple(r)[3:] for r in panels.month_rollup(daily, codes).collect()}
    assert rows == {("country", "AA"): (1, 0, -2, 1), ("country", "BB"): (1, 0, -2, 1), ("country", "CC"): (1, 0, -2, 1),
                    ("continent", "West"): (1, 0, -2, 1), ("continent", "unknown"): (2, 0, -4, 2), ("world", "world"): (3, 0, -6, 3)}


def test_latest_value_is_chosen_per_measure(spark):
    # Made-up reports: the last one lacks a measure, and two land together.
    t = [dt.datetime(2021, 1, n) for n in (1, 2, 3)]
    df = spark.createDataFrame([("x", t[0], 1, 1.0), ("x", t[1], 7, 2.0), ("x", t[1], 5, 3.0), ("x", t[2], None, float("nan")),
                                ("y", t[0], None, None)], "k string, landed_at timestamp, a long, b double")
    assert {tuple(r) for r in panels.latest_values(df, ["k"], ["a", "b"]).collect()} == {("x", 7, 3.0), ("y", None, None)}


def test_sources_are_compared_by_value(spark):
    # Made-up figures: sources that agree, differ, repeat, lack a value or write the key otherwise.
    def source(*rows):
        return spark.createDataFrame(rows, "country_name string, dateofrecord string, m long, n long")

    sources = {"feed": source((" aa", "2021-01-02", 5, 1), ("AA", "02-01-2021", 4, None), (None, "2021-01-02", 9, 9), ("b", "?", 9, 9)),
               "file": source(("Aa ", "02/01/2021", 5, 2)), "document": source(("c", "2021-01-02", None, 3))}
    rows = {(r.country, r.measure): (r.value, r.feed_value, r.file_value, r.document_value, r.agree)
            for r in panels.combine_sources(sources, ["m", "n"]).collect()}
    assert rows == {("AA", "m"): (5, 5, 5, None, True), ("AA", "n"): (2, 1, 2, None, False), ("C", "n"): (3, None, None, 3, None)}


def test_combined_sources_ignore_repeated_rows(spark, odd):
    combined = panels.combine_case_sources(spark, odd)
    assert combined.count() == combined.dropDuplicates(["country", "report_date", "measure"]).count() > 0
    assert combined.where("value < greatest(feed_value, file_value, document_value)").count() == 0
    assert combined.where(F.col("agree") & (F.col("feed_value") != F.col("value"))).count() == 0
