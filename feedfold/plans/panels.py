"""Daily and monthly series per country, free of repeated, revised and missing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedfold.functions.dates import parse_report_date
from feedfold.functions.values import is_missing, trimmed_key
from feedfold.plans import covid
from feedfold.plans.documents import decode_case_documents
from feedfold.plans.landed_files import parse_case_lines
from feedfold.plans.reports import latest_report_per_country_date
from feedfold.sources.feeds import read_table

CASE_TOTALS = ["totaldeceased", "totalconfirmed", "totalrecovered"]
#: What each feed adds to the daily panel.
PANEL_MEASURES = {
    covid.DAILY_CASES: ["dailyconfirmed", "dailydeceased"],
    covid.VACCINATIONS: ["daily_vaccinations", "people_vaccinated"],
    covid.INDICATORS: ["new_tests", "hosp_patients", "reproduction_rate", "stringency_index"],
}


def _keyed_by_day(df: DataFrame, key: str, date: str, values: list[Column]) -> DataFrame:
    """``country``, ``report_date`` and the values of rows with a usable key and a readable date."""
    return (df.select(trimmed_key(F.col(key)).alias("country"), parse_report_date(F.col(date)).alias("report_date"), *values)
            .where((F.col("country") != "") & F.col("report_date").isNotNull()))


# --- gaps in cumulative series -------------------------------------------------------------------


def with_missing_days(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """One row per calendar day from a key's first to its last ``report_date``; added days have nulls."""
    following = F.lead("report_date").over(Window.partitionBy(key).orderBy("report_date"))
    bounded = df.select(key, F.col("report_date").alias("_reported"), *measures, F.coalesce(F.date_sub(following, 1), "report_date").alias("_last"))
    days = bounded.withColumn("day", F.explode(F.sequence("_reported", "_last")))
    return days.select(key, F.col("day").alias("report_date"),
                       *[F.when(F.col("day") == F.col("_reported"), F.col(m)).alias(m) for m in measures])


def _on_line(name: str) -> Column:
    """The value on the straight line between the known values before and after a day."""
    before, after = F.col(f"_before_{name}"), F.col(f"_after_{name}")
    share = F.date_diff("report_date", before["day"]) / F.date_diff(after["day"], before["day"])
    return before["value"] + (after["value"] - before["value"]) * share


def interpolate_daily(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Every calendar day from a key's first to its last ``report_date``, gaps filled in a line.

    ``df`` has one row per key and day.  Each measure is filled on its own, between the nearest
    days that have a value; outside them it stays null.  ``is_reported`` marks the days of ``df``.

    Each row brings the known values on both sides of it and then also yields the missing days
    that follow it, so no calendar is joined.  A window holds one key's days.
    """
    series = Window.partitionBy(key)
    earlier = series.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    later = series.orderBy(F.desc("report_date")).rowsBetween(Window.unboundedPreceding, -1)
    known = {m: F.when(F.col(m).isNotNull(), F.struct(F.col("report_date").alias("day"), F.col(m).cast("double").alias("value")))
             for m in measures}
    following = F.max("report_date").over(series.orderBy(F.desc("report_date")).rowsBetween(-1, -1))
    bounded = df.select(
        key, F.col("report_date").alias("_reported"), F.coalesce(F.date_sub(following, 1), "report_date").alias("_last"),
        *[F.last(known[m], ignorenulls=True).over(earlier).alias(f"_before_{m}") for m in measures],
        *[F.last(known[m], ignorenulls=True).over(later).alias(f"_after_{m}") for m in measures])
    days = bounded.withColumn("report_date", F.explode(F.sequence("_reported", "_last")))
    return days.select(
        key, "report_date", (F.col("report_date") == F.col("_reported")).alias("is_reported"),
        *[F.when(F.col(f"_before_{m}")["day"] == F.col("report_date"), F.col(f"_before_{m}")["value"])
          .otherwise(_on_line(m)).alias(m) for m in measures])


def interpolate_case_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative case figures per country for every day, with missing days and values on a line."""
    latest = latest_report_per_country_date(spark, folder)
    return interpolate_daily(latest.select("country", "report_date", *CASE_TOTALS), "country", CASE_TOTALS)


# --- totals by month and area ----------------------------------------------------------------------


def country_continents(codes: DataFrame) -> DataFrame:
    """``country``, ``continent`` and ``is_aggregate`` of each listed name; the smallest code wins."""
    entry = F.min(F.struct("iso_code", "continent", "is_aggregate"))
    return (codes.groupBy(trimmed_key(F.col("name")).alias("country")).agg(entry.alias("entry"))
            .select("country", "entry.continent", "entry.is_aggregate"))


def month_rollup(daily: DataFrame, codes: DataFrame) -> DataFrame:
    """Monthly cases of each country, of each continent and of the world.

    ``daily`` has one row per country and day.  It is summed per country and month first, so the
    continents are looked up, and the levels formed, over a few rows per country.
    """
    sums = {"deceased": "dailydeceased", "confirmed": "dailyconfirmed", "recovered": "dailyrecovered"}
    monthly = (daily.groupBy("country", F.trunc("report_date", "month").alias("month"))
               .agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(name) for name, c in sums.items()]))
    placed = (monthly.join(country_continents(codes), "country", "left").where("is_aggregate is not true")
              .withColumn("continent", F.coalesce(F.nullif("continent", F.lit("")), F.lit("unknown"))))
    level = F.grouping_id("month", "continent", "country")
    levels = placed.groupingSets([["month", "continent", "country"], ["month", "continent"], ["month"]],
                                 "month", "continent", "country")
    return levels.agg(level.alias("level"), *[F.sum(c).alias(c) for c in sums], F.count("*").alias("n_countries")).select(
        F.when(F.col("level") == 0, "country").when(F.col("level") == 1, "continent").otherwise("world").alias("level"),
        F.when(F.col("level") == 0, F.col("country")).when(F.col("level") == 1, F.col("continent")).otherwise("world").alias("area"),
        "month", *sums, "n_countries")


def continent_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cases, deaths and recoveries per country, continent and world, from the latest reports."""
    return month_rollup(latest_report_per_country_date(spark, folder), read_table(spark, folder, "country_codes"))


# --- feeds and sources side by side ------------------------------------------------------------------


def latest_values(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Per key, each measure's last landed value that isn't missing; of those tied the greatest."""
    types = {f.name: f.dataType for f in df.schema.fields}
    latest = [F.max(F.when(~is_missing(F.col(m), types[m]), F.struct("landed_at", m)))[m].alias(m) for m in measures]
    return df.groupBy(*keys).agg(*latest)


def daily_country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, vaccinations, tests and restrictions of each country and day, from all three feeds.

    Every feed is reduced to one row per country and day on its own.  Those rows are stacked and
    grouped once more, which takes no join and keeps the days that only one feed has.
    """
    keys, stacked = ["country", "report_date"], None
    for feed, measures in PANEL_MEASURES.items():
        rows = _keyed_by_day(read_table(spark, folder, feed.table), feed.key, feed.date_column, [*map(F.col, measures), F.col("landed_at")])
        part = latest_values(rows, keys, measures)
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    measures = [m for names in PANEL_MEASURES.values() for m in names]
    return stacked.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def combine_sources(sources: dict[str, DataFrame], measures: list[str]) -> DataFrame:
    """The greatest value of each source per country, day and measure, and whether the sources agree.

    ``agree`` is null where only one source has a value.
    """
    stacked = None
    for name, rows in sources.items():
        part = _keyed_by_day(rows, "country_name", "dateofrecord", [F.col(m).alias(f"{name}_{m}") for m in measures])
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    widest = stacked.groupBy("country", "report_date").agg(*[F.max(f"{name}_{m}").alias(f"{name}_{m}") for name in sources for m in measures])
    cells = widest.select("country", "report_date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{name}_{m}").alias(f"{name}_value") for name in sources]) for m in measures])))
    values = [F.col(f"{name}_value") for name in sources]
    present = sum((v.isNotNull().cast("int") for v in values), F.lit(0))
    return (cells.withColumn("value", F.greatest(*values)).where("value is not null")
            .select("country", "report_date", "measure", "value", *values,
                    F.when(present > 1, F.greatest(*values) == F.least(*values)).alias("agree")))


def combine_case_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative case figures of the feed table, the CSV files and the document export, compared."""
    return combine_sources({"feed": read_table(spark, folder, covid.DAILY_CASES.table),
                            "file": parse_case_lines(spark, folder),
                            "document": decode_case_documents(spark, folder)}, CASE_TOTALS)
