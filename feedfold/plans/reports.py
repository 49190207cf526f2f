"""Data-quality reports over the three raw feeds: keys, missing values, dates and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.functions.dates import date_format_label, parse_report_date
from feedfold.functions.values import normalize_key, trimmed_key
from feedfold.operators import keys as key_ops
from feedfold.operators import profile
from feedfold.operators.clean import declared_width
from feedfold.operators.latest import latest_per_key
from feedfold.plans import covid
from feedfold.sources.feeds import read_table

CASE_MEASURES = list(covid.CASE_SPEC)
CASE_MEASURES_IN_ORDER = [name for name, _ in covid.CASE_COLUMNS if name in covid.CASE_SPEC]


def _feed_frames(spark: SparkSession, folder: str) -> list[tuple[covid.Feed, DataFrame]]:
    return [(feed, read_table(spark, folder, feed.table)) for feed in covid.FEEDS]


def _feed_keys(spark: SparkSession, folder: str, labels=None) -> key_ops.FeedKeys:
    labels = labels or {f.table: f.label for f in covid.FEEDS}
    return [(labels[feed.table], df, feed.key) for feed, df in _feed_frames(spark, folder)]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct upper-cased keys of each feed."""
    return key_ops.distinct_keys(_feed_keys(spark, folder))


def common_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Countries named in both the indicator and the daily-case feeds, ignoring case."""
    return key_ops.common_keys(read_table(spark, folder, covid.INDICATORS.table), "location",
                               read_table(spark, folder, covid.DAILY_CASES.table), "country_name")


def keep_common_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-case rows whose country also appears in the indicator feed, key upper-cased."""
    cases = read_table(spark, folder, covid.DAILY_CASES.table)
    indicators = read_table(spark, folder, covid.INDICATORS.table)
    locations = (indicators.where(F.col("location").isNotNull())
                 .select(normalize_key(F.col("location")).alias("country")))
    return key_ops.keep_keys(cases, "country_name", locations)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null or NaN) per column of each raw feed."""
    return _union([profile.null_profile(df, feed.table) for feed, df in _feed_frames(spark, folder)])


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and present-value count of each indicator column."""
    return profile.schema_profile(read_table(spark, folder, covid.INDICATORS.table))


def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and width of each feed table."""
    return _union([profile.table_shape(df, feed.table) for feed, df in _feed_frames(spark, folder)])


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per feed."""
    return _union([profile.duplicate_counts(df, feed.table) for feed, df in _feed_frames(spark, folder)])


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator feed with exact repeated rows removed, one copy of each kept."""
    return read_table(spark, folder, covid.INDICATORS.table).dropDuplicates()


def vaccination_widths() -> dict[str, int]:
    return {name: declared_width(decl) for name, decl in covid.VACCINATION_COLUMNS
            if declared_width(decl)}


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Vaccination text values longer than their declared width."""
    return profile.width_violations(read_table(spark, folder, covid.VACCINATIONS.table),
                                    vaccination_widths())


def int_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values of declared-int columns that do not fit 32 bits."""
    frames = []
    for feed, df in _feed_frames(spark, folder):
        cols = [name for name, decl in feed.columns if decl == "int"]
        frames.append(profile.int_range_violations(df, feed.table, cols))
    return _union(frames)


def key_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored spelling of each key per feed, with its normalised form and row count."""
    return key_ops.key_variants(_feed_keys(spark, folder))


def country_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed for every upper-cased key, and whether it reaches the three-feed summary."""
    labels = {covid.VACCINATIONS.table: "vaccination", covid.DAILY_CASES.table: "case",
              covid.INDICATORS.table: "indicator"}
    return key_ops.match_report(_feed_keys(spark, folder, labels))


def unknown_country_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored key spellings that match no name of the landed country list."""
    return key_ops.unknown_keys(_feed_keys(spark, folder), read_table(spark, folder, "country_codes"))


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, feed, key, date_text, landed_at) stacked over the three feeds."""
    return _union([
        df.select(F.lit(feed.table).alias("table_name"), F.lit(feed.label).alias("feed"),
                  F.col(feed.key).alias("key"), F.col(feed.date_column).alias("date_text"),
                  F.col("landed_at"))
        for feed, df in _feed_frames(spark, folder)])


def date_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each feed writes its report dates, counted per layout."""
    return (_dated(spark, folder)
            .groupBy("table_name", date_format_label(F.col("date_text")).alias("format"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


MICROS_PER_DAY = 86_400_000_000


def late_rows_report(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    """Rows per feed, rows without a readable report date, and rows landed over ``late_days`` late.

    Times are compared in microseconds since the epoch, so the session time zone plays no part.
    """
    dated = _dated(spark, folder).withColumn("report_date", parse_report_date(F.col("date_text")))
    report_start = F.unix_date(F.col("report_date")).cast("bigint") * F.lit(MICROS_PER_DAY)
    late = F.unix_micros(F.col("landed_at")) > report_start + F.lit(late_days * MICROS_PER_DAY)
    return dated.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("report_date").isNull()).alias("n_undated"),
        F.count_if(F.col("report_date").isNotNull() & late).alias("n_late"))


def country_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and trimmed key: latest readable report date, latest landing and row count."""
    dated = _dated(spark, folder).withColumn("country", trimmed_key(F.col("key")))
    return (dated.where(F.col("country").isNotNull() & (F.col("country") != ""))
            .groupBy("feed", "country")
            .agg(F.max(parse_report_date(F.col("date_text"))).alias("last_report_date"),
                 F.max("landed_at").alias("last_landed_at"),
                 F.count(F.lit(1)).alias("n_rows")))


def keyed_case_reports(cases: DataFrame) -> DataFrame:
    """Daily-case rows with a usable (country, report_date) key, others left out."""
    return (cases.select(trimmed_key(F.col("country_name")).alias("country"),
                         parse_report_date(F.col("dateofrecord")).alias("report_date"),
                         *CASE_MEASURES_IN_ORDER, "landed_at")
            .where(F.col("country").isNotNull() & (F.col("country") != "")
                   & F.col("report_date").isNotNull()))


def latest_report_per_country_date(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently landed daily-case report per country and report date."""
    keyed = keyed_case_reports(read_table(spark, folder, covid.DAILY_CASES.table))
    latest = latest_per_key(keyed, ["country", "report_date"], ["landed_at", *CASE_MEASURES_IN_ORDER])
    return latest.select("country", "report_date", *CASE_MEASURES_IN_ORDER, "landed_at")


def approx_distinct_countries(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct upper-cased keys per feed (HyperLogLog++).

    A relative standard deviation of 1 % puts a 5 % bound five deviations away; small key
    counts are counted almost exactly by the sketch's sparse form.
    """
    return _union([
        df.agg(F.count(F.lit(1)).alias("exact_rows"),
               F.approx_count_distinct(normalize_key(F.col(feed.key)), rsd).alias("approx_keys"))
          .select(F.lit(feed.table).alias("table_name"), "exact_rows", "approx_keys")
        for feed, df in _feed_frames(spark, folder)])


def approx_daily_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Estimated median and 90th percentile of daily confirmed cases per upper-cased country.

    ``percentile_approx`` keeps a bounded sketch per key and merges sketches across tasks,
    so a key with a third of all rows needs no more memory than any other.  Its rank error is
    at most n / ``accuracy``: 0.1 % of each key's values by default, inside a 1 % target.
    """
    cases = read_table(spark, folder, covid.DAILY_CASES.table)
    q = F.percentile_approx(F.col("dailyconfirmed"), [0.5, 0.9], accuracy)
    return (cases.where(F.col("country_name").isNotNull())
            .groupBy(normalize_key(F.col("country_name")).alias("country_name"))
            .agg(F.count("dailyconfirmed").alias("n_values"), q.alias("_q"))
            .select("country_name", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def stale_countries(spark: SparkSession, folder: str, stale_days: int = 30) -> DataFrame:
    """Per feed and trimmed key: how far its latest landing trails the feed's latest landing.

    ``days_behind`` is the gap in whole days (24-hour periods); ``is_stale`` marks gaps over
    ``stale_days``.  The feed-wide latest landing is a one-row-per-feed aggregate joined back
    to the per-country rows, both far smaller than the feeds.
    """
    fresh = country_freshness(spark, folder)
    feed_latest = fresh.groupBy("feed").agg(F.max("last_landed_at").alias("feed_last_landed_at"))
    gap_us = F.unix_micros("feed_last_landed_at") - F.unix_micros("last_landed_at")
    days_behind = F.floor(gap_us / F.lit(MICROS_PER_DAY)).cast("bigint")
    return (fresh.join(feed_latest, on="feed")
            .select("feed", "country", "last_landed_at", "feed_last_landed_at",
                    days_behind.alias("days_behind"), (days_behind > F.lit(stale_days)).alias("is_stale")))
