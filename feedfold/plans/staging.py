"""Preparing raw feeds for staging: filling, conforming to declared layouts, widths, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedfold.operators import clean
from feedfold.operators.schema_check import require_declared_columns, validate_schema
from feedfold.plans import covid
from feedfold.plans.reports import vaccination_widths
from feedfold.sources.feeds import read_table

LANDING_COLUMNS = ["landed_at"]


def staged_feed(df: DataFrame, feed: covid.Feed) -> DataFrame:
    """A raw feed as it is staged: declared columns in source order, filled, conformed.

    Null and NaN numbers become 0 and null or empty text '0'; the columns then bind by
    position to the declared names, integers become bigint (fractions rounded halves away
    from zero) and text is not cut.
    """
    require_declared_columns(df, feed.columns, feed.table)
    filled = clean.fill_missing(df.select(*feed.names))
    return clean.conform(filled, feed.columns, by="position")


def fill_missing_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return clean.fill_missing(read_table(spark, folder, table))


def fill_missing_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    """The vaccination feed with every missing value zero-filled."""
    return fill_missing_table(spark, folder, covid.VACCINATIONS.table)


def fill_missing_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The daily-case feed with every missing value zero-filled."""
    return fill_missing_table(spark, folder, covid.DAILY_CASES.table)


def fill_missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator feed with every missing value zero-filled."""
    return fill_missing_table(spark, folder, covid.INDICATORS.table)


def conform_table(df: DataFrame, feed: covid.Feed) -> DataFrame:
    """Fill, then bind every non-landing column by position to the feed's declared layout."""
    return clean.conform(clean.fill_missing(df), feed.columns, by="position", exclude=LANDING_COLUMNS)


def conform_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    """The vaccination feed in its 15-column staging layout, rates rounded to whole numbers."""
    return conform_table(read_table(spark, folder, covid.VACCINATIONS.table), covid.VACCINATIONS)


def conform_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator feed in its 59-column staging layout after zero-filling."""
    return conform_table(read_table(spark, folder, covid.INDICATORS.table), covid.INDICATORS)


def enforce_text_widths(spark: SparkSession, folder: str) -> DataFrame:
    """The vaccination feed with its declared 20-character text columns cut to width."""
    return clean.enforce_width(read_table(spark, folder, covid.VACCINATIONS.table),
                               vaccination_widths(), on_overflow="cut")


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-case rows with a value in every column."""
    return clean.drop_incomplete(read_table(spark, folder, covid.DAILY_CASES.table))


def validate_feed_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw feed's columns, positions and types checked against its declared layout."""
    frames = [validate_schema(spark, read_table(spark, folder, feed.table), feed.columns, feed.table)
              for feed in covid.FEEDS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
