"""What changed in the published summary from one refresh to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.plans import covid, pipeline, summary
from feedfold.sources.feeds import read_tables
from feedfold.sources.tables import TableStore

EARLIER_REFRESH = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)


def changed_values(old: DataFrame, new: DataFrame, key: str = "country") -> DataFrame:
    """(key, measure, old_value, new_value) for every measure that differs between two keyed tables.

    A key that only one table has gives a row for each measure, the other side's value null.
    """
    measures = [c for c in new.columns if c != key]
    sides = old.select(key, F.struct(*measures).alias("old")).join(
        new.select(key, F.struct(*measures).alias("new")), key, "full_outer")
    cells = sides.select(key, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").cast("decimal(22,2)").alias("old_value"),
                 F.col(f"new.{m}").cast("decimal(22,2)").alias("new_value")) for m in measures])))
    return cells.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def publish_changes(rows: DataFrame, store: TableStore, name: str = pipeline.SUMMARY_TABLE) -> DataFrame:
    """Publish the summary over the table of that name and return what changed in it.

    The earlier table is read by its name and kept in the shared folder before it is replaced.
    """
    earlier = store.read(name).checkpoint()
    return changed_values(earlier, pipeline.publish(rows, store, name))


def summary_changes(spark: SparkSession, folder: str, store: TableStore | None = None,
                    name: str = pipeline.SUMMARY_TABLE, earlier: dt.datetime = EARLIER_REFRESH) -> DataFrame:
    """Publish the summary of what had landed by ``earlier``, then that of all rows; return the changes.

    The newer summary stays published under ``name``, by default in a new namespace.
    """
    store = store or pipeline.fresh_store(spark, "published")
    feeds = read_tables(spark, folder, [f.table for f in covid.FEEDS]).values()
    landed = [df.where(F.col("landed_at") <= F.lit(earlier)) for df in feeds]
    pipeline.publish(summary.country_summary(*landed, steady_ties=True), store, name)
    return publish_changes(summary.country_summary(*feeds, steady_ties=True), store, name)
