"""Loading the feeds from landed CSV files into staging tables, with control totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.operators import profile
from feedfold.plans import covid
from feedfold.plans.staging import staged_feed
from feedfold.session import wide_rows
from feedfold.sources.files import read_csv
from feedfold.sources.tables import TableStore


def control_totals(table: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_rows, total): the sum of each column's numbers or text lengths.

    Whole numbers are summed exactly, so a source that is summed elsewhere gives the same total.
    """
    sums = []
    for i, f in enumerate(table.schema.fields):
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            col = F.length(col)
        elif isinstance(f.dataType, T.LongType):
            col = col.cast("decimal(20,0)")
        sums.append(F.coalesce(F.sum(col).cast("double"), F.lit(0.0)).alias(f"t{i}"))
    totals = table.agg(F.count("*").alias("n_rows"), *sums)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "n_rows", F.col(f"t{i}").alias("total"))
        for i, name in enumerate(table.columns)])))


def stage_csv_files(spark: SparkSession, files: Mapping[str, str], store: TableStore,
                    names: Mapping[str, str] | None = None) -> DataFrame:
    """Load each feed's CSV files into a clean typed staging table; report every staged column.

    ``files`` gives the folder of each feed's files by the feed's label, ``names`` the tables to
    replace (by default named like the labels).  Columns bind by position, and files with another
    number of columns are an error.  Missing-value tokens are filled, rates rounded.  Rows and
    totals are taken from the written tables, missing values from the files, which are parsed
    once and kept in the shared folder.
    """
    names = {f.label: f.label for f in covid.FEEDS} | dict(names or {})
    report = None
    with wide_rows(spark):
        for feed in covid.FEEDS:
            table_name = names[feed.label]
            rows = read_csv(spark, files[feed.label], covid.landed_schema(feed), multiline=True, by="position").checkpoint()
            table = store.replace(table_name, staged_feed(rows, feed))
            columns = (control_totals(table, table_name).join(profile.null_profile(rows, table_name), ["table_name", "column_name"])
                       .select("table_name", "column_name", "n_rows", "n_missing", "total"))
            report = columns if report is None else report.unionByName(columns)
        return report.checkpoint()
