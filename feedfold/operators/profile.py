"""Column and table profiles.

Each profile is one aggregate pass over the table (a single partial aggregate per task and
a one-row result), then a small reshaping into one row per column.  Nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.functions.values import FLOAT_TYPES, is_missing


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _rows_from_one_row(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    return one_row.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_missing): nulls, plus NaN in floating columns, per column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(is_missing(_col(f.name), f.dataType)).alias(f"c{i}")
                      for i, f in enumerate(fields)])
    return _rows_from_one_row(counts, [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.col(f"c{i}").cast("bigint").alias("n_missing"))
        for i, f in enumerate(fields)])


def schema_profile(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, n_non_null) with values neither null nor NaN counted."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(~is_missing(_col(f.name), f.dataType)).alias(f"c{i}")
                      for i, f in enumerate(fields)])
    return _rows_from_one_row(counts, [
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("n_non_null"))
        for i, f in enumerate(fields)])


def missing_total(df: DataFrame, cols: Iterable[str] | None = None) -> Column:
    """Aggregate expression: missing values (null, or NaN in floats) over the listed columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(df.columns if cols is None else cols)
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.count_if(is_missing(_col(c), types[c]))
    return total


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_rows, n_columns) of one table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), F.col("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"))


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_rows, n_distinct, n_extra_copies) over whole rows.

    Null equals null and NaN equals NaN, as in Spark's grouping.  Identical rows combine in
    the partial aggregate before the shuffle, so a row repeated a million times is cheap.
    """
    per_row = df.groupBy(*[_col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_extra_copies"))


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """(column_name, value, n_chars, n_rows) for text values longer than their declared width."""
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _col(c).alias("value"), F.lit(n).alias("width"))
        for c, n in widths.items()])))
    return (cells.where(F.length("value") > F.col("width"))
                 .groupBy("column_name", "value")
                 .agg(F.count(F.lit(1)).alias("n_rows"))
                 .select("column_name", "value", F.length("value").cast("int").alias("n_chars"),
                         "n_rows"))


INT32_MIN, INT32_MAX = -2147483648, 2147483647


def int_range_violations(df: DataFrame, table_name: str, cols: Iterable[str]) -> DataFrame:
    """(table_name, column_name, n_over, max_value) for declared-int columns that overflow int32.

    A value violates when, rounded halves away from zero, it lies outside the 32-bit range;
    nulls and NaN never violate.  ``max_value`` is the violating value of largest magnitude.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, structs = [], []
    for i, c in enumerate(cols):
        value = _col(c)
        dtype = types[c]
        if isinstance(dtype, FLOAT_TYPES):
            rounded = F.when(~F.isnan(value), F.round(value.cast("double"), 0))
        elif isinstance(dtype, T.StringType):
            rounded = F.round(value.try_cast("decimal(38,10)"), 0)
        else:
            rounded = value
        violates = (rounded < F.lit(INT32_MIN)) | (rounded > F.lit(INT32_MAX))
        aggs.append(F.count_if(violates).alias(f"n{i}"))
        aggs.append(F.max_by(F.when(violates, value.cast("double")),
                             F.when(violates, F.abs(value.cast("double")))).alias(f"m{i}"))
        structs.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                                F.col(f"n{i}").cast("bigint").alias("n_over"),
                                F.col(f"m{i}").alias("max_value")))
    return _rows_from_one_row(df.agg(*aggs), structs).where(F.col("n_over") > 0)

