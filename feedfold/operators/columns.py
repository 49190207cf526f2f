"""Finding columns whose values equal an earlier column in every row.

A naive check compares every pair of columns over every row.  Instead one aggregate pass
computes an order-independent fingerprint per column: the sum of a hash of (row hash,
value) over all rows.  Equal columns have equal fingerprints, so only pairs with equal
fingerprints are candidates, and a second pass confirms them exactly with ``bool_and`` of
null-safe equality.  Only one row of fingerprints and one row of flags reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.functions.values import FLOAT_TYPES, INTEGRAL_TYPES


def _class(dtype: T.DataType) -> str:
    if isinstance(dtype, INTEGRAL_TYPES + FLOAT_TYPES) or isinstance(dtype, T.DecimalType):
        return "number"
    return dtype.simpleString()


def _comparable(col: Column, dtype: T.DataType) -> Column:
    if _class(dtype) != "number":
        return col
    as_double = col.cast("double")
    # -0.0 equals 0.0 but hashes differently; fold it before fingerprinting.
    return F.when(as_double == 0.0, F.lit(0.0)).otherwise(as_double)


def _equal(a: T.StructField, b: T.StructField) -> Column:
    """Whether two columns hold the same value; whole numbers are compared exactly, not as doubles."""
    left, right = F.col(f"`{a.name}`"), F.col(f"`{b.name}`")
    same = _comparable(left, a.dataType).eqNullSafe(_comparable(right, b.dataType))
    if a.dataType == b.dataType and not isinstance(a.dataType, FLOAT_TYPES):
        return left.eqNullSafe(right)
    if _class(a.dataType) == "number" and (isinstance(a.dataType, INTEGRAL_TYPES) or isinstance(b.dataType, INTEGRAL_TYPES)):
        return same & left.try_cast("decimal(38,0)").eqNullSafe(right.try_cast("decimal(38,0)"))
    return same


def duplicate_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(column_name, position, duplicate_of): the first earlier column equal in every row, else null.

    Null equals null, NaN equals NaN, integers equal doubles of the same value, text equals
    only identical text; columns of different kinds (number, text, timestamp) never match.
    """
    fields = df.schema.fields
    row_hash = F.xxhash64(*[F.col(f"`{f.name}`") for f in fields])
    values = [_comparable(F.col(f"`{f.name}`"), f.dataType) for f in fields]
    prints = []
    for i, v in enumerate(values):
        h = F.xxhash64(row_hash, v.isNull(), F.when(v.isNotNull(), v))
        prints.append(F.sum(h.cast("decimal(20,0)")).alias(f"h{i}"))  # no bigint holds the sum of many rows
    fp = df.agg(*prints).first()
    keys = [(_class(f.dataType), fp[f"h{i}"]) for i, f in enumerate(fields)]
    candidates = [(j, i) for i in range(len(fields)) for j in range(i) if keys[j] == keys[i]]
    confirmed = set()
    if candidates:
        flags = df.agg(*[F.bool_and(_equal(fields[j], fields[i])).alias(f"e{j}_{i}")
                         for j, i in candidates]).first()
        confirmed = {(j, i) for j, i in candidates if flags[f"e{j}_{i}"] is not False}
    rows = []
    for i, f in enumerate(fields):
        first = next((fields[j].name for j in range(i) if (j, i) in confirmed), None)
        rows.append((f.name, i + 1, first))
    return spark.createDataFrame(rows, "column_name string, position int, duplicate_of string")
