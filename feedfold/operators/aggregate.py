"""Keyed aggregation from a declarative ``{column: function}`` spec.

Every aggregate here is algebraic (sum, count, max, mean as sum and count), so Spark runs a
partial aggregate before the shuffle and only one small row per key and task crosses the
network.  A key holding a third of all rows therefore costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedfold.functions.values import is_missing

AGGREGATES = {
    "sum": F.sum,
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "count": F.count,
}


def measure(name: str, func: str, source: Column | None = None) -> Column:
    """One aggregate of a spec, named after its source column."""
    if func not in AGGREGATES:
        raise ValueError(f"unknown aggregate {func!r} for {name}")
    return AGGREGATES[func](F.col(f"`{name}`") if source is None else source).alias(name)


def aggregate_by(df: DataFrame, key: str | Column, spec: Mapping[str, str],
                 key_name: str | None = None, empty_sum_zero: bool = True) -> DataFrame:
    """Group on one key and apply ``spec``; outputs keep their source names.

    Rows with a null key are left out, and missing values (null or NaN) are skipped.  A sum over
    only missing values is 0, or null without ``empty_sum_zero``.
    """
    key_col = F.col(f"`{key}`") if isinstance(key, str) else key
    key_name = key_name or (key if isinstance(key, str) else "key")
    aggs = []
    for name, func in spec.items():
        col = F.col(f"`{name}`")
        agg = measure(name, func, F.when(~is_missing(col, df.schema[name].dataType), col))
        if empty_sum_zero and func == "sum":
            agg = F.coalesce(agg, F.lit(0)).alias(name)
        aggs.append(agg)
    return (df.where(key_col.isNotNull())
              .groupBy(key_col.alias(key_name))
              .agg(*aggs))


def aggregate_together(parts: list[tuple[str, DataFrame, Mapping[str, str]]],
                       key_name: str, per_part: bool = True) -> DataFrame:
    """Aggregate several keyed inputs and line their measures up on the key.

    Each part is ``(tag, frame, spec)`` where the frame holds ``key_name`` and the spec's
    columns; output names must be unique across parts.  Besides the measures, ``n_<tag>``
    counts each part's rows per key (0 when the key is absent from that part).

    With ``per_part`` (the default) every part is aggregated on its own, so each row only
    updates its own part's measures, and the small per-key results are stacked and combined
    by one more grouping over a few rows per key: no join, and only partial aggregates cross
    the network.  Without it the raw parts are stacked (missing columns null) and grouped
    once; that single aggregate is what a streaming query can keep as state.
    """
    names = [name for _, _, spec in parts for name in spec]
    if len(names) != len(set(names)):
        raise ValueError("measure names must be unique across parts")
    if not per_part:
        stacked = None
        for index, (tag, frame, spec) in enumerate(parts):
            projected = frame.select(
                F.col(f"`{key_name}`"), F.lit(index).alias("_part"),
                *[F.col(f"`{c}`") for c in spec])
            stacked = projected if stacked is None else stacked.unionByName(
                projected, allowMissingColumns=True)
        aggs = [measure(name, func) for _, _, spec in parts for name, func in spec.items()]
        counts = [F.count_if(F.col("_part") == F.lit(index)).alias(f"n_{tag}")
                  for index, (tag, _, _) in enumerate(parts)]
        return stacked.groupBy(F.col(f"`{key_name}`")).agg(*aggs, *counts)
    stacked = None
    for tag, frame, spec in parts:
        per_key = frame.groupBy(F.col(f"`{key_name}`")).agg(
            *[measure(name, func) for name, func in spec.items()],
            F.count(F.lit(1)).alias(f"n_{tag}"))
        stacked = per_key if stacked is None else stacked.unionByName(per_key, allowMissingColumns=True)
    # Each key has at most one row per part, so max() just picks that part's value.
    combined = [F.max(F.col(f"`{name}`")).alias(name) for name in names]
    counts = [F.coalesce(F.max(f"n_{tag}"), F.lit(0)).alias(f"n_{tag}") for tag, _, _ in parts]
    return stacked.groupBy(F.col(f"`{key_name}`")).agg(*combined, *counts)
