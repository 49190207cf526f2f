"""Combining one-row-per-key tables on their key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedfold.functions.values import is_missing


def _check_unique_names(frames: list[DataFrame], key: str) -> None:
    seen: set[str] = set()
    for df in frames:
        for c in df.columns:
            if c == key:
                continue
            if c in seen:
                raise ValueError(f"column {c!r} appears in more than one input; rename it first")
            seen.add(c)


def align_outer(frames: list[DataFrame], key: str) -> DataFrame:
    """Full outer join of tables keyed by ``key`` (one row per key each), columns in input order.

    The key comes out once, taken from whichever input has it.  Measures of inputs that lack
    a key are null.
    """
    _check_unique_names(frames, key)
    out = frames[0]
    for df in frames[1:]:
        out = out.join(df, on=key, how="full_outer")
    return out.select(key, *[c for df in frames for c in df.columns if c != key])


def align_complete(frames: list[DataFrame], key: str) -> DataFrame:
    """Keys present and complete (no null or NaN measure) in every input, as an outer join then
    dropping incomplete rows would leave them, written as inner joins."""
    _check_unique_names(frames, key)
    complete = [df.where(_all_present(df)) for df in frames]
    out = complete[0]
    for df in complete[1:]:
        out = out.join(df, on=key, how="inner")
    return out.select(key, *[c for df in frames for c in df.columns if c != key])


def _all_present(df: DataFrame):
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & ~is_missing(F.col(f"`{c}`"), df.schema[c].dataType)
    return cond


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows in ascending key order, for presentation; a range-partitioned global sort."""
    return df.orderBy(F.col(f"`{key}`").asc_nulls_last())
