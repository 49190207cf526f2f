"""Keep one winning row per key, and merge batches of rows into a keyed table by that rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   payload: list[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, compared left to right.

    Nulls compare lowest.  ``payload`` columns ride along with the winner.  This is
    ``max(struct(order..., payload...))``, an aggregate Spark combines before the shuffle, so
    a key with millions of rows never lands whole in one task.  Columns come out as
    ``keys + order + payload``.
    """
    payload = [c for c in (payload or []) if c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload])
    return (df.groupBy(*[F.col(k) for k in keys]).agg(F.max(packed).alias("_winner"))
              .select(*[F.col(k) for k in keys], *[F.col(f"_winner.{c}").alias(c) for c in order + payload]))


def merge_latest(current: DataFrame, batch: DataFrame, keys: list[str], order: list[str],
                 payload: list[str] | None = None) -> DataFrame:
    """Merge a batch into a keyed table: per key the greater row by ``order`` wins.

    The rule is a maximum, so merging is idempotent (merging a batch twice changes nothing)
    and the order in which consecutive batches are merged does not change the result.
    """
    cols = keys + order + [c for c in (payload or []) if c not in order]
    return latest_per_key(current.select(*cols).unionByName(batch.select(*cols)), keys, order, payload)
