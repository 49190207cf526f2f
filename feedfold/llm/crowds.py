"""Joins on keys of which one may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CROWDED = 1000  # a key is crowded with more than one in so many rows, so there are fewer crowded keys than this
PARTS = 64  # parts over which a crowded key's rows are spread


def join_spread(rows: DataFrame, table: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per key and the number of its rows in ``met``.

    The rows of a crowded key are dealt out by a hash of the columns ``by``, and the key's row in
    ``table`` is repeated for each part.  The list of crowded keys is broadcast; its length is
    bounded, however large the tables are.
    """
    total = table.agg(F.sum("met")).first()[0] or 0
    crowded = F.col("met") * CROWDED > F.lit(total)
    parts = F.when(crowded, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = table.withColumn("_part", F.explode(parts)).drop("met")
    spread = table.where(crowded).select(*keys, F.lit(PARTS).alias("_parts"))
    part = F.pmod(F.xxhash64(*by), F.coalesce("_parts", F.lit(1))).cast("int")
    return (rows.join(F.broadcast(spread), [*keys], "left").withColumn("_part", part).drop("_parts")
            .join(repeated, [*keys, "_part"]).drop("_part"))
