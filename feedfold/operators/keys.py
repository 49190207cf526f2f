"""Operators on the country keys of several feeds at once.

Each takes ``(label, frame, key column)`` triples, projects only what it needs from each
feed, stacks them with a union and answers with one grouped aggregate, so every report costs
one scan per feed and one shuffle of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedfold.functions.values import normalize_key, trimmed_key

FeedKeys = list[tuple[str, DataFrame, str]]


def _stack(feeds: FeedKeys, *extra: tuple[str, str]) -> DataFrame:
    """Union of (feed, key, extra columns...) over the feeds; ``extra`` is (name, column)."""
    stacked = None
    for label, df, key in feeds:
        part = df.select(F.lit(label).alias("feed"), F.col(key).alias("key"),
                         *[F.col(src).alias(name) for name, src in extra])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def distinct_keys(feeds: FeedKeys) -> DataFrame:
    """(feed, country): distinct upper-cased keys per feed; nulls out, '' kept, spaces kept."""
    return (_stack(feeds).where(F.col("key").isNotNull())
            .select("feed", normalize_key(F.col("key")).alias("country")).distinct())


def common_keys(a: DataFrame, a_key: str, b: DataFrame, b_key: str) -> DataFrame:
    """(country): upper-cased keys present in both inputs; nulls out, no trimming."""
    left = a.where(F.col(a_key).isNotNull()).select(normalize_key(F.col(a_key)).alias("country"))
    right = b.where(F.col(b_key).isNotNull()).select(normalize_key(F.col(b_key)).alias("country"))
    return left.intersect(right)


def keep_keys(df: DataFrame, key: str, keys: DataFrame, keys_col: str = "country") -> DataFrame:
    """Rows of ``df`` whose upper-cased key is in ``keys``, returned with the key upper-cased.

    A semi join: adaptive execution broadcasts ``keys`` when its measured size is small and
    otherwise shuffles both sides, splitting a hot key across tasks.
    """
    upper = df.withColumn(key, normalize_key(F.col(key))).where(F.col(key).isNotNull())
    return upper.join(keys.select(F.col(keys_col).alias(key)).distinct(), on=key, how="left_semi") \
        .select(*df.columns)


def key_variants(feeds: FeedKeys) -> DataFrame:
    """(feed, spelling, norm_key, n_rows): each stored spelling with its trimmed upper-case form."""
    return (_stack(feeds).where(F.col("key").isNotNull())
            .groupBy("feed", F.col("key").alias("spelling"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("feed", "spelling", trimmed_key(F.col("spelling")).alias("norm_key"), "n_rows"))


def match_report(feeds: FeedKeys) -> DataFrame:
    """(country, n_<feed>_rows..., in_all_feeds) per upper-cased key of any feed.

    Null and empty keys are left out.  The count columns are named after each feed's label.
    """
    stacked = _stack(feeds).where(F.col("key").isNotNull() & (F.col("key") != ""))
    counts = [F.count_if(F.col("feed") == F.lit(label)).alias(f"n_{label}_rows")
              for label, _, _ in feeds]
    grouped = stacked.groupBy(normalize_key(F.col("key")).alias("country")).agg(*counts)
    in_all = F.lit(True)
    for label, _, _ in feeds:
        in_all = in_all & (F.col(f"n_{label}_rows") > 0)
    return grouped.withColumn("in_all_feeds", in_all)


def unknown_keys(feeds: FeedKeys, names: DataFrame, name_col: str = "name") -> DataFrame:
    """(feed, spelling, n_rows) for stored spellings whose trimmed upper-case form is no name.

    Spellings are counted first, so the anti join only sees one row per spelling.
    """
    spellings = (_stack(feeds).where(F.col("key").isNotNull() & (F.col("key") != ""))
                 .groupBy("feed", F.col("key").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("n_rows"))
                 .withColumn("_norm", trimmed_key(F.col("spelling"))))
    known = names.select(F.upper(F.col(name_col)).alias("_norm")).distinct()
    return spellings.join(known, on="_norm", how="left_anti").select("feed", "spelling", "n_rows")
