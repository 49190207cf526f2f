"""What each filter of a chain removes, in every order in which the chain can run.

Every document fails some set of the filters.  Counted per part of the corpus, these sets fill a
decision diagram: one level for each filter, with a branch for passing and one for failing it, and
at each node the documents that lie below.  The path on which every filter is passed shows what
the chain does in the order of the levels: how many documents each filter still sees and removes.
Another order takes swaps of two neighbouring levels, which touch only the nodes of those two, so
a sequence of single swaps runs through all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
COUNTS = ["documents", "good", "toxic"]


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on one whole text: short, repetitive, many capitals, unusual signs."""
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones per ``part`` and ``mask``, whose i-th bit tells failing the i-th filter.

    The last filter fails every text that a smaller ``doc_id`` has too, so one row of each text
    passes.  Copies are counted per text and part before they are shuffled, however many there
    are, and the row that passes is then taken out of the count.  A row repeated under one
    ``doc_id`` is a copy as well.  A null text counts as empty and a null source as an empty
    string; documents without a label are neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(c, 1 << FILTERS.index(name)).otherwise(0) for name, c in text_failures(text).items()), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"),
                         F.unhex(F.sha2(text, 256)).alias("content"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    one = F.struct(F.col("doc_id"), F.lit(1).cast("long").alias("documents"),
                   *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("good", "toxic")])
    copies = (judged.join(known, "doc_id", "left").select("content", "part", "mask", one.alias("one"))
              .groupBy("content", "part", "mask").agg(F.min("one").alias("first"), *[F.sum(f"one.{c}").alias(c) for c in COUNTS]))
    # A text has at most one row for each part here.
    leads = F.row_number().over(Window.partitionBy("content").orderBy("first", "part")) == 1
    passing = {c: F.sum(F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0)) for c in COUNTS}
    return (copies.withColumn("leads", leads).groupBy("part", "mask").agg(F.array(
        F.struct(F.lit(COPY).alias("copy"), *[(F.sum(c) - passing[c]).alias(c) for c in COUNTS]),
        F.struct(F.lit(0).alias("copy"), *[passing[c].alias(c) for c in COUNTS])).alias("both"))
        .select("part", "mask", F.inline("both")).select("part", (F.col("mask") + F.col("copy")).alias("mask"), *COUNTS))


@dataclass(slots=True, eq=False)
class Node:
    """The documents below a node, and where those go that pass or fail the level's filter."""

    counts: np.ndarray
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """A decision diagram over the sets of failed filters; nodes of one level with equal branches are one."""

    def __init__(self, counts: np.ndarray, filters: str):
        """``counts`` has a row for each set of failed filters, read as a binary number."""
        self.order = list(filters)
        same: dict[bytes, Node] = {}
        row = [same.setdefault(c.tobytes(), Node(c)) for c in counts]
        self.levels: list[list[Node]] = []
        for _ in filters:  # from the first filter's bit on, so the last filter ends up on top
            level: dict[tuple[int, int], Node] = {}
            row = [self._node(level, a, b) for a, b in zip(row[::2], row[1::2], strict=True)]
            self.levels.insert(0, list(level.values()))
        self.order.reverse()
        self.root = row[0]

    @staticmethod
    def _node(level: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
        key = id(passed), id(failed)
        if key not in level:
            level[key] = Node(passed.counts + failed.counts, passed, failed)
        return level[key]

    def swap(self, i: int) -> None:
        """Exchange the filters of levels i and i + 1; the nodes above stay as they are."""
        below: dict[tuple[int, int], Node] = {}
        for node in self.levels[i]:
            a, b = node.passed, node.failed
            node.passed, node.failed = self._node(below, a.passed, b.passed), self._node(below, a.failed, b.failed)
        self.levels[i + 1] = list(below.values())
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Each filter in order with the counts that it keeps and removes, once those before are passed."""
        node = self.root
        for name in self.order:
            yield name, node.passed.counts, node.failed.counts
            node = node.passed


def single_swaps(n: int) -> Iterator[int]:
    """Positions at which to swap neighbours so that n items take all their orders, each once."""
    inner, down = single_swaps(n - 1) if n > 1 else iter(()), True
    while n > 1:
        yield from reversed(range(n - 1)) if down else range(n - 1)  # the last item moves through the others
        at = next(inner, None)
        if at is None:
            return
        yield at + down
        down = not down


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of failure sets.

    ``kept`` and ``removed`` are documents after and at the step; ``redundant`` ones fail its filter
    but had gone before, ``unique_fails`` fail no other.  ``shapley`` sums what the filter removes
    over all orders.
    """
    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")

    def audit(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(filters), len(COUNTS)), np.int64)
        table[rows["mask"]] = rows[COUNTS]
        diagram = Diagram(table, filters)
        found = []
        for at in (None, *single_swaps(len(filters))):
            if at is not None:
                diagram.swap(at)
            order = "".join(diagram.order)
            found += [(name, key[0], order, step, kept[0], *removed) for step, (name, kept, removed) in enumerate(diagram.steps(), 1)]
        out = pd.DataFrame(found, columns=["filter", "part", "filter_order", "step", "kept", "removed", "good_lost", "toxic_lost"])
        # As the first step a filter removes all that fail it, as the last one those that fail nothing else.
        alone = out[out["step"] == 1].groupby("filter")["removed"].first()
        last = out[out["step"] == len(filters)].groupby("filter")["removed"].first()
        out["redundant"] = out["filter"].map(alone) - out["removed"]
        out["unique_fails"] = out["filter"].map(last)
        out["shapley"] = out.groupby("filter")["removed"].transform("sum")
        return out[[c.split()[0] for c in schema.split(", ")]]

    return counts.groupBy("part").applyInPandas(audit, schema)


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents, with each source as a part."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(failure_counts(docs, labels))
