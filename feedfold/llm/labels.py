"""Labelled documents for learning and for measuring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedfold.llm.text import id_and_text


def training_part(labels: DataFrame, label: str) -> DataFrame:
    """Labelled ids that may teach a model: those whose CRC-32 leaves no remainder of 1 by 3."""
    return (labels.where(~held_out("doc_id") & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for measuring, never for learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled training documents, all if there are fewer."""
    known = training_part(labels, label)
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    # ``most`` bounds the chosen ids, so every task can have them and no text is shuffled.
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
