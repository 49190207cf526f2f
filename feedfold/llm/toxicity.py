"""Toxicity scores from a weighted lexicon matched over folded text.

Look-alike letters and digits that stand for letters are folded first, so that disguised terms
match.  One Aho-Corasick automaton finds the lexicon's words, its stems (any word that begins
with them) and the exception phrases in which a term is harmless.  A document's hits, weighted and
set against its length, give its score.

The lexicon's weights come from labelled documents: the words and word beginnings that stand in
clearly more toxic than clean documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Any

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.llm.labels import held_out, labelled_sample
from feedfold.llm.text import text_blocks, word_codes

#: Cyrillic and Greek letters, digits and signs that pass for Latin letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "з": "e", "и": "u", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
#: Phrases in which a term of the lexicon insults nobody.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "pond scum")
STEMS = range(4, 9)  # lengths of the word beginnings that can become terms
LABELLED_DOCS = 40_000  # at most about so many labelled documents teach the lexicon
LEAST_DOCS = 3  # toxic documents that a term must stand in
LEAST_SHARE = 0.5  # a term's toxic share of documents, at the lower end of its confidence interval
REJECT_SCORE = 0.7


class _Folding(dict):
    """A translation table that grows with the characters met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = LOOK_ALIKES.get(char, char if char.isalpha() else " ")
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Lower-case text with look-alikes read as letters and all other characters as spaces."""
    return text.lower().translate(_FOLDING)


def _low(n: Any, t: Any) -> Any:
    """Lower end of the confidence interval of the share t / n."""
    share = t / n
    return (share + 2 / n - 2 * (share * (1 - share) / n + 1 / n / n) ** 0.5) / (1 + 4 / n)


def term_counts(sample: DataFrame) -> pd.DataFrame:
    """Documents and toxic documents with each promising term, by half of the sample.

    ``sample`` has ``text``, ``label`` (0 or 1) and ``half`` (0 or 1).  A term ending in a space is
    a whole word, others are stems.  The size of the sample bounds their number.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            bounds, codes, words = word_codes(pa.array([fold(t) for t in block["text"].to_pylist()]))
            pairs = np.unique((np.repeat(np.arange(len(block)), np.diff(bounds)) << 32) | codes)
            docs, codes = pairs >> 32, pairs & 0xFFFFFFFF
            group = np.array(block["half"].to_pylist()) * 2 + np.array(block["label"].to_pylist())
            for size in (None, *STEMS):
                terms = [(w + " " if size is None else w[:size]) if len(w) >= (size or 3) else None for w in words]
                coded = pa.array(terms, pa.string()).dictionary_encode()
                term_of = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)[codes].astype(np.int64)
                once = np.unique((term_of[term_of >= 0] << 32) | docs[term_of >= 0])
                counts = np.zeros((len(coded.dictionary), 4), np.int64)
                np.add.at(counts, (once >> 32, group[once & 0xFFFFFFFF]), 1)
                yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, counts.T)],
                                                 ["term", "clean_0", "toxic_0", "clean_1", "toxic_1"])

    columns = ["clean_0", "toxic_0", "clean_1", "toxic_1"]
    counts = (sample.select("text", "label", "half")
              .mapInArrow(count, "term string, clean_0 long, toxic_0 long, clean_1 long, toxic_1 long")
              .groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)))
    halves = [(F.col(f"clean_{i}") + F.col(f"toxic_{i}"), F.col(f"toxic_{i}")) for i in (0, 1)]
    chances = [F.when(t >= LEAST_DOCS, _low(n, t)) for n, t in (*halves, tuple(a + b for a, b in zip(*halves, strict=True)))]
    best = F.greatest(*chances)
    return counts.where(best >= LEAST_SHARE).orderBy(F.desc(best), "term").toPandas()


def lexicon(counts: pd.DataFrame, halves: tuple[int, ...] = (0, 1)) -> dict[str, float]:
    """Terms and their weights, as the chosen halves of the sample show them."""
    toxic = sum(counts[f"toxic_{i}"] for i in halves)
    clean = sum(counts[f"clean_{i}"] for i in halves)
    seen = toxic >= LEAST_DOCS
    toxic, clean, terms = toxic[seen], clean[seen], counts["term"][seen]
    kept = _low(toxic + clean, toxic) >= LEAST_SHARE
    weights = np.log((toxic + 0.5) / (clean + 0.5))[kept]
    return dict(zip(terms[kept], weights, strict=True))


def automaton(terms: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """All terms with the space before them, and the exception phrases with no weight."""
    found = ahocorasick.Automaton()
    for term, weight in terms.items():
        found.add_word(" " + term, (len(term), weight))
    for phrase in exceptions:
        found.add_word(f" {fold(phrase)} ", (len(phrase), None))
    if len(found):
        found.make_automaton()
    return found


def measure(text: str, found: ahocorasick.Automaton) -> tuple[float, int, int]:
    """Summed weight of the words hit (each by its heaviest term), words hit, and length."""
    folded = f" {fold(text)} "
    best: dict[int, float] = defaultdict(float)
    spared = []
    if len(found):
        for end, (size, weight) in found.iter(folded):
            if weight is None:
                spared.append((end - size - 1, end))
            else:
                start = end - size
                best[start] = max(best[start], weight)
    if spared:
        best = {s: w for s, w in best.items() if not any(a <= s < b for a, b in spared)}
    return sum(best.values()), len(best), len(text)


def features(measures: np.ndarray) -> np.ndarray:
    """Model inputs: total weight, hits per length, and length, all on a logarithmic scale."""
    weight, hits, size = measures.T
    return np.column_stack([np.log1p(weight), np.minimum(hits, 1), np.log1p(hits / (size + 200) * 1000),
                            np.log1p(size) / 10, np.ones(len(measures))])


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> tuple[dict[str, float], np.ndarray]:
    """The lexicon, and how a document's hits and length make its score.

    The score is fitted on hits of terms that the other half of the sample taught, so terms picked
    by chance don't count.  Without labelled documents the lexicon is empty and every score is low.
    """
    sample = labelled_sample(docs, labels, "toxic", most).withColumn(
        "half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int"))
    counts = term_counts(sample)
    others = [lexicon(counts, (1,)), lexicon(counts, (0,))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [automaton(terms) for terms in others]
        for batch in batches:
            rows = [measure(t, found[half]) for t, half in
                    zip(batch["text"].to_pylist(), batch["half"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.array(rows, float).reshape(-1, 3).T), batch["label"]],
                                             ["weight", "hits", "size", "label"])

    measured = (sample.select("text", "label", "half")
                .mapInArrow(run, "weight double, hits double, size double, label int").toPandas())
    if measured.empty:
        return {}, np.array([1.0, 1.0, 1.0, 0.0, -4.0])
    measured = measured.sort_values(list(measured))  # the same sums whatever the order of the tasks
    return lexicon(counts), fit(features(measured.iloc[:, :3].to_numpy(float)), measured["label"].to_numpy(float))


def toxicity(text: Column, terms: dict[str, float], weights: np.ndarray) -> Column:
    """The score (0 to 1) of whole texts; a null or empty text has no hits and scores as such."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = automaton(terms)
        for texts in batches:
            x = features(np.array([measure(t, found) for t in texts], float).reshape(-1, 3))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, learning from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    terms, weights = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(F.col("text"), terms, weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECT_SCORE).cast("int")))
