"""Quality scores from random-indexing word vectors and a small neural network.

A word is seen as three parts: its letters, the symbols at its end, and its case.  Each part hashes
to a slot.  A slot has a fixed random vector, and a context vector: the summed random vectors of
the words that stand beside it anywhere in the corpus.  A document is the mean over its words of
both, with the mean's length, which tells repetitive texts.  A network with one hidden layer,
trained on a bounded sample of labelled documents, turns that into a probability, and a
temperature fitted on documents the network hasn't seen calibrates it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.llm.labels import held_out, labelled_sample
from feedfold.llm.text import Memo, id_and_text, text_blocks, word_codes

SLOTS = 8192
SIZE = 32
LABELLED_DOCS = 20_000  # at most about so many labelled documents train the network
HIDDEN = 32
POSITIONS = 1 << 20  # words handled at once, which bounds memory
CORE = re.compile(r"(?:.*\w)?", re.DOTALL)  # a word up to its last letter or digit


def random_vectors() -> np.ndarray:
    """A fixed random vector of -1, 0 and 1 for each slot."""
    return np.random.default_rng(0).choice([-1, 0, 0, 1], (SLOTS, SIZE)).astype(np.float32)


@lru_cache(1 << 14)
def shape_slots(ending: str, case: str, length: int) -> tuple[int, int]:
    """The slots of a word's ending and case, which many words share."""
    return zlib.crc32(f"end {ending}".encode()) % SLOTS, zlib.crc32(f"case {case} {length}".encode()) % SLOTS


def word_slots(words: list[str]) -> list[bytes]:
    """The slots (int32 bytes) of each word's letters, ending and case."""
    rows = []
    for word in words:
        core = word if word[-1:].isalnum() else CORE.match(word).group()
        case = "lower" if core.islower() else "upper" if core.isupper() else "title" if core.istitle() else "other"
        rows += zlib.crc32(core.lower().encode()) % SLOTS, *shape_slots(word[len(core):], case, min(len(core), 12))
    slots = np.array(rows, np.int32).tobytes()
    return [slots[i:i + 12] for i in range(0, len(slots), 12)]


def _coded(block: pa.RecordBatch, memo: Memo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bounds, codes, words = word_codes(block["text"])
    return bounds, codes, np.frombuffer(b"".join(memo(words)), np.int32).reshape(-1, 3)


def add_neighbours(total: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, codes: np.ndarray, slots: np.ndarray) -> None:
    """Add to each slot's column of ``total`` the ``vectors`` of the words beside its words.

    Goes by component, as counting with weights is much faster than adding up rows.
    """
    parts = slots.T.astype(np.int64)
    # A word without a vector stands between texts, so that they don't touch.
    row = np.insert(codes.astype(np.int64), bounds, len(slots))
    for a in range(0, len(row) - 2, POSITIONS):
        near = row[a:a + POSITIONS + 2]
        for component, vector in zip(total, vectors, strict=True):
            own = np.append(sum(vector[part] for part in parts), np.float32(0))[near]
            sums = np.bincount(near[1:-1], own[:-2] + own[2:], len(slots) + 1)[:-1]
            for part in parts:
                component += np.bincount(part, sums, SLOTS)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Each slot's summed random vectors of neighbouring words, over all documents; unit length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, vectors = Memo(word_slots), random_vectors().T.copy()
        total = np.zeros((SIZE, SLOTS))
        for block in text_blocks(batches):
            add_neighbours(total, vectors, *_coded(block, memo))
        used = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *map(pa.array, total[:, used])], ["slot", *(f"v{i}" for i in range(SIZE))])

    columns = [f"v{i}" for i in range(SIZE)]
    rows = (id_and_text(docs).select("text")
            .mapInArrow(run, "slot long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    table = np.zeros((SLOTS, SIZE), np.float32)
    table[rows["slot"].to_numpy(int)] = rows[columns].to_numpy()
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)


def document_vectors(docs: DataFrame, contexts: np.ndarray) -> DataFrame:
    """``doc_id``, any ``label`` and the pooled ``vector`` of each document."""
    labelled = ["label"] if "label" in docs.columns else []
    shared = docs.sparkSession.sparkContext.broadcast(contexts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(word_slots)
        table = np.hstack([random_vectors() / np.sqrt(SIZE / 2), shared.value]).astype(np.float32)
        for block in text_blocks(batches):
            bounds, codes, slots = _coded(block, memo)
            words = table[slots].mean(1)
            rows = np.zeros((len(block), 2 * SIZE + 4), np.float32)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                counts = np.bincount(codes[a:b]) if b - a > len(words) else None
                mean = (counts @ words[:len(counts)] if counts is not None else words[codes[a:b]].sum(0)) / max(b - a, 1)
                different = np.count_nonzero(np.diff(np.sort(codes[a:b]), prepend=-1))
                rows[i] = [*mean, np.linalg.norm(mean[:SIZE]), np.linalg.norm(mean[SIZE:]), np.log1p(b - a) / 5,
                           different / max(b - a, 1)]
            vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([block["doc_id"], *(block[c] for c in labelled), vectors],
                                             ["doc_id", *labelled, "vector"])

    return docs.select("doc_id", "text", *labelled).mapInArrow(
        run, "doc_id long, " + "label int, " * len(labelled) + "vector array<float>")


@dataclass
class Network:
    """One hidden layer over standardised inputs, and the temperature that calibrates its output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, epochs: int = 40, rate: float = 3e-3) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(0)
    fresh = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    order = rng.permutation(len(x))
    fitted, unseen = order[len(x) // 5:], order[:len(x) // 5]
    net = Network(x[fitted].mean(0), x[fitted].std(0) + 1e-3, fresh)
    z = (x - net.mean) / net.scale
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in fresh]
    step = 0
    for _ in range(epochs):
        rng.shuffle(fitted)
        for a in range(0, len(fitted), 128):
            part = fitted[a:a + 128]
            w1, b1, w2, b2 = net.weights
            hidden = np.tanh(z[part] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - y[part]) / len(part)
            back = error[:, None] * w2 * (1 - hidden ** 2)
            step += 1
            for w, g, m in zip(net.weights, [z[part].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error, [error.sum()]],
                               moments, strict=True):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (np.square(g) - m[1])
                w -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    if len(unseen):
        logits, truth = net.logits(x[unseen]), y[unseen]

        def loss(t: float) -> float:
            return float(np.mean(np.logaddexp(0, np.where(truth == 1, -logits, logits) / t)))
        net.temperature = min(np.geomspace(0.25, 8, 60), key=loss)
    return net


def score(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row, learned from ``labels`` that aren't held out.

    A null or empty text is scored as a text without words.  Without labelled documents every
    score is one half.
    """
    contexts = context_vectors(docs)
    known = document_vectors(labelled_sample(docs, labels, "quality", most), contexts).toPandas()
    size = 2 * SIZE + 4
    if known.empty:
        net = Network(np.zeros(size), np.ones(size), [np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    else:
        known = known.sort_values("doc_id")  # the same rows in the same order give the same network
        net = train(np.stack(known["vector"]).astype(float), known["label"].to_numpy(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["vector"].flatten().to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(net.probability(x))], ["doc_id", "score"])

    return document_vectors(id_and_text(docs), contexts).mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality and mark those kept for measuring."""
    scored = score(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
