"""Shared helpers of the text operators: bounded blocks of texts and their words as codes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
MEMO_WORDS = 200_000


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, a null text read as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def text_blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES,
                ) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into slices of at most ``max_bytes`` of text each.

    A longer text forms a slice of its own, so memory follows the longest text, not the batch.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns the bounds of each text in the codes (one more than texts), a code per word, and the
    distinct words that the codes stand for.  Leading or trailing white space gives empty words.
    """
    words = pc.ascii_split_whitespace(texts)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    coded = pc.dictionary_encode(words.flatten())
    return bounds.astype(np.int64), coded.indices.to_numpy(), coded.dictionary


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """As ``coded_words``, with the distinct words in a list."""
    bounds, codes, words = coded_words(texts)
    return bounds, codes, words.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[starts[i]:starts[i] + lengths[i]]`` in order."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(len(shift))]


class Memo:
    """Values of words, computed in bulk for those not seen lately and kept up to a fixed number."""

    def __init__(self, compute: Callable[[list[str]], list[Any]], limit: int = MEMO_WORDS):
        self.compute, self.limit, self.known = compute, limit, {}

    def __call__(self, words: list[str]) -> list[Any]:
        values = [self.known.get(word) for word in words]
        missing = [i for i, value in enumerate(values) if value is None]
        if missing:
            fresh = self.compute([words[i] for i in missing])
            if len(self.known) + len(missing) > self.limit:
                self.known.clear()
            for i, value in zip(missing, fresh, strict=True):
                values[i] = value
                if len(self.known) < self.limit:
                    self.known[words[i]] = value
        return values


class WordIds:
    """Token ids of texts from those of their words, which are kept for up to a fixed number of words.

    ``encode`` gives how many ids each word has, and the ids of all words in order.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], limit: int = MEMO_WORDS):
        self.encode, self.limit = encode, limit
        self.words, self.lengths, self.ids = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The bounds of each text (one more than texts), and all ids in order."""
        bounds, codes, words = coded_words(texts)
        words = words.cast(pa.string())
        at = pc.index_in(words, value_set=self.words)
        fresh = words.filter(at.is_null())
        at = pc.fill_null(at, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        at[at < 0] = len(self.words) + np.arange(len(fresh))
        more, ids = self.encode(fresh)
        lengths, ids = np.concatenate([self.lengths, more]), np.concatenate([self.ids, ids])
        starts = np.cumsum(lengths) - lengths
        if len(lengths) <= self.limit:
            self.words, self.lengths, self.ids = pa.concat_arrays([self.words, fresh]), lengths, ids
        else:  # the words of these texts are the latest
            latest = at[:self.limit]
            self.words, self.lengths = words[:self.limit], lengths[latest]
            self.ids = spread(ids, starts[latest], self.lengths)
        at = at[codes]
        return np.concatenate([[0], np.cumsum(lengths[at])])[bounds], spread(ids, starts[at], lengths[at])
