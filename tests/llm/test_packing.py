import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedfold.llm import packing
from feedfold.llm.bpe import vocabulary_json


def expand(plan):
    """All (length, sequence, offset) that a plan stands for."""
    for length, first, last, each, sequence, offset in plan.places:
        for j in range(last - first):
            yield length, sequence + j // each, offset + j % each * length


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=30))
def test_plan_places_every_run_once_and_gapless(histogram):
    plan = packing.plan_places(histogram, 64, groups=5)
    counts, sequences = defaultdict(int), defaultdict(list)
    for length, sequence, offset in expand(plan):
        counts[length] += 1
        sequences[sequence].append((offset, length))
    assert counts == histogram
    assert set(sequences) == set(range(plan.sequences))
    for runs in sequences.values():
        end = 0
        for offset, length in sorted(runs):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("mean", [300, 900, 1500])
def test_plan_comes_close_to_the_lower_bound(mean):
    lengths = np.clip(np.random.default_rng(1).lognormal(np.log(mean), 1, 60_000), 1, 4096).astype(int)
    values, counts = np.unique(lengths, return_counts=True)
    plan = packing.plan_places(dict(zip(values.tolist(), counts.tolist(), strict=True)))
    assert plan.sequences <= 1.01 * -(-lengths.sum() // 4096)
    assert len(plan.places) < 60_000


def test_packed_documents_hold_their_tokens(spark):
    texts = [None, "", "word " * 9000, "one two three", "one two three", "a b " * 700] + ["c"] * 50
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, length long")
    rows = packing.pack_documents(docs).collect()
    library = Tokenizer.from_str(vocabulary_json())
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        part = ids[row.start:row.start + 4096]
        assert (row.length, row.piece) == (len(part), row.start // 4096)
        assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert sum(r.length for r in rows) == sum(
        len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert max(ends.values()) <= 4096 and len(ends) == 3


def test_no_documents(spark, sf0001):
    assert os.path.isdir(sf0001)
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
