"""Token alignment against a byte-by-byte comparison with the tokenizer libraries."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedfold.llm import alignment
from feedfold.llm.byte_bpe import parse_ranks, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = read_ranks(os.path.join(FOLDER, alignment.BYTE_VOCABULARY))
with open(os.path.join(FOLDER, alignment.PIECE_VOCABULARY), "rb") as file:
    MODEL = file.read()
# Made-up texts: spaces in runs and at the ends, special strings, characters that only bytes cover.
TEXTS = ["The quick brown fox jumps over the lazy dog.", "The quick brown", "  two  spaces ", " ", "   ", "<|endoftext|> <s> <0x0A>", "naïve 漢字 \U0001f600'll 42nd",
         "\ta\n\nb", "a▁b", "▁", "", None, "The quick brown", "internationalization unbelievably " * 40, "x" * 500, "\x00", "ﬁ ½ é"]


def brute_force(texts):
    library, pieces = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    library.encode_special_tokens = True
    token_bytes = {i: b for b, i in parse_ranks(RANKS).items()}
    rows = []
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        covers = [token_bytes[i] for i in a], [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                                              else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or any(b"".join(c) != (" " + text).encode() for c in covers):
            rows.append((0, 0, [], ""))
            continue
        owners = [[i for i, c in enumerate(cover) for _ in c] for cover in covers]
        links = sorted(set(zip(*owners, strict=True)))
        groups, left = [], [[], []]
        for at in range(len(owners[0])):
            for side, ids in enumerate((a, b)):
                if at + 1 == len(owners[0]) or owners[side][at + 1] != owners[side][at]:
                    left[side].append(str(ids[owners[side][at]]))
            if at + 1 == len(owners[0]) or all(o[at + 1] != o[at] for o in owners):
                groups.append(",".join(left[0]) + "|" + ",".join(left[1]))
                left = [[], []]
        rows.append((len(a), len(b), [(a[i], b[j]) for i, j in links], ";".join(groups)))
    counts = Counter(pair for row in rows for pair in set(row[2]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, len([g for g in groups.split(";") if g]), len(links), groups, sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
            for n_a, n_b, links, groups in rows]


@pytest.mark.parametrize("common", [1 << 18, 40, 0])
def test_equals_comparing_bytes(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, row long")
    n_b = sentencepiece.SentencePieceProcessor(model_proto=MODEL).get_piece_size()
    rows = alignment.weigh_links(alignment.align(docs, RANKS, MODEL), n_b).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == brute_force(TEXTS)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words")], "doc_id long, text string")
    for part, n in ((docs, 2), (docs.limit(0), 0)):
        rows = alignment.weigh_links(alignment.align(part, RANKS, MODEL), 32000).collect()
        assert [(r.doc_id, r.n_links, r.count_sum) for r in rows] == [(1, 2, 4)] * n
