"""The filter audit against a chain that is run step by step in plain Python."""

import re
from itertools import permutations

from feedfold.llm.filter_audit import audit_orders, failure_counts, single_swaps

# Made-up documents: copies across sources, short and repetitive ones, capitals, signs, nulls.
LONG = " ".join(f"w{i}" for i in range(230))
DOCS = [(5, LONG, "a"), (3, LONG, "b"), (9, LONG, "a"), (4, None, None), (7, "", "a"), (8, "  x\x0b\x0cy\n", "b"), (11, "word " * 300, "a"),
        (12, LONG.upper(), "b"), (13, LONG + " 100%", None), (14, "A" + "b" * 49, "a"), (15, "A" + "b" * 48, "a"), (16, "é" * 10 + " A" * 200, "b"),
        (17, " ".join(["p", "q"] * 100 + ["r"]), "b"), (18, LONG + " ", "a"), (1, "b & c", "a"), (2, "b & c", "a"), (20, "x x y", "c")]
LABELS = [(5, 1, 0), (3, 1, 1), (9, 1, None), (4, 0, 1), (11, 1, 1), (1, 1, 0), (2, 1, 1), (999, 1, 1)]


def chain(docs, labels):
    quality, toxic = ({i: row[k] == 1 for i, *row in labels} for k in (0, 1))
    failing, parts = {}, {}
    for i, text, source in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        failing[i] = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                      "E": any((t or "") == text and j < i for j, t, _ in docs)}
        parts.setdefault(source or "", []).append(i)
    rows = {}
    for part, ids in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failing[i][f]]
                left = [i for i in left if not failing[i][f]]
                total[f] += len(gone)
                rows[part, order, step] = [len(left), len(gone), sum(failing[i][f] for i in ids) - len(gone),
                                           sum(failing[i][f] and sum(failing[i].values()) == 1 for i in ids),
                                           sum(quality.get(i, False) for i in gone), sum(toxic.get(i, False) for i in gone)]
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                rows[part, order, step].append(total[f])
    return rows


def frames(spark, docs, labels):
    return (spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, part long, mask long"),
            spark.createDataFrame([(*r, 3) for r in labels], "doc_id long, quality int, toxic int, content long"))


def test_equals_running_every_chain(spark):
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit_orders(failure_counts(*frames(spark, DOCS, LABELS))).collect()}
    assert found == chain(DOCS, LABELS)


def test_repeated_rows_are_copies_and_empty_tables_give_nothing(spark):
    docs, labels = frames(spark, [(1, LONG, "a"), (1, LONG, "a")], [])
    rows = [r for r in audit_orders(failure_counts(docs, labels)).collect() if r.filter_order == "EABCD" and r.step == 1]
    assert [(r.kept, r.removed) for r in rows] == [(1, 1)]
    assert audit_orders(failure_counts(docs.limit(0), labels)).count() == 0


def test_single_swaps_reach_every_order_once():
    for n in range(1, 6):
        items = list(range(n))
        seen = [tuple(items)]
        for i in single_swaps(n):
            items[i], items[i + 1] = items[i + 1], items[i]
            seen.append(tuple(items))
        assert sorted(seen) == sorted(permutations(range(n)))
