import re
from itertools import product

import pytest

from feedfold.llm import licenses

# Made-up texts for the test.
TEXTS = ["", None, "Under the MIT License.", "xunder the mit license, under the mit-license under THE mit license",
         "Licensed under the Apache License, Version 2.0 and CC BY-NC 4.0!", "apache license version 20", "cc by nc",
         "\u212Aelvin É cc\tby\x00nc cc by nc", "Permission is hereby granted, free of charge, to any person obtaining a copy",
         "word " * 30_000 + "cc by nc", "a\U0001F600b under the\nmit license", "SPDX-License-Identifier: MIT", "$1 \\ cc by nc \x01"]


def expected(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for phrase, label in licenses.PHRASES:
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id]), texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, words int").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_phrases_equal_brute_force(spark, folder, sf0001):
    check(licenses.license_report(spark, folder).collect(), dict(enumerate(TEXTS)))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    check(licenses.license_report(spark, sf0001).collect(), texts)


def test_rules_name_licenses_and_suppress_contained_spans(spark):
    texts = {0: "Released under the terms of the BSD 3-Clause license.", 1: "GNU Lesser General Public License",
             2: "SPDX-License-Identifier: MIT", 3: "license: the zlib license"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(d.label, d.first, d.last) for d in r.detections] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: [("bsd-3-clause", 0, 9)], 1: [("lgpl", 0, 4)], 2: [("mit", 0, 3)], 3: [("zlib", 2, 3)]}


def spellings(pattern):
    """All texts that fit a pattern of letters, groups, sets and question marks."""
    def options(at):
        found, row = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, row, at = found + row, [""], at + 1
                continue
            if pattern.startswith("(?!", at):
                at = options(at + 3)[1] + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = options(at + 3)
                at += 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = list(pattern[at + 1:end]), end + 1
            else:
                part, at = [pattern[at]], at + 1
            if pattern[at:at + 1] == "?":
                part, at = ["", *part], at + 1
            row = [a + b for a in row for b in part]
        return found + row, at
    return options(0)[0]


def test_every_name_is_found_on_its_own(spark):
    cases = [(label, f"Licensed under {name}") for label, _, pattern in licenses.FAMILIES for name in spellings(pattern)]
    cases += [(label, f"{name} License {version}") for label, _, *parts in licenses.VERSIONS for name, version in product(*map(spellings, parts))]
    cases += [(label, text) for label, _, pattern, *_ in licenses.SENTENCES for text in spellings(pattern)]
    cases += [("gpl-2", "Licensed under GPLv2"), ("0bsd", "SPDX-License-Identifier: 0BSD"), ("python", "PSF license")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: {d.label for d in r.detections} for r in licenses.find_licenses(docs).collect()}
    assert [(*case, found[i]) for i, case in enumerate(cases) if case[0] not in found[i]] == []


# License notices as projects write them.
NOTICES = [
    ("Released under the GPL.", "gpl"), ("Apache License 2.0", "apache-2"), ("SPDX-License-Identifier: MPL-2.0", "mpl-2"),
    ("Licensed under the LGPL", "lgpl"), ("AGPL license", "agpl"), ("Licensed under the Apache License", "apache"),
    ("SPDX-License-Identifier: EPL-2.0", "epl-2"), ("GNU General Public License, version 3", "gpl-3"),
    ('Licensed under the Apache License, Version 2.0 (the "License");', "apache-2"), ("License: Apache-2.0", "apache-2"),
    ("This project is licensed under the GNU General Public License v2.0", "gpl-2"), ("GNU GPL v3 license", "gpl-3"),
    ("GNU Lesser General Public License v2.1 or later", "lgpl-2.1"), ("GNU Affero General Public License v3.0", "agpl-3"),
    ("the terms of the Mozilla Public License, v. 2.0", "mpl-2"), ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3"),
    ("SPDX-License-Identifier: LGPL-2.1-only", "lgpl-2.1"), ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ("SPDX-License-Identifier: BSL-1.0", "boost"), ("SPDX-License-Identifier: Artistic-2.0", "artistic-2"),
    ("SPDX-License-Identifier: EUPL-1.2", "eupl"), ("SPDX-License-Identifier: GFDL-1.3-only", "fdl"), ("SPDX-License-Identifier: MIT-0", "mit-0"),
    ("SPDX-License-Identifier: CDDL-1.0", "cddl"), ("SPDX-License-Identifier: PSF-2.0", "python"), ("SPDX-License-Identifier: CC0-1.0", "cc0"),
    ("SPDX-License-Identifier: CC-BY-SA-4.0", "cc-by-sa"), ("SPDX-License-Identifier: OFL-1.1", "sil-ofl"),
    ("made available under the terms of the Eclipse Public License 2.0", "epl-2"), ("Distributed under the Boost Software License, Version 1.0.", "boost"),
    ("Released under the MIT license", "mit"), ("distributed under the ISC License", "isc"), ("It is released into the public domain.", "public-domain"),
    ("the apache helicopter flew over a public general", ""), ("A driving license is needed", ""),
]


def test_real_notices_get_one_right_label(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(NOTICES)], "doc_id long, text string")
    found = {r.doc_id: ",".join(sorted({d.label for d in r.detections})) for r in licenses.find_licenses(docs).collect()}
    assert {text: found[i] for i, (text, label) in enumerate(NOTICES) if found[i] != label} == {}
    assert licenses.find_licenses(docs.limit(0)).count() == 0
