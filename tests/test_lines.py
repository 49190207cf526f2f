"""Landed CSV lines: the Spark classification against a brute-force line-by-line parser."""

import os
import re

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedfold.plans import landed_files
from feedfold.sources.feeds import read_table
from tests.compare import assert_same_rows

TOKENS = {"", "NA", "N/A", "NULL", "nan", "NaN", "null"}
FIELDS = landed_files.CASE_FIELDS
NUMBERS = set(landed_files.CASE_NUMBERS)


def split_csv(text):
    """Character-by-character split; None when quotes do not balance."""
    if text.count('"') % 2:
        return None
    fields, cur, in_q = [], [], False
    for ch in text:
        if ch == '"':
            in_q = not in_q
            cur.append(ch)
        elif ch == "," and not in_q:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        m = re.fullmatch(r'"((?:[^"]|"")*)"', f)
        out.append(m.group(1).replace('""', '"') if m else f)
    return out


def brute_force(lines: pd.DataFrame):
    parsed, quarantined, recon = [], [], {}
    for name, grp in lines.groupby("file_name"):
        grp = grp.sort_values("line_no")
        counts = dict(n_lines=0, n_headers=0, n_empty=0, n_parsed=0, n_quarantined=0)
        header = None
        for i, row in enumerate(grp.itertuples(index=False)):
            text = row.line
            if text.startswith("﻿"):
                text = text[1:]
            if text.endswith("\r"):
                text = text[:-1]
            counts["n_lines"] += 1
            if i == 0:
                header = text
                counts["n_headers"] += 1
                continue
            if text == header:
                counts["n_headers"] += 1
                continue
            if text == "":
                counts["n_empty"] += 1
                continue
            fields = split_csv(text)
            if fields is None or len(fields) != len(FIELDS):
                counts["n_quarantined"] += 1
                quarantined.append((row.line_id, name, row.line_no, row.line, "field_count"))
                continue
            ok = all(fields[j] in TOKENS or re.fullmatch(r"-?[0-9]+", fields[j])
                     for j, c in enumerate(FIELDS) if c in NUMBERS)
            if not ok:
                counts["n_quarantined"] += 1
                quarantined.append((row.line_id, name, row.line_no, row.line, "bad_number"))
                continue
            counts["n_parsed"] += 1
            values = [None if f in TOKENS else (int(f) if c in NUMBERS else f)
                      for f, c in zip(fields, FIELDS)]
            parsed.append((name, row.line_no, *values))
        recon[name] = counts
    return (pd.DataFrame(parsed, columns=["file_name", "line_no", *FIELDS]),
            pd.DataFrame(quarantined, columns=["line_id", "file_name", "line_no", "line", "reason"]),
            pd.DataFrame([(k, *v.values()) for k, v in recon.items()],
                         columns=["file_name", "n_lines", "n_headers", "n_empty", "n_parsed", "n_quarantined"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_match_brute_force(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = read_table(spark, path, "case_file_lines").toPandas()
    parsed, quarantined, recon = brute_force(raw)
    assert_same_rows(landed_files.parse_case_lines(spark, path), parsed, key=["file_name", "line_no"])
    assert_same_rows(landed_files.quarantine_bad_lines(spark, path), quarantined, key=["line_id"])
    assert_same_rows(landed_files.line_reconciliation(spark, path), recon, key=["file_name"])


def test_reconciliation_law(spark, odd):
    rows = landed_files.line_reconciliation(spark, odd).collect()
    assert rows
    for r in rows:
        assert r.n_lines == r.n_headers + r.n_empty + r.n_parsed + r.n_quarantined


def test_small_lines(spark):
    # Made-up landed lines covering a byte-order mark, quotes, tokens and bad rows.
    header = "dateofrecord,country_code,country_name,dailydeceased,totaldeceased,dailyconfirmed,dailyrecovered,totalconfirmed,totalrecovered"
    lines = [
        "﻿" + header + "\r",
        '01-02-2021,AB,"Abc, Republic of",1,2,3,4,5,6\r',
        '01-02-2021,AB,"Say ""hi""",NA,,"7",N/A,null,-3',
        "",
        header,
        "01-02-2021,AB,Abc,1,2,3,4,5",
        '01-02-2021,AB,Abc,1,"1,234",3,4,5,6',
        "01-02-2021,AB,Abc,x1,2,3,4,5,6",
    ]
    df = spark.createDataFrame([(i + 1, "f.csv", i + 1, l) for i, l in enumerate(lines)],
                               "line_id long, file_name string, line_no long, line string")
    classified = landed_files.classified_case_lines(df)
    kinds = [r.kind for r in classified.orderBy("line_no").collect()]
    assert kinds == ["header", "data", "data", "empty", "header", "quarantined", "quarantined", "quarantined"]
    rows = {r.line_no: r for r in classified.where("kind = 'data'").collect()}
    assert rows[2].country_name == "Abc, Republic of" and rows[2].totalrecovered == 6
    assert rows[3].country_name == 'Say "hi"' and rows[3].dailydeceased is None
    assert rows[3].dailyconfirmed == 7 and rows[3].totalrecovered == -3
    reasons = {r.line_no: r.reason for r in classified.where("kind = 'quarantined'").collect()}
    assert reasons == {6: "field_count", 7: "bad_number", 8: "bad_number"}


def test_case_summary_from_lines_matches_brute_force(spark, odd):
    raw = read_table(spark, odd, "case_file_lines").toPandas()
    parsed, _, _ = brute_force(raw)
    filled = parsed.copy()
    for c in FIELDS:
        filled[c] = filled[c].map(lambda v, c=c: ("0" if v is None else v) if c not in NUMBERS else (0 if v is None or v != v else v))
    filled["k"] = filled["country_name"].str.upper()
    expected = filled.groupby("k").agg(
        dailydeceased=("dailydeceased", "mean"), totaldeceased=("totaldeceased", "max"),
        dailyconfirmed=("dailyconfirmed", "mean"), dailyrecovered=("dailyrecovered", "mean"),
        totalconfirmed=("totalconfirmed", "max"), totalrecovered=("totalrecovered", "max")).reset_index()
    expected = expected.rename(columns={"k": "country_name"})
    assert_same_rows(landed_files.case_summary_from_lines(spark, odd), expected, key=["country_name"])


_plain = st.text(alphabet='ab ,"-019\r﻿NAul/', max_size=6)
_number = st.one_of(st.integers(-10 ** 12, 10 ** 12).map(str), st.sampled_from(sorted(TOKENS)), _plain)


def _quote(s, q):
    return '"' + s.replace('"', '""') + '"' if q or "," in s or '"' in s else s


@st.composite
def _line(draw):
    kind = draw(st.integers(0, 9))
    if kind == 0:
        return draw(_plain)
    n = draw(st.sampled_from([8, 9, 9, 9, 10]))
    fields = []
    for i in range(n):
        text = draw(_number if i >= 3 else _plain)
        fields.append(_quote(text, draw(st.booleans())) if '"' not in text or draw(st.booleans()) else text)
    line = ",".join(fields)
    return line + ("\r" if draw(st.booleans()) else "")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_line(), min_size=1, max_size=80))
def test_generated_lines_match_brute_force(spark, body):
    header = ",".join(FIELDS)
    # Made-up landed files: a header, then generated lines, some repeating the header.
    lines = ["﻿" + header] + [header if i % 17 == 5 else l for i, l in enumerate(body)]
    pdf = pd.DataFrame({"line_id": range(1, len(lines) + 1), "file_name": "g.csv",
                        "line_no": range(1, len(lines) + 1), "line": lines})
    parsed, quarantined, recon = brute_force(pdf)
    df = spark.createDataFrame(pdf)
    classified = landed_files.classified_case_lines(df)
    from feedfold.operators import lines as line_ops
    assert_same_rows(line_ops.parsed_rows(classified, FIELDS), parsed, key=["file_name", "line_no"])
    assert_same_rows(line_ops.quarantined_rows(classified), quarantined, key=["line_id"])
    assert_same_rows(line_ops.reconciliation(classified), recon, key=["file_name"])
