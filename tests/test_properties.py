"""Property tests: generated batches of values, each batch checked in one Spark job."""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.functions.dates import date_format_label, parse_report_date
from feedfold.functions.values import round_half_away, round_half_even
from feedfold.operators.documents import decode_documents, json_kind, json_members

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

KEYS = ["a", "b", "country", "n", "x", "Key With Space", "ü"]
values = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    st.floats(allow_nan=True, allow_infinity=False, width=64),
    st.booleans(),
    st.from_regex(r"-?[0-9]{1,6}", fullmatch=True),
)
documents = st.lists(st.dictionaries(st.sampled_from(KEYS), values, max_size=6), min_size=1, max_size=60)


def _dump(obj, i):
    # Vary spacing and escaping the way exporters do.
    if i % 3 == 0:
        return json.dumps(obj)
    if i % 3 == 1:
        return json.dumps(obj, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(obj, indent=None, separators=(" , ", " : "))


@SETTINGS
@given(documents)
def test_members_and_kinds_match_python_json(spark, docs):
    texts = [_dump(d, i) for i, d in enumerate(docs)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, doc string")
    rows = df.select("i", F.transform(json_members(F.col("doc")),
                                      lambda m: F.struct(m["key"], json_kind(m["raw"]))).alias("m")).collect()
    got = {r.i: [(x[0], x[1]) for x in r.m] for r in rows}
    for i, d in enumerate(docs):
        def kind(v):
            if v is None:
                return "null"
            if isinstance(v, bool):
                return "boolean"
            if isinstance(v, str):
                return "string"
            return "number"
        assert got[i] == [(k, kind(v)) for k, v in d.items()]


@SETTINGS
@given(documents)
def test_decode_matches_python_json(spark, docs):
    texts = [_dump(d, i) for i, d in enumerate(docs)]
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("x", T.DoubleType())])
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, doc string")
    got = {r.i: (r.country, r.n, r.x) for r in decode_documents(df, schema, keep=["i"]).collect()}
    for i, d in enumerate(docs):
        c, n, x = d.get("country"), d.get("n"), d.get("x")
        want_c = c if isinstance(c, str) else None
        if isinstance(n, bool) or n is None:
            want_n = None
        elif isinstance(n, int):
            want_n = n
        elif isinstance(n, str) and re.fullmatch(r"-?[0-9]+", n) and -(2 ** 63) <= int(n) < 2 ** 63:
            want_n = int(n)
        else:
            want_n = None
        if isinstance(x, bool) or x is None or (isinstance(x, float) and math.isnan(x)):
            want_x = None
        elif isinstance(x, (int, float)):
            want_x = float(x)
        elif isinstance(x, str) and re.fullmatch(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", x):
            want_x = float(x)
        else:
            want_x = None
        gc, gn, gx = got[i]
        assert gc == want_c and gn == want_n
        assert (gx is None and want_x is None) or (gx is not None and want_x is not None
                                                   and math.isclose(gx, want_x, rel_tol=1e-15))


finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, width=64)
halves = st.integers(min_value=-10 ** 6, max_value=10 ** 6).map(lambda k: k / 2)
hundredths = st.integers(min_value=-10 ** 7, max_value=10 ** 7).map(lambda k: k / 1000)


@SETTINGS
@given(st.lists(st.one_of(finite, halves, hundredths), min_size=1, max_size=200))
def test_rounding_rules(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    rows = df.select("i", round_half_away(F.col("x")).alias("a"), round_half_even(F.col("x"), 2).alias("e")).collect()
    for r in rows:
        x = xs[r.i]
        assert r.a == int(Decimal(repr(x)).quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        assert r.e == np.round(x, 2) or (r.e == 0.0 and np.round(x, 2) == 0.0)


date_texts = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).flatmap(
        lambda d: st.sampled_from([d.strftime("%Y-%m-%d"), d.strftime("%d-%m-%Y"), d.strftime("%d/%m/%Y"),
                                   d.strftime("%Y/%m/%d"), d.strftime("%d.%m.%Y")])),
    st.from_regex(r"[0-9]{2}[-/][0-9]{2}[-/][0-9]{4}", fullmatch=True),
    st.from_regex(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", fullmatch=True),
    st.text(max_size=10), st.just(""), st.none())

LAYOUTS = [("yyyy-MM-dd", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
           ("dd-MM-yyyy", r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
           ("dd/MM/yyyy", r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")]


def py_date(text):
    if text is None:
        return None, "missing"
    if text == "":
        return None, "missing"
    for label, pattern, fmt in LAYOUTS:
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date(), label
            except ValueError:
                return None, "other"
    return None, "other"


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=200))
def test_report_dates_match_strptime(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_report_date(F.col("t")).alias("d"), date_format_label(F.col("t")).alias("f")).collect()
    for r in rows:
        assert (r.d, r.f) == py_date(texts[r.i]), texts[r.i]


pairs = st.lists(st.lists(st.tuples(st.sampled_from(KEYS), values), max_size=6), min_size=1, max_size=40)


@SETTINGS
@given(pairs)
def test_repeated_keys_follow_python_json(spark, docs):
    texts = ["{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in d) + "}" for d in docs]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, doc string")
    rows = df.select("i", F.transform(json_members(F.col("doc")),
                                      lambda m: F.struct(m["key"], json_kind(m["raw"]))).alias("m")).collect()
    for r in rows:
        parsed = json.loads(texts[r.i])
        kinds = {k: ("null" if v is None else "boolean" if isinstance(v, bool) else
                     "string" if isinstance(v, str) else "number") for k, v in parsed.items()}
        assert dict((x[0], x[1]) for x in r.m) == kinds and len(r.m) == len(kinds)
