"""Document encoding and decoding against Python's own JSON reader."""

import json
import math
import os
import re

import pandas as pd
import pytest

from feedfold.plans import covid
from feedfold.plans import documents as doc_jobs
from feedfold.sources.feeds import read_table
from tests.compare import assert_same_rows


def py_decode(doc, schema):
    obj = json.loads(doc)
    out = []
    for f in schema.fields:
        v = obj.get(f.name)
        t = f.dataType.simpleString()
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
        elif t == "string":
            out.append(v if isinstance(v, str) else None)
        elif t == "bigint":
            if isinstance(v, bool):
                out.append(None)
            elif isinstance(v, int):
                out.append(v)
            elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
                out.append(int(v))
            else:
                out.append(None)
        else:
            if isinstance(v, bool):
                out.append(None)
            elif isinstance(v, (int, float)):
                out.append(float(v))
            elif isinstance(v, str) and re.fullmatch(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", v):
                out.append(float(v))
            else:
                out.append(None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("collection", ["daily_cases", "vaccinations"])
def test_decode_matches_python_json(spark, folder, collection):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read_table(spark, path, "feed_documents").toPandas()
    schema = covid.landed_schema(doc_jobs.COLLECTIONS[collection])
    rows = [[i, *py_decode(d, schema)] for i, c, d in zip(docs["_id"], docs["collection"], docs["doc"])
            if c == collection]
    expected = pd.DataFrame(rows, columns=["_id", *schema.fieldNames()])
    job = doc_jobs.decode_case_documents if collection == "daily_cases" else doc_jobs.decode_vaccination_documents
    assert_same_rows(job(spark, path), expected, key=["_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_profile_matches_python_json(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read_table(spark, path, "feed_documents").toPandas()
    stats, n_docs = {}, docs.groupby("collection").size().to_dict()
    for c, d in zip(docs["collection"], docs["doc"]):
        for k, v in json.loads(d).items():
            s = stats.setdefault((c, k), [0, 0, 0, 0])
            s[0] += 1
            if v is None:
                s[1] += 1
            elif isinstance(v, str):
                s[2] += 1
            else:
                s[3] += 1
    expected = pd.DataFrame([(c, k, n_docs[c], *s) for (c, k), s in stats.items()],
                            columns=["collection", "key_name", "n_docs", "n_present", "n_null",
                                     "n_string", "n_number"])
    assert_same_rows(doc_jobs.document_key_profile(spark, path), expected, key=["collection", "key_name"])


def test_round_trip_law(spark, odd):
    cases = read_table(spark, odd, "case_reports").select(*covid.DAILY_CASES.names)
    back = doc_jobs.document_round_trip(spark, odd)
    assert back.columns == covid.DAILY_CASES.names
    assert back.schema == cases.schema
    assert back.exceptAll(cases).count() == 0 and cases.exceptAll(back).count() == 0


def test_encode_law(spark, odd):
    cases = read_table(spark, odd, "case_reports").select(*covid.DAILY_CASES.names)
    docs = doc_jobs.encode_case_documents(spark, odd).toPandas()
    decoded = [json.loads(d) for d in docs["doc"]]
    assert all(set(d) == set(covid.DAILY_CASES.names) for d in decoded)
    expected = sorted((tuple(d[c] for c in covid.DAILY_CASES.names) for d in decoded), key=str)
    actual = sorted((tuple(None if v != v else v for v in r) for r in cases.collect()), key=str)
    assert expected == actual


def test_stage_documents_counts(spark, odd):
    docs = read_table(spark, odd, "feed_documents")
    expected = {r.collection: r[1] for r in docs.groupBy("collection").count().collect()}
    rows = {r.collection: r for r in doc_jobs.stage_documents(spark, odd).collect()}
    assert {k: v.n_rows for k, v in rows.items()} == expected
    assert rows["daily_cases"].n_columns == 9 and rows["vaccinations"].n_columns == 15


def test_repeated_key_keeps_the_last_value(spark):
    from pyspark.sql import types as T
    from feedfold.operators.documents import decode_documents, key_profile
    # Made-up documents; the second writes "n" twice.
    df = spark.createDataFrame([("c", '{"n": 1}'), ("c", '{"n": "x", "m": 2, "n": 5}')], "collection string, doc string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("m", T.LongType())])
    assert sorted(map(tuple, decode_documents(df, schema).collect())) == [(1, None), (5, 2)]
    profile = {r.key_name: r for r in key_profile(df, "collection").collect()}
    assert profile["n"].n_present == 2 and profile["n"].n_number == 2 and profile["n"].n_string == 0
