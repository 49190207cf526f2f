"""Generic operators on small rows built by the tests, odd cases included."""

import tempfile

import pytest
from pyspark.sql import types as T

from feedfold.operators import aggregate, clean, columns, combine, documents
from feedfold.operators.aggregate import aggregate_by
from feedfold.sources import files
from feedfold.sources.tables import TableStore


def test_read_csv_tokens_quotes_and_header_only(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up CSV: a quoted comma, a doubled quote, missing tokens and a fractional integer.
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write('name,n,x\n"Abc, Republic of",12.0,1.5\n"Say ""hi""",NA,\nN/A,-2.5,nan\n')
    df = files.read_csv(spark, folder, schema=T.StructType.fromDDL(
        "name string, n bigint, x double"))
    rows = sorted(map(tuple, df.collect()), key=str)
    assert rows == sorted([("Abc, Republic of", 12, 1.5), ('Say "hi"', None, None), (None, -3, None)], key=str)
    empty = tempfile.mkdtemp(prefix="csv-")
    with open(f"{empty}/b.csv", "w") as fh:
        fh.write("name,n\n")
    assert files.read_csv(spark, empty).count() == 0


def test_align_outer_and_complete(spark):
    a = spark.createDataFrame([("A", 1), ("B", None)], "k string, x long")
    b = spark.createDataFrame([("A", 2.0), ("C", 3.0)], "k string, y double")
    outer = {r.k: (r.x, r.y) for r in combine.align_outer([a, b], "k").collect()}
    assert outer == {"A": (1, 2.0), "B": (None, None), "C": (None, 3.0)}
    complete = {r.k: (r.x, r.y) for r in combine.align_complete([a, b], "k").collect()}
    assert complete == {"A": (1, 2.0)}
    # align_complete equals align_outer followed by dropping incomplete rows.
    dropped = clean.drop_incomplete(combine.align_outer([a, b], "k"))
    assert dropped.exceptAll(combine.align_complete([a, b], "k")).count() == 0
    with pytest.raises(ValueError):
        combine.align_outer([a, a], "k")


def test_dedupe_column_names_keeps_first(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long").toDF("a", "b", "a")
    out = clean.dedupe_column_names(df)
    assert out.columns == ["a", "b"] and out.first()["a"] == 1


def test_drop_columns_absent_is_error(spark):
    df = spark.createDataFrame([(1,)], "a long")
    with pytest.raises(ValueError):
        clean.drop_columns(df, ["_id"])


def test_aggregate_by_null_key_and_empty_sum(spark):
    df = spark.createDataFrame([(None, 1.0), ("A", None), ("A", None)], "k string, v double")
    rows = aggregate_by(df, "k", {"v": "sum"}, empty_sum_zero=True).collect()
    assert [(r.k, r.v) for r in rows] == [("A", 0.0)]
    rows = aggregate_by(df, "k", {"v": "mean"}).collect()
    assert [(r.k, r.v) for r in rows] == [("A", None)]


def test_round_floats_half_even(spark):
    df = spark.createDataFrame([(0.125, 1), (0.545, 2), (1.005, 3), (1.015, 4)], "x double, i long")
    assert [r.x for r in clean.round_floats(df).orderBy("i").collect()] == [0.12, 0.55, 1.0, 1.01]


def test_to_decimal_and_width_error(spark):
    df = spark.createDataFrame([(1.125, "abcdefghijklmnopqrstuvwxyz")], "x double, s string")
    assert str(clean.to_decimal(df, ["x"]).first().x) == "1.12"
    with pytest.raises(Exception):
        clean.enforce_width(df, {"s": 20}, on_overflow="error").collect()


def test_split_by_type(spark):
    df = spark.createDataFrame([(1.0, "a", 2)], "x double, s string, n long")
    floats, rest = clean.split_by_type(df, (T.DoubleType,))
    assert floats.columns == ["x"] and rest.columns == ["s", "n"]


def test_table_store_audit_and_positional_append(spark):
    import uuid
    store = TableStore(spark, f"audit_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="store-"))
    store.create_empty("t", T.StructType.fromDDL("a string, b bigint"))
    # Columns named differently bind by position.
    store.append("t", spark.createDataFrame([("x", 1)], "p string, q bigint"))
    assert [tuple(r) for r in store.read("t").collect()] == [("x", 1)]
    assert [tuple(r) for r in store.audit().collect()] == [("t", 1, 2)]
    with pytest.raises(ValueError):
        store.append("t", spark.createDataFrame([("x",)], "p string"))


def test_conform_text_into_integers(spark):
    layout = [("n", "int")]
    ok = spark.createDataFrame([("12.0",), ("2.5",), ("-2.5",), ("7800000000",)], "x string")
    assert [r.n for r in clean.conform(ok, layout).collect()] == [12, 3, -3, 7800000000]
    bad = spark.createDataFrame([("abc",)], "x string")
    with pytest.raises(Exception):
        clean.conform(bad, layout).collect()


def test_csv_round_trip_and_small_projections(spark):
    df = spark.createDataFrame([("b", 2, None), ("a, x", 1, 1.5)], "k string, n long, x double")
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    files.write_csv(df, folder)
    back = files.read_csv(spark, folder, schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert clean.select_columns(df, ["x", "k"]).columns == ["x", "k"]
    assert clean.rename_columns(df, {"k": "country"}).columns == ["country", "n", "x"]
    assert [r.k for r in combine.order_by_key(df, "k").collect()] == ["a, x", "b"]


def test_missing_values_in_floats_are_skipped(spark):
    nan = float("nan")
    df = spark.createDataFrame([("a", 1.0), ("a", nan), ("a", None), ("b", nan)], "k string, v double")
    assert {r.k: r.v for r in aggregate.aggregate_by(df, "k", {"v": "sum"}).collect()} == {"a": 1.0, "b": 0.0}
    assert {r.k: r.v for r in aggregate.aggregate_by(df, "k", {"v": "max"}).collect()} == {"a": 1.0, "b": None}
    other = spark.createDataFrame([("a", 1), ("b", 2)], "k string, w int")
    complete = df.where("k = 'b' or v = 1")
    assert [r.k for r in combine.align_complete([complete, other], "k").collect()] == ["a"]
    assert [r.doc for r in documents.encode_documents(df.where("k = 'b'")).collect()] == ['{"k":"b","v":null}']


def test_whole_numbers_beyond_a_doubles_range_differ(spark):
    df = spark.createDataFrame([(2 ** 53, 2 ** 53 + 1, float(2 ** 53))], "a long, b long, c double")
    found = {r.column_name: r.duplicate_of for r in columns.duplicate_columns(spark, df).collect()}
    assert found == {"a": None, "b": None, "c": "a"}
