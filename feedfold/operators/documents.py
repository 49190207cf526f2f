"""Flat JSON documents: encoding rows, reading members with their JSON types, decoding to columns.

Documents are one flat JSON object each.  ``json_members`` lists a document's top-level
members as (key, raw JSON token) pairs with two regular-expression scans, so keys in any
order, numbers written as strings, bare ``NaN`` tokens and escaped text are all handled by
built-in functions inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.functions.values import FLOAT_TYPES

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"
_VALUE = rf"({_STRING}|{_NUMBER}|null|true|false)"
_MEMBER = rf"({_STRING})\s*:\s*{_VALUE}"

_INTEGER_TEXT = r"^-?[0-9]+$"
_DECIMAL_TEXT = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def _without_nan(df: DataFrame, name: str) -> Column:
    col = F.col(f"`{name}`")
    return F.when(~F.isnan(col), col).alias(name) if isinstance(df.schema[name].dataType, FLOAT_TYPES) else col


def encode_documents(df: DataFrame, cols: Iterable[str] | None = None, id_col: str | None = None) -> DataFrame:
    """One JSON object per row with the listed columns as keys; nulls (and NaN as null) are written."""
    cols = list(df.columns if cols is None else cols)
    doc = F.to_json(F.struct(*[_without_nan(df, c) for c in cols]), {"ignoreNullFields": "false"})
    if id_col:
        return df.select(F.col(id_col), doc.alias("doc"))
    return df.select(doc.alias("doc"))


def json_string_value(raw: Column) -> Column:
    """The text of a raw JSON string token, escapes resolved."""
    plain = F.regexp_extract(raw, r'(?s)^"(.*)"$', 1)
    unescaped = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), T.ArrayType(T.StringType()))
    return F.when(F.instr(raw, "\\") == 0, plain).otherwise(F.try_element_at(unescaped, F.lit(1)))


def json_members(doc: Column) -> Column:
    """Array of (key, raw) structs for the document's top-level members, in written order.

    A key written more than once keeps only its last value, as JSON readers do.
    """
    keys = F.regexp_extract_all(doc, F.lit(_MEMBER), 1)
    raws = F.regexp_extract_all(doc, F.lit(_MEMBER), 2)
    members = F.transform(F.arrays_zip(keys.alias("key"), raws.alias("raw")),
                          lambda m: F.struct(json_string_value(m["key"]).alias("key"), m["raw"].alias("raw")))
    # One fold over the members (each appended after dropping an earlier one of the same key),
    # so the extracted array is computed once per document.
    empty = F.array().cast("array<struct<key:string,raw:string>>")
    return F.aggregate(members, empty, lambda kept, m: F.concat(
        F.filter(kept, lambda k: k["key"] != m["key"]), F.array(m)))


def json_kind(raw: Column) -> Column:
    """'null', 'string', 'number' (NaN included) or 'boolean' for a raw JSON token."""
    return (F.when(raw == "null", F.lit("null"))
            .when(F.startswith(raw, F.lit('"')), F.lit("string"))
            .when(raw.isin("true", "false"), F.lit("boolean"))
            .otherwise(F.lit("number")))


def member_raw(members: Column, key: str) -> Column:
    """Raw token of the first member named exactly ``key``, or null when absent."""
    return F.try_element_at(F.filter(members, lambda m: m["key"] == F.lit(key)), F.lit(1))["raw"]


def decode_value(raw: Column, dtype: T.DataType) -> Column:
    """A typed value from a raw token; tokens of the wrong kind, NaN and null give null.

    Text takes JSON strings.  Integers take JSON integers or strings of digits.  Doubles take
    JSON numbers or strings holding a decimal number.
    """
    kind = json_kind(raw)
    text = json_string_value(raw)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "string", text)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return (F.when((kind == "number") & raw.rlike(_INTEGER_TEXT), raw.try_cast(dtype))
                .when((kind == "string") & text.rlike(_INTEGER_TEXT), text.try_cast(dtype)))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        finite = (kind == "number") & ~raw.rlike(r"^-?(?:NaN|Infinity)$")
        return (F.when(finite, raw.try_cast(dtype))
                .when((kind == "string") & text.rlike(_DECIMAL_TEXT), text.try_cast(dtype)))
    raise ValueError(f"unsupported type {dtype}")


def decode_documents(df: DataFrame, schema: T.StructType, doc_col: str = "doc",
                     keep: Iterable[str] = ()) -> DataFrame:
    """Columns of ``schema`` read from each document's members of the same (exact) name."""
    members = df.select(*[F.col(c) for c in keep], json_members(F.col(doc_col)).alias("_members"))
    return members.select(*[F.col(c) for c in keep], *[
        decode_value(member_raw(F.col("_members"), f.name), f.dataType).alias(f.name)
        for f in schema.fields])


def key_profile(df: DataFrame, group_col: str, doc_col: str = "doc") -> DataFrame:
    """Per group and top-level key: documents, presence, and how often null, text or numeric.

    Members are exploded and counted with one grouped aggregate; document counts per group
    come from a second small aggregate joined on the group.
    """
    members = df.select(F.col(group_col), F.explode(json_members(F.col(doc_col))).alias("m"))
    kind = json_kind(F.col("m.raw"))
    per_key = members.groupBy(F.col(group_col), F.col("m.key").alias("key_name")).agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(kind == "null").alias("n_null"),
        F.count_if(kind == "string").alias("n_string"),
        F.count_if(kind == "number").alias("n_number"))
    docs = df.groupBy(F.col(group_col)).agg(F.count(F.lit(1)).alias("n_docs"))
    return per_key.join(docs, on=group_col).select(
        group_col, "key_name", "n_docs", "n_present", "n_null", "n_string", "n_number")
