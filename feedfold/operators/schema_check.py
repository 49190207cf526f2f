"""Checking a table's columns against a declared layout before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedfold.functions.values import INTEGRAL_TYPES

REPORT_SCHEMA = ("table_name string, column_name string, position int, declared_type string, "
                 "found_type string, status string")


def declared_base(declared: str) -> str:
    """The declared type without its width: 'varchar(20)' is reported as 'text'."""
    base = declared.split("(")[0].strip().lower()
    return "text" if base in ("varchar", "char") else base


def _holds(found: T.DataType, declared: str) -> bool:
    base = declared.split("(")[0].strip().lower()
    if base in ("text", "varchar", "char"):
        return isinstance(found, T.StringType)
    if base in ("int", "bigint"):
        return isinstance(found, INTEGRAL_TYPES)
    if base == "float":
        return isinstance(found, T.DoubleType)
    return False


def schema_report(schema: T.StructType, layout: list[tuple[str, str]], table_name: str) -> list[tuple]:
    """Rows of (table_name, column_name, position, declared_type, found_type, status).

    A declared column is 'ok' at its declared position with a type that can hold the declared
    one, 'type_mismatch' otherwise, 'missing' when absent; undeclared columns are 'extra'.
    Names match exactly.  Only the schema is read, never the data.
    """
    found = {f.name: (i + 1, f.dataType) for i, f in enumerate(schema.fields)}
    declared_names = {name for name, _ in layout}
    rows = []
    for pos, (name, declared) in enumerate(layout, start=1):
        if name not in found:
            rows.append((table_name, name, pos, declared_base(declared), None, "missing"))
            continue
        found_pos, dtype = found[name]
        status = "ok" if found_pos == pos and _holds(dtype, declared) else "type_mismatch"
        rows.append((table_name, name, pos, declared_base(declared), dtype.simpleString(), status))
    for i, f in enumerate(schema.fields, start=1):
        if f.name not in declared_names:
            rows.append((table_name, f.name, i, None, f.dataType.simpleString(), "extra"))
    return rows


def validate_schema(spark: SparkSession, df: DataFrame, layout: list[tuple[str, str]],
                    table_name: str) -> DataFrame:
    """The schema report as a DataFrame (one row per column, built from the schema alone)."""
    return spark.createDataFrame(schema_report(df.schema, layout, table_name), REPORT_SCHEMA)


def require_declared_columns(df: DataFrame, layout: list[tuple[str, str]], table_name: str) -> None:
    """Fail a load when a declared column is missing."""
    missing = [r[1] for r in schema_report(df.schema, layout, table_name) if r[5] == "missing"]
    if missing:
        raise ValueError(f"{table_name}: declared columns missing: {missing}")
