"""Reading delimited text files landed in a folder or object store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.functions.values import FLOAT_TYPES
from feedfold.session import wide_rows

# Field texts read as missing values in landed CSV files.
CSV_MISSING_TOKENS = ["", "NA", "N/A", "NULL", "nan", "NaN", "null"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             na_values: Iterable[str] = CSV_MISSING_TOKENS, multiline: bool = False,
             by: str = "name") -> DataFrame:
    """Read CSV files with a header, reading missing-value tokens as null.

    Every field is read as text first (Spark accepts a single null token, and must not guess
    dates), the tokens are nulled, and only then are the columns cast to ``schema``: by name, or
    with ``by='position'`` the i-th column to the i-th field, whatever the header calls it.
    Without a schema the text columns are returned.

    All files must have the same header; a file with another one, or a line with another number
    of fields, fails the read instead of losing or shifting values.  ``multiline`` allows quoted
    line breaks at the cost of splitting files, so write many files of bounded size for it.
    """
    options = {"header": True, "escape": '"', "mode": "FAILFAST", "multiLine": multiline, "emptyValue": ""}
    names = spark.read.options(**options).csv(path).columns
    if schema is not None and by == "position" and len(names) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns in {path}, found {len(names)}")
    text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    # Without column pruning every line's number of fields is checked, whatever is selected.
    raw = spark.read.options(**options, enforceSchema=False, columnPruning=False).schema(text).csv(path)
    tokens = list(na_values)
    cleaned = raw.select(*[F.when(F.col(f"`{c}`").isin(*tokens), None).otherwise(F.col(f"`{c}`")).alias(c)
                           for c in raw.columns])
    if schema is None:
        return cleaned
    if by == "position":
        cleaned = cleaned.toDF(*schema.names)
    missing = [f.name for f in schema.fields if f.name not in cleaned.columns]
    if missing:
        raise ValueError(f"columns not found in {path}: {missing}")
    return cleaned.select(*[_cast_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def _cast_text(col, dtype: T.DataType):
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Numbers such as '12.0' are valid integers; round rather than fail or truncate.
        return F.coalesce(col.try_cast(dtype), F.round(col.cast(T.DecimalType(38, 10)), 0).cast(dtype))
    return col.cast(dtype)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Replace ``path`` with UTF-8 CSV files with a header; null and NaN are written as empty fields.

    Text is written as it is, with spaces, quotes and line breaks.  Files with line breaks inside
    fields can't be split by a reader, so ``rows_per_file`` bounds them.
    """
    columns = [F.when(~F.isnan(f"`{f.name}`"), F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, FLOAT_TYPES)
               else F.col(f"`{f.name}`") for f in df.schema.fields]
    with wide_rows(df.sparkSession):
        (df.select(*columns).write.mode("overwrite")
         .options(header=True, escape='"', quoteAll=True, maxRecordsPerFile=rows_per_file, nullValue="", emptyValue="",
                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
