"""Parsing raw CSV lines that were landed one line per row.

Every line is classified as a header, an empty line, a data row or a quarantined line, with
column expressions only: no line is dropped silently and the four classes account for every
line.  Each file's header is its first line, found with a ``min_by`` aggregate (combined
before the shuffle) and joined back by file name, so a file holding a third of all lines
never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field texts read as missing values, compared exactly.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "nan", "NaN", "null"]

# A comma outside double quotes: an even number of quotes follows it.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED_FIELD = r'^"((?:[^"]|"")*)"$'
_INTEGER = r"^-?[0-9]+$"


def strip_line(line: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "\\A\\x{FEFF}", ""), "\\r\\z", "")


def split_fields(text: Column) -> Column:
    """Comma-separated fields, commas inside double quotes kept; quotes removed, ``""`` read as ``"``."""
    raw = F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(
        F.split(text, _SPLIT_OUTSIDE_QUOTES, -1))
    return F.transform(raw, lambda f: F.when(
        f.rlike(_QUOTED_FIELD), F.regexp_replace(F.regexp_extract(f, _QUOTED_FIELD, 1), '""', '"'))
        .otherwise(f))


def _is_token(value: Column) -> Column:
    return value.isin(*MISSING_TOKENS)


def classify_lines(lines: DataFrame, columns: list[str], numeric: list[str],
                   file_col: str = "file_name", line_no_col: str = "line_no",
                   line_col: str = "line") -> DataFrame:
    """Lines with ``kind`` ('header', 'empty', 'data', 'quarantined'), ``reason`` and typed fields.

    A data row has exactly ``len(columns)`` fields and every ``numeric`` field, after
    unquoting, is a missing token or an optional minus sign and digits.  A line that does not
    split into that many fields is quarantined as 'field_count', one with a bad number as
    'bad_number'.  Missing tokens become null; numbers become bigint; text is kept as is.
    """
    stripped = lines.withColumn("_text", strip_line(F.col(line_col)))
    firsts = (stripped.groupBy(file_col)
              .agg(F.min(line_no_col).alias("_first_no"),
                   F.min_by("_text", line_no_col).alias("_header")))
    # Split and check every line before the join, so that the split is computed once per
    # line; predicates pushed into the join then see plain columns, not the split expression.
    n_quotes = F.length("_text") - F.length(F.regexp_replace("_text", '"', ""))
    with_fields = stripped.withColumn("_fields", F.when(n_quotes % 2 == 0, split_fields(F.col("_text"))))
    width_ok = F.coalesce(F.size("_fields") == len(columns), F.lit(False))
    number_ok = F.lit(True)
    for name in numeric:
        value = F.try_element_at(F.col("_fields"), F.lit(columns.index(name) + 1))
        number_ok = number_ok & (_is_token(value) | (value.rlike(_INTEGER)
                                                     & value.try_cast("bigint").isNotNull()))
    checked = (with_fields.withColumn("_width_ok", width_ok)
               .withColumn("_valid", F.col("_width_ok") & F.coalesce(number_ok, F.lit(False))))
    joined = checked.join(firsts, on=file_col, how="inner")
    kind = (F.when((F.col(line_no_col) == F.col("_first_no")) | (F.col("_text") == F.col("_header")),
                   F.lit("header"))
            .when(F.col("_text") == "", F.lit("empty"))
            .when(F.col("_valid"), F.lit("data"))
            .otherwise(F.lit("quarantined")))
    reason = F.when(F.col("_kind") == "quarantined",
                    F.when(F.col("_width_ok"), F.lit("bad_number")).otherwise(F.lit("field_count")))
    typed = []
    for i, name in enumerate(columns):
        value = F.try_element_at(F.col("_fields"), F.lit(i + 1))
        parsed = value.try_cast("bigint") if name in numeric else value
        typed.append(F.when((F.col("_kind") == "data") & ~_is_token(value), parsed).alias(name))
    return (joined.withColumn("_kind", kind)
            .select(*[F.col(c) for c in lines.columns], F.col("_kind").alias("kind"),
                    reason.alias("reason"), *typed))


def parsed_rows(classified: DataFrame, columns: list[str], file_col: str = "file_name",
                line_no_col: str = "line_no") -> DataFrame:
    """Data rows: file, line number and the typed fields."""
    return classified.where(F.col("kind") == "data").select(file_col, line_no_col, *columns)


def quarantined_rows(classified: DataFrame, id_col: str = "line_id", file_col: str = "file_name",
                     line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Lines set aside, exactly as stored, with the reason."""
    return classified.where(F.col("kind") == "quarantined").select(
        id_col, file_col, line_no_col, line_col, "reason")


def reconciliation(classified: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: all lines, headers, empty lines, data rows and quarantined lines."""
    kind = F.col("kind")
    return classified.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "header").alias("n_headers"),
        F.count_if(kind == "empty").alias("n_empty"),
        F.count_if(kind == "data").alias("n_parsed"),
        F.count_if(kind == "quarantined").alias("n_quarantined"))
