"""Report-date parsing.  The feeds write dates as text in three layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted report-date layouts: (label, exact digit pattern, Spark datetime pattern).
DATE_LAYOUTS = [
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    ("dd-MM-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
]


def _layout_date(col: Column, digit_pattern: str, datetime_pattern: str) -> Column:
    return F.when(col.rlike(digit_pattern), F.try_to_date(col, datetime_pattern))


def parse_report_date(col: Column) -> Column:
    """The report date, or null unless the text has one of the layouts and is a real date."""
    return F.coalesce(*[_layout_date(col, digits, pattern) for _, digits, pattern in DATE_LAYOUTS])


def date_format_label(col: Column) -> Column:
    """Which layout a report date uses: a layout label, 'missing' or 'other'."""
    expr = F.when(col.isNull() | (col == F.lit("")), F.lit("missing"))
    for label, digits, pattern in DATE_LAYOUTS:
        expr = expr.when(_layout_date(col, digits, pattern).isNotNull(), F.lit(label))
    return expr.otherwise(F.lit("other"))
