"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from feedfold.functions.values import (cut_width, filled, is_missing, normalize_key,
                                       round_half_away, round_half_even, trimmed_key)
from feedfold.functions.dates import date_format_label, parse_report_date

__all__ = ["cut_width", "filled", "is_missing", "normalize_key",
           "round_half_away", "round_half_even", "trimmed_key", "date_format_label",
           "parse_report_date"]
