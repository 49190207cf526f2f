"""Jobs over the raw lines of landed daily-case CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedfold.operators import lines as line_ops
from feedfold.plans import covid, summary
from feedfold.sources.feeds import read_table

CASE_FILE_LINES = "case_file_lines"
CASE_FIELDS = [name for name, _ in covid.CASE_COLUMNS]
CASE_NUMBERS = [name for name, decl in covid.CASE_COLUMNS if decl == "int"]


def classified_case_lines(lines: DataFrame) -> DataFrame:
    return line_ops.classify_lines(lines, CASE_FIELDS, CASE_NUMBERS)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return classified_case_lines(read_table(spark, folder, CASE_FILE_LINES))


def parse_case_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily-case rows parsed from the landed CSV lines."""
    return line_ops.parsed_rows(_classified(spark, folder), CASE_FIELDS)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines that cannot be parsed, with the reason."""
    return line_ops.quarantined_rows(_classified(spark, folder))


def line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line of each file accounted for."""
    return line_ops.reconciliation(_classified(spark, folder))


def case_summary_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The per-country daily-case summary built straight from the landed CSV lines.

    Unparseable lines are quarantined (left out of the summary) rather than failing the job.
    """
    rows = line_ops.parsed_rows(_classified(spark, folder), CASE_FIELDS)
    return summary.case_summary(rows)
