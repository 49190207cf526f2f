"""Plan checks over every job: JVM-side only, no cross joins, no windows over raw rows."""

import pytest

from feedfold.__main__ import JOBS

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF"]
CROSS_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]
# Jobs whose plan holds a window, and why it is bounded.
WINDOWED = {"weekly_case_trend",  # over weekly totals per country, not raw rows
            "interpolate_case_totals", "epidemic_waves", "case_forecast",  # over one row per country and day
            "cases_as_known",  # over a report's landing months
            "country_profile_history",  # over a country's landings of one month
            "vaccine_rollout"}  # over one row per country


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_side_without_cross_joins(spark, sf0001, name):
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], plan[:2000]
    assert not [n for n in CROSS_NODES if n in plan], plan[:2000]
    if name not in WINDOWED:
        assert "Window" not in plan.replace("WindowGroupLimit", "")


@pytest.mark.parametrize("name,fields", [("distinct_countries", 1), ("key_variant_report", 1),
                                         ("table_audit", 0)])
def test_report_scans_read_only_their_key_columns(spark, sf0001, name, fields):
    import re
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len([f for f in s.split(",") if f]) == fields for s in schemas), schemas
