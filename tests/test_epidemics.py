"""Epidemic reports against SQL, and the laws of forecasts and histories."""

import os

import pytest
from pyspark.sql import functions as F

from feedfold.plans import epidemics, epidemics_sql
from feedfold.sources.feeds import read_table
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (epidemics.epidemic_waves, epidemics_sql.EPIDEMIC_WAVES_SQL, ["country", "first_day"]),
    (epidemics.cases_as_known, epidemics_sql.CASES_AS_KNOWN_SQL, ["report_month", "as_of_month"]),
    (epidemics.country_profile_history, epidemics_sql.COUNTRY_PROFILE_HISTORY_SQL, ["country", "attribute", "valid_from"]),
    (epidemics.vaccine_rollout, epidemics_sql.VACCINE_ROLLOUT_SQL, ["vaccine", "country"]),
    (epidemics.lagged_correlations, epidemics_sql.LAGGED_CORRELATIONS_SQL, ["country", "leader", "outcome", "lag_days"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, key, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, path), duckdb_result(path, sql), key=key)


def test_forecasts_beat_the_last_value_and_see_no_later_one(spark, sf001, tmp_path):
    whole = epidemics.case_forecast(spark, sf001)
    errors = whole.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("last_value") - F.col("actual"))),
                       F.count_if(F.col("forecast").isNull() | F.isnan("forecast"))).first()
    assert errors[0] < errors[1] and errors[2] == 0
    cases = read_table(spark, sf001, "case_reports")
    cases.where("not dateofrecord like '%2022%'").write.parquet(f"{tmp_path}/case_reports.parquet")
    early = epidemics.case_forecast(spark, str(tmp_path)).select("country", "report_date", "forecast", "last_value")
    assert early.exceptAll(whole.select(*early.columns)).count() == 0
    assert early.agg(F.max("report_date")).first()[0].isoformat() == "2022-01-31"


@pytest.mark.parametrize("job", [*(c[0] for c in CASES), epidemics.case_forecast], ids=lambda job: job.__name__)
def test_empty_feeds_give_no_rows(spark, odd, tmp_path, job):
    for name in ("case_reports", "vaccination_reports", "indicator_reports"):
        read_table(spark, odd, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
