"""Streaming summaries: the final result equals the batch result, also across a restart."""

import datetime
import tempfile

from pyspark.sql import functions as F

from feedfold.plans import covid, summary
from feedfold.sources.feeds import read_table
from feedfold.streaming import summaries


def _append(df, folder, pieces):
    for piece in pieces:
        df.where(piece).coalesce(1).write.mode("append").parquet(folder)


def _same(a, b, tol=0.0100001):
    ra = {r[0]: r for r in a.collect()}
    rb = {r[0]: r for r in b.collect()}
    assert set(ra) == set(rb)
    for k in ra:
        for x, y in zip(ra[k], rb[k]):
            if isinstance(x, float):
                assert abs(x - y) <= tol, (k, x, y)
            else:
                assert x == y, (k, x, y)


def test_case_summary_survives_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-")
    cases = read_table(spark, odd, covid.DAILY_CASES.table)
    cut = F.lit("2021-06-01").cast("timestamp")
    _append(cases, f"{root}/landing", [F.col("landed_at") <= cut])
    first = summaries.streaming_case_summary(spark, f"{root}/landing", f"{root}/ckpt", f"{root}/out")
    _same(first, summary.case_summary(cases.where(F.col("landed_at") <= cut)), tol=1e-9)
    # The job stops; more files land; the same job restarts from its checkpoint.
    _append(cases, f"{root}/landing", [F.col("landed_at") > cut])
    final = summaries.streaming_case_summary(spark, f"{root}/landing", f"{root}/ckpt", f"{root}/out")
    _same(final, summary.case_summary(cases), tol=1e-9)
    again = summaries.streaming_case_summary(spark, f"{root}/landing", f"{root}/ckpt", f"{root}/out")
    _same(again, summary.case_summary(cases), tol=1e-9)


def test_country_summary_stream_equals_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-")
    frames = {f.table: read_table(spark, odd, f.table) for f in covid.FEEDS}
    cut = F.lit("2021-01-01").cast("timestamp")
    landings = {t: f"{root}/{t}" for t in frames}
    for t, df in frames.items():
        _append(df, landings[t], [F.col("landed_at") <= cut, F.col("landed_at") > cut])
    result = summaries.streaming_country_summary(spark, landings, f"{root}/ckpt", f"{root}/out",
                                                 max_files_per_trigger=1)
    _same(result, summary.country_summary(*[frames[f.table] for f in covid.FEEDS]))


def test_weekly_cases_drop_reports_behind_watermark(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # Made-up reports: two on time for one week, two far later, then one very late for the first week.
    # Spark drops a late row once the watermark of the batch before it has passed its event time.
    rows = [("2021-03-01", "Abc", 5, "2021-03-02 00:00:00"), ("2021-03-02", "ABC ", 7, "2021-03-03 00:00:00"),
            ("2021-06-01", "Abc", 1, "2021-06-02 00:00:00"), ("2021-06-02", "Abc", 2, "2021-06-03 00:00:00"),
            ("2021-03-03", "Abc", 100, "2021-06-04 00:00:00")]
    schema = summaries.feed_schema(covid.DAILY_CASES)
    data = [(d, "AB", name, None, None, c, None, None, None, datetime.datetime.fromisoformat(t))
            for d, name, c, t in rows]
    frame = spark.createDataFrame(data, schema)
    for i in range(len(data)):
        spark.createDataFrame([data[i]], schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    out = summaries.late_data_windowed_cases(spark, f"{root}/landing", f"{root}/ckpt", f"{root}/out",
                                             max_files_per_trigger=1)
    weeks = {(r.country, str(r.week_start)): (r.confirmed, r.n_reports) for r in out.collect()}
    # The first week closes before the last report lands, so that report is discarded.
    assert weeks[("ABC", "2021-03-01")] == (12, 2)
    assert weeks[("ABC", "2021-05-31")] == (3, 2)  # still open
    assert frame.count() == 5
