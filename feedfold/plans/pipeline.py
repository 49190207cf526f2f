"""Staging, publishing and landing jobs: the feeds' way from raw tables to the published summary.

Tables live in ``TableStore`` namespaces (catalog databases in the shared folder).  Every
write replaces or appends whole tables through the DataFrame writer, and every job returns
what it wrote read back from the store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.operators import clean, profile
from feedfold.operators.latest import latest_per_key, merge_latest
from feedfold.operators.schema_check import require_declared_columns
from feedfold.plans import covid, summary
from feedfold.plans.reports import CASE_MEASURES_IN_ORDER, keyed_case_reports
from feedfold.plans.staging import staged_feed
from feedfold.session import run_dir
from feedfold.sources.feeds import read_table, read_table_if_present
from feedfold.sources.tables import JdbcStore, TableStore

STAGING_NAMES = {covid.VACCINATIONS.table: "vaccinations", covid.DAILY_CASES.table: "daily_cases",
                 covid.INDICATORS.table: "indicators"}
SUMMARY_TABLE = "country_summary"
REJECTS_TABLE = "country_summary_rejects"
DEFAULT_HIGH_WATER_MARK = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    """A new, empty namespace in the shared folder for one run of a job."""
    path = run_dir(spark, purpose)
    return TableStore(spark, f"{purpose}_{uuid.uuid4().hex[:12]}", path)


# --- staging -----------------------------------------------------------------------------


def write_staged(df: DataFrame, feed: covid.Feed, store: TableStore, table_name: str) -> DataFrame:
    """Replace one staging table with the feed's declared columns, filled and conformed."""
    require_declared_columns(df, feed.columns, feed.table)
    return store.replace(table_name, staged_feed(df.select(*feed.names), feed))


def missing_before(feeds: dict[str, DataFrame]) -> dict[str, int]:
    """Missing values (null, or NaN in floats) over each feed's declared columns, in one job.

    Counted by aggregates over the raw columns rather than by observing the writes, whose
    accumulator-based metrics could count a re-executed stage twice.
    """
    parts = []
    for feed in covid.FEEDS:
        df = feeds[feed.table]
        require_declared_columns(df, feed.columns, feed.table)
        raw = df.select(*feed.names)
        parts.append(raw.agg(profile.missing_total(raw).alias("n")).select(F.lit(feed.table).alias("t"), "n"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return {r["t"]: r["n"] for r in stacked.collect()}


def stage_feed(df: DataFrame, feed: covid.Feed, store: TableStore, table_name: str,
               n_missing_before: int | None = None) -> DataFrame:
    """Stage one raw feed and report (table_name, n_rows, n_columns, n_missing_before, n_missing_after).

    Rows and missing values after filling are counted on the table read back.
    """
    require_declared_columns(df, feed.columns, feed.table)
    raw = df.select(*feed.names)
    if n_missing_before is None:
        n_missing_before = raw.agg(profile.missing_total(raw).alias("n")).first()["n"]
    table = write_staged(raw, feed, store, table_name)
    return table.agg(F.count(F.lit(1)).alias("n_rows"),
                     profile.missing_total(table).alias("n_missing_after")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(table.columns)).cast(T.IntegerType()).alias("n_columns"),
        F.lit(n_missing_before).cast(T.LongType()).alias("n_missing_before"), "n_missing_after")


def stage_all_feeds(feeds: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Stage the three raw feeds (keyed by table name) into ``store``, replacing earlier tables."""
    before = missing_before(feeds)
    reports = [stage_feed(feeds[feed.table], feed, store, STAGING_NAMES[feed.table], before[feed.table])
               for feed in covid.FEEDS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _raw_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The landed feeds with their declared types; a declared column that a file lacks is an error."""
    feeds = {}
    for feed in covid.FEEDS:
        raw = read_table(spark, folder, feed.table)
        missing = sorted({f.name for f in covid.landed_schema(feed)} - set(raw.columns))
        if missing:
            raise ValueError(f"{feed.table} lacks declared columns: {', '.join(missing)}")
        feeds[feed.table] = raw.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in covid.landed_schema(feed)])
    return feeds


def stage_feeds(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The three raw feeds staged as clean typed tables, with rows, width and missing counts.

    The tables go to ``store``, by default a new namespace.
    """
    return stage_all_feeds(_raw_feeds(spark, folder), store or fresh_store(spark, "staging"))


def stage_feeds_jdbc(spark: SparkSession, folder: str, store: JdbcStore, prefix: str = "") -> DataFrame:
    """The three feeds loaded into staging tables of a database, and the country summary of what came back.

    ``prefix`` stands before each table's name, such as a schema and a dot.  Every run creates
    the tables anew, so one that was stopped is made good by the next.
    """
    feeds = _raw_feeds(spark, folder)
    tables = [store.load(prefix + STAGING_NAMES[f.table], staged_feed(feeds[f.table], f)) for f in covid.FEEDS]
    return summary.country_summary(*tables)


def filled_cases(cases: DataFrame) -> DataFrame:
    """The nine staging columns of the daily-case feed, zero-filled, types unchanged."""
    return clean.fill_missing(cases.select(*covid.DAILY_CASES.names))


def replace_case_table(cases: DataFrame, store: TableStore, name: str = "daily_cases",
                       times: int = 2) -> DataFrame:
    """Create the namespace if needed and replace one table with the filled rows, ``times`` over."""
    store.create_namespace()
    for _ in range(times):
        table = store.replace(name, filled_cases(cases))
    return table


def replace_staging_table(spark: SparkSession, folder: str) -> DataFrame:
    """The filled daily-case rows written twice over one named staging table, read back."""
    return replace_case_table(read_table(spark, folder, covid.DAILY_CASES.table), fresh_store(spark, "staging"))


def append_case_rows(cases: DataFrame, store: TableStore, name: str = "daily_cases",
                     times: int = 2) -> DataFrame:
    """Create an empty typed table and append the filled rows ``times`` times, by position."""
    rows = filled_cases(cases)
    store.create_empty(name, rows.schema)
    for _ in range(times):
        store.append(name, rows)
    return store.read(name)


def append_rows_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The filled daily-case rows appended twice to a new typed table, read back."""
    return append_case_rows(read_table(spark, folder, covid.DAILY_CASES.table), fresh_store(spark, "staging"))


# --- incremental staging and merging --------------------------------------------------------

MARK_TABLE = "_high_water_mark"


def incremental_stage(cases: DataFrame, store: TableStore, table: str = "daily_cases_incremental",
                      default_mark: dt.datetime = DEFAULT_HIGH_WATER_MARK) -> DataFrame:
    """Append the daily-case rows landed after the stored high-water mark; store the new mark.

    A batch ends at the latest landing when it begins, and the mark is stored last.  Rows
    staged beyond the mark are what a stopped run left, in part or whole; they are taken out and
    that batch is read again, so no row is appended twice and none is skipped.  Marks are kept as
    microseconds since the epoch, so neither the session nor the Python time zone plays a part.
    Returns the rows this run appended (the nine staging columns, filled, and landed_at).
    """
    spark = cases.sparkSession
    store.create_namespace()
    if default_mark.tzinfo is None:
        raise ValueError("the default high-water mark needs a time zone")
    mark_us = int(default_mark.timestamp()) * 1_000_000 + default_mark.microsecond
    if store.exists(MARK_TABLE):
        stored = store.read(MARK_TABLE).agg(F.max("mark_us")).first()[0]
        mark_us = max(mark_us, stored if stored is not None else mark_us)
    after_mark = F.col("landed_at") > F.timestamp_micros(F.lit(mark_us))  # pushed into the scan
    end_us = cases.where(after_mark).agg(F.max(F.unix_micros("landed_at"))).first()[0]
    in_batch = after_mark & (F.col("landed_at") <= F.timestamp_micros(F.lit(end_us)))
    batch = clean.fill_missing(cases.where(in_batch).select(*covid.DAILY_CASES.names, "landed_at"),
                               covid.DAILY_CASES.names)
    if not store.exists(table):
        store.create_empty(table, batch.schema)
    if store.read(table).where(after_mark).limit(1).count():
        store.replace(table, store.read(table).where(~after_mark))
    if end_us is not None:
        store.append(table, batch)
        store.replace(MARK_TABLE, spark.createDataFrame([(end_us,)], "mark_us bigint")
                      .select("mark_us", F.timestamp_micros("mark_us").alias("mark")))
    return store.read(table).where(after_mark)


def incremental_stage_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-case rows landed after the default high-water mark, appended to a staging table."""
    return incremental_stage(read_table(spark, folder, covid.DAILY_CASES.table),
                             fresh_store(spark, "incremental"))


LOG_TABLE = "_merged_batches"


def landing_day(col: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def upsert_by_landing_day(cases: DataFrame, store: TableStore, table: str = "daily_cases_latest",
                          max_days_per_commit: int | None = None) -> DataFrame:
    """Merge daily-case reports into a table keyed by (country, report_date), batch by landing day.

    Each UTC landing day is one batch.  Per key the row with the greatest landed_at wins,
    ties broken by the six measures in column order (nulls lowest).  That rule is a maximum,
    so merging a batch again changes nothing and consecutive batches can be merged in one
    pass: each commit merges the pending days in order (``max_days_per_commit`` at most),
    writes a new version of the table and then logs the merged days with that version.  A
    stopped run leaves at most an unlogged version, which the next run ignores and redoes.  Rows
    can still land on a day that is logged, so each run merges the last logged day again.
    """
    spark = cases.sparkSession
    store.create_namespace()
    keyed = keyed_case_reports(cases).withColumn("_day", landing_day(F.col("landed_at")))
    order = ["landed_at", *CASE_MEASURES_IN_ORDER]
    columns = ["country", "report_date", *CASE_MEASURES_IN_ORDER, "landed_at"]
    # Landing days are bounded by the calendar, not by the data: a small list on the driver.
    days = sorted(r[0] for r in keyed.select("_day").distinct().collect())
    again = True  # the last logged day may have grown since
    while True:
        version, merged = 0, set()
        if store.exists(LOG_TABLE):
            log = store.read(LOG_TABLE).collect()
            merged = {r.batch_day for r in log}
            version = max((r.version for r in log), default=0)
        pending = [d for d in days if d not in merged or again and d == max(merged)]
        again = False
        if max_days_per_commit:
            pending = pending[:max_days_per_commit]
        if not pending:
            break
        begin, end = (F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86_400))
                      for d in (pending[0], pending[-1] + dt.timedelta(days=1)))
        landed = (F.col("landed_at") >= begin) & (F.col("landed_at") < end)  # pushed into the scan
        batch = keyed.where(landed & F.col("_day").isin(pending))
        if version:
            merged_rows = merge_latest(store.read(f"{table}_v{version}"), batch,
                                       ["country", "report_date"], order)
        else:
            merged_rows = latest_per_key(batch, ["country", "report_date"], order)
        store.replace(f"{table}_v{version + 1}", merged_rows.select(*columns))
        entries = spark.createDataFrame([(d, version + 1) for d in pending], "batch_day date, version int")
        if store.exists(LOG_TABLE):
            store.append(LOG_TABLE, entries)
        else:
            store.replace(LOG_TABLE, entries)
    if version == 0:
        return spark.createDataFrame([], keyed.select(*columns).schema)
    return store.read(f"{table}_v{version}")


def upsert_daily_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed daily-case table after merging every landing day in order."""
    return upsert_by_landing_day(read_table(spark, folder, covid.DAILY_CASES.table),
                                 fresh_store(spark, "upsert"))


# --- publishing ---------------------------------------------------------------------------------


def published_types(df: DataFrame) -> DataFrame:
    """Summary columns bound by name in published order: four bigint measures, the rest decimal(20,2)."""
    whole = df.select(*[F.col(c).cast(T.LongType()).alias(c) if c in covid.PUBLISHED_INTEGER_MEASURES else F.col(c)
                        for c in covid.SUMMARY_COLUMNS])
    return clean.to_decimal(whole, [c for c in covid.SUMMARY_COLUMNS[1:] if c not in covid.PUBLISHED_INTEGER_MEASURES])


def too_long_key() -> F.Column:
    return F.length("country") > F.lit(covid.PUBLISHED_KEY_WIDTH)


def summary_rejects(summary_rows: DataFrame) -> DataFrame:
    """(country, n_chars, reason) for summary keys longer than the published key width."""
    return summary_rows.where(too_long_key()).select(
        "country", F.length("country").alias("n_chars"),
        F.lit(f"key longer than {covid.PUBLISHED_KEY_WIDTH} characters").alias("reason"))


def published_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Country keys of the summary that the published table cannot hold, with the reason."""
    return summary_rejects(summary.country_summary(*[read_table(spark, folder, f.table) for f in covid.FEEDS]))


def published_column_types() -> str:
    """Declared column types of the published table, for a JDBC target to create it with."""
    types = []
    for name in covid.SUMMARY_COLUMNS:
        if name == "country":
            types.append(f"country VARCHAR({covid.PUBLISHED_KEY_WIDTH})")
        elif name in covid.PUBLISHED_INTEGER_MEASURES:
            types.append(f"{name} BIGINT")
        else:
            types.append(f"{name} DECIMAL(20,2)")
    return ", ".join(types)


def publish(summary_rows: DataFrame, store: TableStore | JdbcStore, name: str = SUMMARY_TABLE,
            rejects: str = REJECTS_TABLE) -> DataFrame:
    """Replace the published summary table and return it read back.

    Keys longer than the published key width are not published; they are written to the
    ``rejects`` table with the reason.  The summary is checkpointed first (in the shared
    folder), so both tables come from the same rows without computing them twice and a
    lost executor does not recompute the feeds.  ``store`` is a catalog namespace, or a JDBC
    database where the table is created with the published column types.
    """
    built = summary_rows.checkpoint()
    if isinstance(store, JdbcStore):
        store.replace(rejects, summary_rejects(built))
        return store.replace(name, published_types(built.where(~too_long_key())),
                             column_types=published_column_types())
    store.create_namespace()
    store.replace(rejects, summary_rejects(built))
    return store.replace(name, published_types(built.where(~too_long_key())))


def publish_summary(spark: SparkSession, folder: str, store: TableStore | JdbcStore | None = None) -> DataFrame:
    """The country summary published to a typed table of ``store`` (by default a new namespace), read back."""
    rows = summary.country_summary(*[read_table(spark, folder, f.table) for f in covid.FEEDS])
    return publish(rows, store or fresh_store(spark, "published"))


def refresh(feeds: dict[str, DataFrame], staging: TableStore, published: TableStore) -> DataFrame:
    """Full refresh: stage the raw feeds, build the summary from the staged tables, publish it."""
    staged = [write_staged(feeds[f.table], f, staging, STAGING_NAMES[f.table]) for f in covid.FEEDS]
    return publish(summary.country_summary(*staged), published)


def refresh_summary(spark: SparkSession, folder: str, staging: TableStore | None = None,
                    published: TableStore | JdbcStore | None = None) -> DataFrame:
    """Raw feeds to the published summary table, returned as read back.

    Both stores default to new namespaces; with named ones each run replaces the same tables,
    and ``published.read(SUMMARY_TABLE)`` reads the summary back later.
    """
    return refresh(_raw_feeds(spark, folder), staging or fresh_store(spark, "staging"),
                   published or fresh_store(spark, "published"))


# --- landing ------------------------------------------------------------------------------------

LANDED_DATASETS = [covid.VACCINATIONS.table, covid.DAILY_CASES.table, covid.INDICATORS.table,
                   "country_codes"]


def land(spark: SparkSession, source: str, names: list[str], dest: str) -> DataFrame:
    """Copy each named dataset to ``dest/name``, replacing an earlier copy.

    Returns (dataset, n_rows, status): rows counted on the written copy, or a null count and
    'missing' when the source does not exist; a missing source does not stop the others.
    """
    results = []
    for name in names:
        df = read_table_if_present(spark, source, name)
        if df is None:
            results.append((name, None, "missing"))
            continue
        target = f"{dest.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        results.append((name, spark.read.parquet(target).count(), "ok"))
    return spark.createDataFrame(results, "dataset string, n_rows bigint, status string")


def land_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The four raw datasets copied to a fresh landing folder, with per-dataset row counts."""
    return land(spark, folder, LANDED_DATASETS, run_dir(spark, "landing"))
