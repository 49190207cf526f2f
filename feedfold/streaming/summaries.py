"""Streaming versions of the summaries.

Feeds arrive as Parquet files in landing folders.  Each job reads its folders with
``readStream`` (a declared schema, files taken in arrival order), keeps its aggregation
state in a checkpoint folder, and after every micro-batch replaces a result table with the
complete current result, so a batch replayed after a restart rewrites the same table.
``availableNow`` runs process everything that has landed and stop (``max_files_per_trigger``
bounds the files per micro-batch); the same job started
again with the same checkpoint continues where it stopped without losing or double counting
rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.functions.dates import parse_report_date
from feedfold.functions.values import trimmed_key
from feedfold.operators.aggregate import aggregate_by
from feedfold.plans import covid, summary
from feedfold.sources.feeds import is_missing_path


def feed_schema(feed: covid.Feed) -> T.StructType:
    """Landed columns of a feed plus its landing time."""
    return T.StructType([*covid.landed_schema(feed).fields,
                         T.StructField("landed_at", T.TimestampType(), False)])


def read_feed_stream(spark: SparkSession, feed: covid.Feed, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed's landing folder as a stream of rows, oldest files first."""
    reader = spark.readStream.schema(feed_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run_complete(result: DataFrame, checkpoint: str, output: str, name: str) -> None:
    query = (result.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_replace_table(output))
             .trigger(availableNow=True)
             .queryName(name)
             .start())
    query.awaitTermination()


def streaming_case_summary(spark: SparkSession, landing: str, checkpoint: str, output: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the per-country daily-case summary over the files landed so far.

    Returns the result table as it stands after every landed file has been processed.
    """
    cases = read_feed_stream(spark, covid.DAILY_CASES, landing, max_files_per_trigger)
    result = aggregate_by(summary.prepared_cases(cases), "country_name", covid.CASE_SPEC)
    _run_complete(result, checkpoint, output, "case_summary")
    return spark.read.parquet(output)


def streaming_country_summary(spark: SparkSession, landings: dict[str, str], checkpoint: str,
                              output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the three-feed country summary while the feeds land.

    ``landings`` maps each feed's table name to its landing folder.  The three streams are
    stacked and aggregated together in one stateful aggregate; a country appears once all
    three feeds have rows for it.
    """
    streams = [read_feed_stream(spark, feed, landings[feed.table], max_files_per_trigger)
               for feed in covid.FEEDS]
    result = summary.country_summary(*streams, per_part=False)
    _run_complete(result, checkpoint, output, "country_summary")
    return spark.read.parquet(output)


def _append_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id, overwritten if the batch is replayed: exactly once.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


DAY_SECONDS = 86_400


def _utc_day(name: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(name)) / DAY_SECONDS).cast("int"))


def weekly_confirmed_cases(cases: DataFrame, watermark: str = "14 days") -> DataFrame:
    """Confirmed cases per trimmed country and report week, closed by an event-time watermark.

    The event time is the report date (any of the three layouts); rows whose report date
    cannot be read or whose country is empty are left out.  Weeks start on Monday in UTC, whatever
    the session time zone.  Reports for weeks that the watermark has closed are discarded.
    """
    events = (cases.select(trimmed_key(F.col("country_name")).alias("country"),
                           F.timestamp_seconds(F.unix_date(parse_report_date(F.col("dateofrecord"))).cast("long") * DAY_SECONDS)
                           .alias("event_time"),
                           F.col("dailyconfirmed"))
              .where(F.col("country").isNotNull() & (F.col("country") != "") & F.col("event_time").isNotNull()))
    return (events.withWatermark("event_time", watermark)
            .groupBy(F.window("event_time", "7 days", startTime="4 days").alias("week"), "country")
            .agg(F.sum(F.coalesce("dailyconfirmed", F.lit(0))).alias("confirmed"),
                 F.count(F.lit(1)).alias("n_reports"))
            .select("country", _utc_day("week.start").alias("week_start"), _utc_day("week.end").alias("week_end"), "confirmed", "n_reports"))


def late_data_windowed_cases(spark: SparkSession, landing: str, checkpoint: str, output: str,
                             watermark: str = "14 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream weekly confirmed cases per country, dropping reports behind the watermark.

    Every batch writes the weeks it changed; the newest row of each country and week is returned,
    so weeks that are still open are in the result with what has arrived.

    Lateness is judged per micro-batch, so ``max_files_per_trigger`` decides how much of the
    landing is read before the watermark moves; ``None`` takes every new file at once.
    """
    cases = read_feed_stream(spark, covid.DAILY_CASES, landing, max_files_per_trigger)
    query = (weekly_confirmed_cases(cases, watermark).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_append_batch(output))
             .trigger(availableNow=True)
             .queryName("weekly_cases")
             .start())
    query.awaitTermination()
    try:
        newest = F.max(F.struct("batch_id", "confirmed", "n_reports")).alias("newest")
        return (spark.read.parquet(output).groupBy("country", "week_start", "week_end").agg(newest)
                .select("country", "week_start", "week_end", "newest.confirmed", "newest.n_reports"))
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], "country string, week_start date, week_end date, "
                                         "confirmed bigint, n_reports bigint")
