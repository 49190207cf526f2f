"""How the epidemic went in each country: waves, revisions, profiles, lags, vaccines and forecasts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedfold.functions.dates import parse_report_date
from feedfold.functions.values import is_missing, trimmed_key
from feedfold.operators.latest import latest_per_key
from feedfold.plans import covid
from feedfold.plans.panels import PANEL_MEASURES, daily_country_panel, with_missing_days
from feedfold.plans.pipeline import landing_day
from feedfold.plans.reports import CASE_MEASURES_IN_ORDER, keyed_case_reports, latest_report_per_country_date
from feedfold.sources.feeds import read_table

OUTCOMES = ["dailyconfirmed", "dailydeceased"]
PROFILE = covid.INDICATORS.names[covid.INDICATORS.names.index("population"):]
FORECAST_VALUES = 28  # last values before a month whose median is the forecast


def epidemic_waves(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    """Unbroken runs of days on which a country's seven-day incidence reaches ``threshold``.

    Incidence is the confirmed cases of seven days per 100,000 people.  It is compared exactly,
    in whole cases.  Windows hold one country's days.
    """
    latest = latest_report_per_country_date(spark, folder).select("country", "report_date", *OUTCOMES)
    indicators = read_table(spark, folder, covid.INDICATORS.table)
    people = (indicators.groupBy(trimmed_key(F.col("location")).alias("country")).agg(F.max("population").alias("population"))
              .where("population > 0"))
    days = with_missing_days(latest, "country", OUTCOMES).na.fill(0, OUTCOMES)
    by_day = Window.partitionBy("country").orderBy("report_date")
    week = F.sum("dailyconfirmed").over(by_day.rowsBetween(-6, 0))
    high = (days.withColumn("week", week).join(people, "country")
            .where(F.col("week") * F.lit(100_000) >= F.lit(Decimal(str(threshold))) * F.col("population")))
    # Days in a row keep their distance from their rank.
    runs = high.withColumn("run", F.date_sub("report_date", F.row_number().over(by_day)))
    peak = F.max(F.struct("week", (-F.unix_date("report_date")).alias("day")))
    waves = runs.groupBy("country", "run", "population").agg(
        F.min("report_date").alias("first_day"), F.max("report_date").alias("last_day"), peak.alias("peak"),
        F.sum("dailyconfirmed").alias("confirmed"), F.sum("dailydeceased").alias("deceased"))
    return waves.select("country", "first_day", "last_day", F.date_from_unix_date(-F.col("peak.day")).alias("peak_day"),
                        (F.col("peak.week") * 100_000.0 / F.col("population")).alias("peak_incidence"), "confirmed", "deceased")


def cases_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Case totals of each report month as they were known at the end of every landing month.

    A report counts from the month it lands in until a newer one for its country and day replaces
    it.  So each landing month brings a change to the totals, and adding these up gives every
    month's state without going through the reports again.
    """
    keys, counts = ["country", "report_date"], {"n_reports": F.lit(1), "confirmed": F.coalesce("dailyconfirmed", F.lit(0)), "deceased": F.coalesce("dailydeceased", F.lit(0))}
    reports = keyed_case_reports(read_table(spark, folder, covid.DAILY_CASES.table)).withColumn("landed", F.trunc(landing_day(F.col("landed_at")), "month"))
    monthly = latest_per_key(reports, [*keys, "landed"], ["landed_at", *CASE_MEASURES_IN_ORDER])
    before = Window.partitionBy(*keys).orderBy("landed")
    changes = monthly.select("report_date", "landed", *[(c - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(name) for name, c in counts.items()])
    changes = (changes.groupBy(F.trunc("report_date", "month").alias("report_month"), "landed")
               .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]).checkpoint())
    months = sorted(r[0] for r in changes.select("landed").distinct().collect())  # bounded by the calendar
    if not months:
        months = [None]
    later = F.filter(F.array(*[F.lit(m).cast("date") for m in months]), lambda m: m >= F.col("landed"))
    return (changes.withColumn("as_of_month", F.explode(later)).groupBy("report_month", "as_of_month")
            .agg(*[F.sum(c).alias(c) for c in counts]))


def country_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each demographic figure of a location with the time over which successive landings brought it.

    Landings are first compared within a month, so that a location with very many rows is spread
    over tasks; only each month's first values and its changes are then compared in a row.
    """
    rows = read_table(spark, folder, covid.INDICATORS.table)
    types = {f.name: f.dataType for f in rows.schema.fields}
    figures = rows.select(trimmed_key(F.col("location")).alias("country"), landing_day(F.col("landed_at")).alias("bucket"), "landed_at",
                          *[F.when(~is_missing(F.col(c), types[c]), F.col(c).cast("double")).alias(c) for c in PROFILE])
    landings = (figures.where("country <> ''").withColumn("bucket", F.trunc("bucket", "month")).repartition("country", "bucket")
                .groupBy("country", "bucket", "landed_at").agg(*[F.max(c).alias(c) for c in PROFILE]))
    earlier = Window.partitionBy("country", "bucket").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    news = landings.select("country", "landed_at", *[
        F.when(~F.col(c).eqNullSafe(F.last(c, ignorenulls=True).over(earlier)), F.col(c)).alias(c) for c in PROFILE])
    cells = news.select("country", "landed_at", F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in PROFILE]))).where("value is not null")
    in_turn = Window.partitionBy("country", "attribute").orderBy("landed_at")
    periods = cells.withColumn("previous", F.lag("value").over(in_turn)).where("not value <=> previous")
    return periods.select("country", "attribute", "value", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_turn).alias("valid_to"))


def vaccine_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day of each vaccine in each country, and the country's place in taking it up."""
    rows = read_table(spark, folder, covid.VACCINATIONS.table).select(
        F.explode(F.split("vaccines", ",")).alias("vaccine"), trimmed_key(F.col("country")).alias("country"), parse_report_date(F.col("date")).alias("day"))
    named = rows.withColumn("vaccine", trimmed_key(F.col("vaccine"))).where("vaccine <> '' and country <> '' and day is not null")
    reached = named.groupBy("vaccine", "country").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("day").alias("n_days"))
    position = F.rank().over(Window.partitionBy("vaccine").orderBy("first_day")).cast("bigint")
    return reached.withColumn("position", position)


def lagged_correlations(spark: SparkSession, folder: str, lags: tuple[int, ...] = (0, 7, 14, 21, 28)) -> DataFrame:
    """Correlation of each daily measure with the cases and deaths of some days later, per country."""
    panel = daily_country_panel(spark, folder).checkpoint()
    measures = [m for names in PANEL_MEASURES.values() for m in names]
    later = panel.select("country", F.explode(F.array(*map(F.lit, lags))).alias("lag_days"), "report_date", *[F.col(c).alias(f"later_{c}") for c in OUTCOMES])
    both = panel.join(later.withColumn("report_date", F.date_sub("report_date", F.col("lag_days"))), ["country", "report_date"])
    pairs = both.select("country", "lag_days", F.inline(F.array(*[
        F.struct(F.lit(m).alias("leader"), F.lit(o).alias("outcome"), F.col(m).cast("double").alias("x"), F.col(f"later_{o}").cast("double").alias("y"))
        for o in OUTCOMES for m in measures if m != o]))).where("x is not null and y is not null")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (pairs.groupBy("country", "leader", "outcome", "lag_days").agg(F.count("*").alias("n_pairs"), F.when(varied, r).alias("r"))
            .where("n_pairs > 1"))


def case_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily confirmed cases of every month forecast from the months before it, beside what came.

    The forecast is the median of the country's last values before the month, which single
    outliers and weekdays hardly move.  A month without any value leaves the forecast as it was.
    """
    daily = (latest_report_per_country_date(spark, folder).where("dailyconfirmed is not null")
             .select("country", "report_date", "dailyconfirmed", F.trunc("report_date", "month").alias("month")).checkpoint())
    last_month = daily.agg(F.max("month")).first()[0]
    recent = Window.partitionBy("country").orderBy("report_date").rowsBetween(1 - FORECAST_VALUES, 0)
    ends = (daily.withColumn("recent", F.collect_list("dailyconfirmed").over(recent)).groupBy("country", "month")
            .agg(F.max(F.struct("report_date", "dailyconfirmed", "recent")).alias("last")))
    ordered = F.array_sort("last.recent")
    middle = F.size(ordered)
    median = (F.get(ordered, F.floor((middle - 1) / 2).cast("int")) + F.get(ordered, F.floor(middle / 2).cast("int"))) / 2.0
    until = F.coalesce(F.lead("month").over(Window.partitionBy("country").orderBy("month")), F.add_months(F.lit(last_month), 1))
    valid = ends.select("country", median.alias("forecast"), F.col("last.dailyconfirmed").alias("last_value"), F.add_months("month", 1).alias("since"),
                        until.alias("until"))
    months = valid.withColumn("month", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    days = months.withColumn("report_date", F.explode(F.sequence("month", F.last_day("month"))))
    actual = daily.select("country", "report_date", F.col("dailyconfirmed").alias("actual"))
    return days.join(actual, ["country", "report_date"], "left").select("country", "report_date", "forecast", "last_value", "actual")
