"""Country trends built on de-duplicated reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedfold.functions.dates import parse_report_date
from feedfold.functions.values import trimmed_key
from feedfold.operators.latest import latest_per_key
from feedfold.plans import covid
from feedfold.plans.reports import latest_report_per_country_date
from feedfold.sources.feeds import read_table


def weekly_case_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed cases per country and report week, with the change against the week before.

    Reports are first reduced to the latest landing per country and report date, so revised
    and repeated reports are counted once.  Weeks start on Monday.  ``previous_confirmed`` is
    the country's total for the calendar week just before (null when that week has no report).
    The window runs over the weekly totals of one country, a series bounded by the calendar.
    """
    daily = latest_report_per_country_date(spark, folder)
    weekly = (daily.groupBy("country", F.date_trunc("week", F.col("report_date")).cast("date").alias("week_start"))
              .agg(F.sum(F.coalesce("dailyconfirmed", F.lit(0))).alias("confirmed"),
                   F.count(F.lit(1)).alias("n_days")))
    before = Window.partitionBy("country").orderBy("week_start")
    previous_week = F.lag("week_start").over(before)
    previous = F.when(F.date_add(previous_week, 7) == F.col("week_start"), F.lag("confirmed").over(before))
    return (weekly.withColumn("previous_confirmed", previous)
            .withColumn("change", F.col("confirmed") - F.col("previous_confirmed"))
            .select("country", "week_start", "confirmed", "n_days", "previous_confirmed", "change"))


def vaccination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Latest vaccination figures per country against the indicator feed's population.

    The latest vaccination report per trimmed country is the one with the greatest report
    date, then landing, then figures; population is the largest the indicator feed states
    for that country.  Shares are null when the population is unknown or zero.
    """
    vaccinations = read_table(spark, folder, covid.VACCINATIONS.table)
    dated = (vaccinations.select(trimmed_key(F.col("country")).alias("country"),
                                 parse_report_date(F.col("date")).alias("report_date"),
                                 "landed_at", "people_vaccinated", "people_fully_vaccinated")
             .where(F.col("country").isNotNull() & (F.col("country") != "") & F.col("report_date").isNotNull()))
    latest = latest_per_key(dated, ["country"], ["report_date", "landed_at", "people_vaccinated",
                                                 "people_fully_vaccinated"])
    indicators = read_table(spark, folder, covid.INDICATORS.table)
    population = (indicators.select(trimmed_key(F.col("location")).alias("country"), "population")
                  .where(F.col("country").isNotNull() & (F.col("country") != ""))
                  .groupBy("country").agg(F.max("population").alias("population")))
    joined = latest.join(population, on="country", how="left")
    return joined.select("country", "report_date", "people_vaccinated", "people_fully_vaccinated",
                         "population", _share("people_vaccinated").alias("vaccinated_share"),
                         _share("people_fully_vaccinated").alias("fully_vaccinated_share"))


def _share(col: str):
    return F.when(F.col("population") > 0, F.col(col) / F.col("population"))
