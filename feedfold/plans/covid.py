"""The per-country pandemic summary preset: feed layouts, staging types and measure specs.

The three feeds are daily reports (vaccinations, daily cases, indicators) keyed by a country
name.  Their staging layouts below are the declared column lists, in declared order, with the
declared SQL type of each column ('text', 'varchar(20)', 'int', 'bigint' or 'float').
"""

from __future__ import annotations

# Staging layout of the vaccination feed: (column, declared type), in declared order.
VACCINATION_COLUMNS = [
    ("country", "varchar(20)"),
    ("iso_code", "varchar(20)"),
    ("date", "text"),
    ("total_vaccinations", "int"),
    ("people_vaccinated", "int"),
    ("people_fully_vaccinated", "int"),
    ("daily_vaccinations_raw", "int"),
    ("daily_vaccinations", "int"),
    ("total_vaccinations_per_hundred", "int"),
    ("people_vaccinated_per_hundred", "int"),
    ("people_fully_vaccinated_per_hundred", "int"),
    ("daily_vaccinations_per_million", "int"),
    ("vaccines", "varchar(20)"),
    ("source_name", "varchar(20)"),
    ("source_website", "text"),
]

# Staging layout of the daily-case feed: (column, declared type), in declared order.
CASE_COLUMNS = [
    ("dateofrecord", "text"),
    ("country_code", "text"),
    ("country_name", "text"),
    ("dailydeceased", "int"),
    ("totaldeceased", "int"),
    ("dailyconfirmed", "int"),
    ("dailyrecovered", "int"),
    ("totalconfirmed", "int"),
    ("totalrecovered", "int"),
]

# Staging layout of the indicator feed: (column, declared type), in declared order.
INDICATOR_COLUMNS = [
    ("iso_code", "text"),
    ("continent", "text"),
    ("location", "text"),
    ("Date_noted", "text"),
    ("total_cases", "bigint"),
    ("new_cases", "bigint"),
    ("new_cases_smoothed", "float"),
    ("total_deaths", "int"),
    ("new_deaths", "int"),
    ("new_deaths_smoothed", "float"),
    ("total_cases_per_million", "float"),
    ("new_cases_per_million", "float"),
    ("new_cases_smoothed_per_million", "float"),
    ("total_deaths_per_million", "float"),
    ("new_deaths_per_million", "float"),
    ("new_deaths_smoothed_per_million", "float"),
    ("reproduction_rate", "float"),
    ("icu_patients", "int"),
    ("icu_patients_per_million", "float"),
    ("hosp_patients", "int"),
    ("hosp_patients_per_million", "float"),
    ("weekly_icu_admissions", "float"),
    ("weekly_icu_admissions_per_million", "float"),
    ("weekly_hosp_admissions", "float"),
    ("weekly_hosp_admissions_per_million", "float"),
    ("new_tests", "int"),
    ("total_tests", "int"),
    ("total_tests_per_thousand", "float"),
    ("new_tests_per_thousand", "float"),
    ("new_tests_smoothed", "int"),
    ("new_tests_smoothed_per_thousand", "float"),
    ("positive_rate", "float"),
    ("tests_per_case", "float"),
    ("tests_units", "text"),
    ("total_vaccinations", "int"),
    ("people_vaccinated", "int"),
    ("people_fully_vaccinated", "int"),
    ("new_vaccinations", "int"),
    ("new_vaccinations_smoothed", "int"),
    ("total_vaccinations_per_hundred", "float"),
    ("people_vaccinated_per_hundred", "float"),
    ("people_fully_vaccinated_per_hundred", "float"),
    ("new_vaccinations_smoothed_per_million", "int"),
    ("stringency_index", "float"),
    ("population", "bigint"),
    ("population_density", "float"),
    ("median_age", "float"),
    ("aged_65_older", "float"),
    ("aged_70_older", "float"),
    ("gdp_per_capita", "float"),
    ("extreme_poverty", "float"),
    ("cardiovasc_death_rate", "float"),
    ("diabetes_prevalence", "float"),
    ("female_smokers", "float"),
    ("male_smokers", "float"),
    ("handwashing_facilities", "float"),
    ("hospital_beds_per_thousand", "float"),
    ("life_expectancy", "float"),
    ("human_development_index", "float"),
]

# Vaccination measures per country: {column: function}, in output order.
VACCINATION_SPEC = {
    "total_vaccinations": "max",
    "people_vaccinated": "max",
    "daily_vaccinations_raw": "mean",
    "daily_vaccinations": "mean",
    "total_vaccinations_per_hundred": "mean",
    "people_vaccinated_per_hundred": "sum",
    "people_fully_vaccinated_per_hundred": "mean",
    "daily_vaccinations_per_million": "mean",
}

# Daily-case measures per country: {column: function}, in output order.
CASE_SPEC = {
    "dailydeceased": "mean",
    "totaldeceased": "max",
    "dailyconfirmed": "mean",
    "dailyrecovered": "mean",
    "totalconfirmed": "max",
    "totalrecovered": "max",
}

# Indicator measures per location: {column: function}, in output order.
INDICATOR_SPEC = {
    "new_cases_smoothed": "sum",
    "new_deaths": "sum",
    "new_deaths_smoothed": "sum",
    "total_cases_per_million": "sum",
    "new_cases_per_million": "sum",
    "new_cases_smoothed_per_million": "sum",
    "total_deaths_per_million": "sum",
    "new_deaths_per_million": "sum",
    "new_deaths_smoothed_per_million": "sum",
    "reproduction_rate": "sum",
    "icu_patients": "sum",
    "icu_patients_per_million": "sum",
    "hosp_patients_per_million": "sum",
    "weekly_icu_admissions": "sum",
    "weekly_icu_admissions_per_million": "sum",
    "weekly_hosp_admissions": "sum",
    "weekly_hosp_admissions_per_million": "sum",
    "total_tests_per_thousand": "mean",
    "new_tests_per_thousand": "mean",
    "new_tests_smoothed_per_thousand": "sum",
    "positive_rate": "sum",
    "tests_per_case": "sum",
    "total_vaccinations_per_hundred": "sum",
    "people_vaccinated_per_hundred": "sum",
    "people_fully_vaccinated_per_hundred": "sum",
    "new_vaccinations_smoothed_per_million": "sum",
    "stringency_index": "mean",
    "population": "max",
    "population_density": "max",
    "median_age": "sum",
    "aged_65_older": "sum",
    "aged_70_older": "sum",
    "gdp_per_capita": "mean",
    "extreme_poverty": "sum",
    "cardiovasc_death_rate": "sum",
    "diabetes_prevalence": "sum",
    "female_smokers": "mean",
    "male_smokers": "sum",
    "handwashing_facilities": "sum",
    "hospital_beds_per_thousand": "sum",
    "life_expectancy": "mean",
    "human_development_index": "mean",
}

# Columns of the published summary table, in published order.
SUMMARY_COLUMNS = [
    "country",
    "total_vaccinations",
    "people_vaccinated",
    "daily_vaccinations_raw",
    "daily_vaccinations",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "daily_vaccinations_per_million",
    "dailydeceased",
    "totaldeceased",
    "dailyconfirmed",
    "dailyrecovered",
    "totalconfirmed",
    "totalrecovered",
    "new_cases_smoothed",
    "new_deaths",
    "new_deaths_smoothed",
    "total_cases_per_million",
    "new_cases_per_million",
    "new_cases_smoothed_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "new_deaths_smoothed_per_million",
    "reproduction_rate",
    "icu_patients",
    "icu_patients_per_million",
    "hosp_patients_per_million",
    "weekly_icu_admissions",
    "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions",
    "weekly_hosp_admissions_per_million",
    "total_tests_per_thousand",
    "new_tests_per_thousand",
    "new_tests_smoothed_per_thousand",
    "positive_rate",
    "tests_per_case",
    "total_vaccinations_per_hundred",
    "new_vaccinations_smoothed_per_million",
    "stringency_index",
    "population",
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "gdp_per_capita",
    "extreme_poverty",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "female_smokers",
    "male_smokers",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
]

# Published measures kept as whole numbers; every other measure is published as decimal(20,2).
PUBLISHED_INTEGER_MEASURES = ["new_deaths", "icu_patients", "new_vaccinations_smoothed_per_million",
                              "population"]

# Widest country key the published table holds.
PUBLISHED_KEY_WIDTH = 30

# Vaccination columns rounded to whole numbers on staging (declared int, landed as fractions).
VACCINATION_RATE_COLUMNS = ["total_vaccinations_per_hundred", "people_vaccinated_per_hundred",
                            "people_fully_vaccinated_per_hundred"]


class Feed:
    """One raw feed: its table name, short label, key column and staging layout."""

    def __init__(self, table: str, label: str, key: str, columns: list[tuple[str, str]],
                 spec: dict[str, str], date_column: str):
        self.table = table
        self.label = label
        self.key = key
        self.columns = columns
        self.spec = spec
        self.date_column = date_column

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]


VACCINATIONS = Feed("vaccination_reports", "vaccinations", "country", VACCINATION_COLUMNS,
                    VACCINATION_SPEC, "date")
DAILY_CASES = Feed("case_reports", "daily_cases", "country_name", CASE_COLUMNS, CASE_SPEC,
                   "dateofrecord")
INDICATORS = Feed("indicator_reports", "indicators", "location", INDICATOR_COLUMNS,
                  INDICATOR_SPEC, "Date_noted")

FEEDS = [VACCINATIONS, DAILY_CASES, INDICATORS]


def landed_schema(feed: Feed):
    """Spark schema of a feed's declared columns as they are landed (before conforming).

    Text is string, integers are bigint, floats are double; the vaccination rates, declared
    int, land as fractional doubles.
    """
    from pyspark.sql import types as T
    fields = []
    for name, declared in feed.columns:
        base = declared.split("(")[0]
        if base in ("text", "varchar"):
            dtype = T.StringType()
        elif base == "float" or (feed is VACCINATIONS and name in VACCINATION_RATE_COLUMNS):
            dtype = T.DoubleType()
        else:
            dtype = T.LongType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)
