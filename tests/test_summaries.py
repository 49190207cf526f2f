from pathlib import Path

import pytest

import feedfold.plans as plans_pkg

SQL_DIR = Path(plans_pkg.__file__).parent


def test_compat_keeps_title_case_locations_apart(spark):
    from feedfold.plans import summary
    # Made-up feeds: the indicator location is title case, so it only matches without compat.
    vac = spark.createDataFrame(
        [("Abcland", 1, 2, 3, 4, 1.5, 2.5, -2.5, 7)],
        "country string, total_vaccinations long, people_vaccinated long, daily_vaccinations_raw long,"
        " daily_vaccinations long, total_vaccinations_per_hundred double,"
        " people_vaccinated_per_hundred double, people_fully_vaccinated_per_hundred double,"
        " daily_vaccinations_per_million long")
    cases = spark.createDataFrame(
        [("ABCLAND", 1, 2, 3, 4, 5, 6)],
        "country_name string, dailydeceased long, totaldeceased long, dailyconfirmed long,"
        " dailyrecovered long, totalconfirmed long, totalrecovered long")
    from feedfold.plans import covid
    cols = ", ".join(f"{c} {'long' if c in ('new_deaths', 'icu_patients', 'new_vaccinations_smoothed_per_million', 'population') else 'double'}"
                     for c in covid.INDICATOR_SPEC)
    ind = spark.createDataFrame([tuple(["Abcland"] + [None] * len(covid.INDICATOR_SPEC))],
                                f"location string, {cols}")
    assert summary.country_summary(vac, cases, ind).count() == 1
    assert summary.country_summary(vac, cases, ind, compat=True).count() == 0
    row = summary.country_summary(vac, cases, ind).first()
    # 1.5 rounds to 2, 2.5 to 3 and -2.5 to -3 before aggregation.
    assert row["people_vaccinated_per_hundred"] == 3
    assert row["people_fully_vaccinated_per_hundred"] == -3.0
    assert row["new_deaths"] == 0


def test_summary_does_not_depend_on_partitioning(spark, odd):
    from feedfold.plans import covid, summary
    from feedfold.sources.feeds import read_table
    feeds = [read_table(spark, odd, f.table) for f in covid.FEEDS]
    one = summary.country_summary(*[f.coalesce(1) for f in feeds])
    many = summary.country_summary(*[f.repartition(13) for f in feeds])
    a = {r.country: r for r in one.collect()}
    b = {r.country: r for r in many.collect()}
    assert set(a) == set(b)
    for k in a:
        for x, y in zip(a[k], b[k]):
            # Float sums may differ in the last bit, which can move a two-decimal tie.
            assert (abs(x - y) <= 0.0100001) if isinstance(x, float) else x == y


def test_key_filter_first_gives_the_same_summary(spark, odd):
    """Dropping rows whose key is not common beforehand cannot change the summary."""
    from feedfold.operators.keys import common_keys, keep_keys
    from feedfold.plans import covid, summary
    from feedfold.sources.feeds import read_table
    vac, cases, ind = [read_table(spark, odd, f.table) for f in covid.FEEDS]
    filled_ind = summary.prepared_indicators(ind).select("location")
    filled_cases = summary.prepared_cases(cases).select("country_name")
    keys = common_keys(filled_ind, "location", filled_cases, "country_name")
    from feedfold.operators.clean import fill_missing
    reduced_cases = keep_keys(fill_missing(cases, ["country_name"]), "country_name", keys)
    reduced_vac = keep_keys(fill_missing(vac, ["country"]), "country", keys)
    full = summary.country_summary(vac, cases, ind)
    reduced = summary.country_summary(reduced_vac, reduced_cases, ind)
    assert full.exceptAll(reduced).count() == 0 and reduced.exceptAll(full).count() == 0


def test_blank_country_in_all_feeds_gives_key_zero(spark):
    from feedfold.plans import covid, summary
    # Made-up rows with a missing country in every feed.
    vac = spark.createDataFrame([(None,) + tuple(1.0 if c.endswith("hundred") else 1 for c in covid.VACCINATION_SPEC)],
                                "country string, " + ", ".join(
        f"{c} {'double' if c.endswith('hundred') else 'long'}" for c in covid.VACCINATION_SPEC))
    cases = spark.createDataFrame([("",) + (1,) * 6], "country_name string, " + ", ".join(
        f"{c} long" for c in covid.CASE_SPEC))
    ind = spark.createDataFrame([(None,) + (1.0,) * len(covid.INDICATOR_SPEC)], "location string, " + ", ".join(
        f"{c} double" for c in covid.INDICATOR_SPEC))
    rows = summary.country_summary(vac, cases, ind).collect()
    assert [r.country for r in rows] == ["0"]
    assert len(rows[0]) == 54


def _full_width(spark, feed, rows):
    from feedfold.plans import covid
    from pyspark.sql import types as T
    schema = covid.landed_schema(feed)
    full = []
    for given in rows:
        full.append(tuple(given.get(f.name) if not isinstance(f.dataType, T.DoubleType) or given.get(f.name) is None
                          else float(given[f.name]) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_golden_case(spark):
    """A hand-checked case: filled means, rounding before summing, half-even output, key quirks."""
    from feedfold.plans import covid, summary
    # Made-up feed rows; every column not given is missing.
    v_rows = [("India", 100, 10, 0.5), ("India", 300, None, 1.49), ("india", None, 21, 2.5),
              ("Ireland", 50, 5, 0.4), ("Peru", 7, 7, 7), ("Cote d'Ivoire", 8, 1, 1.5),
              ("Bosnia and Herzegovina", 9, 3, 1), (None, 1, 1, 1)]
    vac = _full_width(spark, covid.VACCINATIONS, [
        {"country": c, "total_vaccinations": t, "daily_vaccinations": d, "people_vaccinated_per_hundred": p}
        for c, t, d, p in v_rows])
    c_rows = [("India", 1, 1), ("INDIA", 2, 3), ("India", None, None), ("Ireland", 4, 4),
              ("Cote d'Ivoire", 6, 6), ("Bosnia and Herzegovina", 2, 2), ("Chad", 5, 5)]
    cases = _full_width(spark, covid.DAILY_CASES, [
        {"country_name": c, "dailyconfirmed": d, "totalconfirmed": t} for c, d, t in c_rows])
    i_rows = [("INDIA", 1, 0.25, 1000), ("INDIA", 2, None, 1200), ("Ireland", 3, 50.5, 500),
              ("COTE D'IVOIRE", 0, 10, 260), ("BOSNIA AND HERZEGOVINA", 4, 20, 330), ("CHAD", 1, 5, 160),
              ("PERU", 9, 80, 320), ("WORLD", 20, None, 7800000000)]
    ind = _full_width(spark, covid.INDICATORS, [
        {"location": l, "new_deaths": n, "stringency_index": s, "population": p} for l, n, s, p in i_rows])
    cols = ["total_vaccinations", "daily_vaccinations", "people_vaccinated_per_hundred", "dailyconfirmed",
            "totalconfirmed", "new_deaths", "stringency_index", "population"]
    got = {r.country: tuple(r[c] for c in cols) for r in summary.country_summary(vac, cases, ind).collect()}
    assert got == {
        "BOSNIA AND HERZEGOVINA": (9, 3.0, 1, 2.0, 2, 4, 20.0, 330),
        "COTE D'IVOIRE": (8, 1.0, 2, 6.0, 6, 0, 10.0, 260),
        "INDIA": (300, 10.33, 5, 1.0, 3, 3, 0.12, 1200),
        "IRELAND": (50, 5.0, 0, 4.0, 4, 3, 50.5, 500),
    }
    row = summary.country_summary(vac, cases, ind).where("country = 'INDIA'").first()
    others = [c for c in covid.SUMMARY_COLUMNS if c not in cols and c != "country"]
    assert all(row[c] == 0 for c in others)
    compat = {r.country for r in summary.country_summary(vac, cases, ind, compat=True).collect()}
    assert compat == {"COTE D'IVOIRE", "INDIA"}
