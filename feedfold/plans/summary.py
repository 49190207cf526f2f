"""Per-country summaries of the three feeds and the combined country summary.

All of them follow the same recipe: fill missing values, round the vaccination rates that
are declared whole numbers, upper-case the key, aggregate per key.  Missing values count as
zero in every mean, and repeated rows all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.functions.values import (cut_width, filled, normalize_key, round_half_away,
                                       round_half_even, steady_half_even)
from feedfold.operators.aggregate import aggregate_by, aggregate_together
from feedfold.operators.clean import require_columns
from feedfold.plans import covid

COMPAT_KEY_WIDTH = 20


def _prepared(df: DataFrame, key: str, spec: dict[str, str], key_expr=None,
              rates: list[str] = ()) -> DataFrame:
    """Key and measure columns only, filled, rates rounded, key normalised."""
    require_columns(df, [key, *spec])
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    key_filled = filled(F.col(key), types[key])
    cols.append((key_expr(key_filled) if key_expr else normalize_key(key_filled)).alias(key))
    for name in spec:
        value = filled(F.col(name), types[name])
        if name in rates:
            value = round_half_away(value, types[name])
        cols.append(value.alias(name))
    return df.select(*cols)


def prepared_vaccinations(df: DataFrame, compat: bool = False) -> DataFrame:
    """Vaccination key and measures, filled; with ``compat`` the key is cut to 20 characters."""
    key_expr = (lambda c: normalize_key(cut_width(c, COMPAT_KEY_WIDTH))) if compat else None
    return _prepared(df, "country", covid.VACCINATION_SPEC, key_expr,
                     covid.VACCINATION_RATE_COLUMNS)


def prepared_cases(df: DataFrame) -> DataFrame:
    return _prepared(df, "country_name", covid.CASE_SPEC)


def prepared_indicators(df: DataFrame, compat: bool = False) -> DataFrame:
    """Indicator key and measures, filled; with ``compat`` the key keeps its case."""
    key_expr = (lambda c: c) if compat else None
    return _prepared(df, "location", covid.INDICATOR_SPEC, key_expr)


def vaccination_summary(df: DataFrame) -> DataFrame:
    """Eight vaccination measures per upper-cased country."""
    return aggregate_by(prepared_vaccinations(df), "country", covid.VACCINATION_SPEC)


def case_summary(df: DataFrame) -> DataFrame:
    """Six daily-case measures per upper-cased country name."""
    return aggregate_by(prepared_cases(df), "country_name", covid.CASE_SPEC)


def indicator_summary(df: DataFrame, compat: bool = False) -> DataFrame:
    """42 indicator measures per upper-cased location, or per location as written with ``compat``."""
    return aggregate_by(prepared_indicators(df, compat), "location", covid.INDICATOR_SPEC)


def _summary_parts(vaccinations: DataFrame, cases: DataFrame, indicators: DataFrame,
                   compat: bool) -> list:
    # Feed 1 supplies the per-hundred names that feed 3 shares; feed 3's are not computed.
    indicator_spec = {k: v for k, v in covid.INDICATOR_SPEC.items()
                      if k not in covid.VACCINATION_SPEC}
    return [
        ("vaccinations", prepared_vaccinations(vaccinations, compat), covid.VACCINATION_SPEC),
        ("cases", prepared_cases(cases).withColumnRenamed("country_name", "country"),
         covid.CASE_SPEC),
        ("indicators", prepared_indicators(indicators, compat).withColumnRenamed("location", "country"),
         indicator_spec),
    ]


def _finish(combined: DataFrame, steady_ties: bool = False) -> DataFrame:
    """Published column order, doubles rounded to two decimals, halves to even."""
    types = {f.name: f.dataType for f in combined.schema.fields}
    rounded = steady_half_even if steady_ties else round_half_even
    return combined.select(*[
        rounded(F.col(c), 2).alias(c) if isinstance(types[c], T.DoubleType) else F.col(c)
        for c in covid.SUMMARY_COLUMNS
    ])


def country_summary(vaccinations: DataFrame, cases: DataFrame, indicators: DataFrame,
                    compat: bool = False, how: str = "inner", per_part: bool = True,
                    steady_ties: bool = False) -> DataFrame:
    """One 54-column row per country.

    ``how='inner'`` keeps countries present in all three feeds; ``how='outer'`` keeps every
    country of any feed, with nulls for the measures of feeds that lack it.  ``compat`` keeps
    indicator locations in their written case and cuts vaccination countries to 20
    characters before matching.  Each feed is aggregated on its own and the per-country
    results are lined up by a small final grouping; ``per_part=False`` aggregates the stacked
    feeds at once instead, the form a streaming query keeps as state.  ``steady_ties`` rounds a
    mean that lies halfway alike in every run, whatever the order in which its values were added.
    """
    combined = aggregate_together(_summary_parts(vaccinations, cases, indicators, compat), "country",
                                  per_part=per_part)
    if how == "inner":
        combined = combined.where((F.col("n_vaccinations") > 0) & (F.col("n_cases") > 0)
                                  & (F.col("n_indicators") > 0))
    elif how != "outer":
        raise ValueError("how must be 'inner' or 'outer'")
    return _finish(combined, steady_ties)
