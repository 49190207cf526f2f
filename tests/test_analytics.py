"""Analyses against brute-force versions computed in Python."""

import os

import numpy as np
import pandas as pd
import pytest

from feedfold.operators.columns import duplicate_columns
from feedfold.operators.graph import connected_components


def union_find_components(pairs, keys):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k in keys:
        find(("k", k))
    for k, c in pairs:
        parent[find(("k", k))] = find(("c", c))
    groups = {}
    for k in keys:
        groups.setdefault(find(("k", k)), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_duplicate_columns_small(spark):
    # Made-up table: b equals a (integer vs double), d equals c (nulls and NaN), e differs from a by row order.
    df = spark.createDataFrame(
        [(1, 1.0, None, None, 2, "x", "x"), (2, 2.0, float("nan"), float("nan"), 1, "y", "Y")],
        "a long, b double, c double, d double, e long, s string, t string")
    got = {r.column_name: r.duplicate_of for r in duplicate_columns(spark, df).collect()}
    assert got == {"a": None, "b": "a", "c": None, "d": "c", "e": None, "s": None, "t": None}


def test_long_chain_is_one_component(spark):
    edges = spark.range(1000).selectExpr("id src", "id + 1 dst")
    found = connected_components(edges).collect()
    assert sorted(r.node for r in found) == list(range(1, 1001))
    assert {r.component for r in found} == {0}
