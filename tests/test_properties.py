"""Property tests: summaries and ages against small pandas and datetime computations."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from branchbook.functions.dates import elapsed_days
from branchbook.functions.numeric import exact_total
from branchbook.operators.summaries import grouped_summary, spread_years

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "b "]))
amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(keys, keys, amounts), min_size=1, max_size=40))
def test_grouped_summary_equals_pandas_groupby_without_null_keys(spark, rows):
    df = spark.createDataFrame(rows, "k1 string, k2 string, v decimal(19,2)")
    got = {(r.k1, r.k2): r.v for r in grouped_summary(df, ["k1", "k2"], {"v": exact_total("v")}).collect()}
    pdf = pd.DataFrame(rows, columns=["k1", "k2", "v"]).dropna(subset=["k1", "k2"])
    expected = {}
    for (k1, k2), part in pdf.groupby(["k1", "k2"]):
        expected[(k1, k2)] = sum((x for x in part["v"] if x is not None and not pd.isna(x)), Decimal(0))
    assert got == expected


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["X", "Y", "Z"]), st.integers(2017, 2027), st.integers(0, 50)),
                min_size=1, max_size=30, unique_by=lambda t: (t[0], t[1])))
def test_spread_years_equals_pandas_pivot(spark, rows):
    years = list(range(2019, 2026))
    df = spark.createDataFrame(rows, "k string, y int, n long")
    got = {r.k: r.asDict() for r in spread_years(df, "k", "y", ["n"], years).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "y", "n"])
    pdf = pdf[pdf.y.isin(years)]
    pivot = pdf.pivot_table(index="k", columns="y", values="n", aggfunc="sum", fill_value=0)
    expected = {k: {"k": k, **{f"n_{y}": int(pivot.loc[k][y]) if y in pivot.columns else 0 for y in years}}
                for k in pivot.index}
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2030, 12, 31)),
                min_size=1, max_size=30))
def test_elapsed_days_equals_floor_of_24_hour_periods(spark, stamps):
    as_of = dt.datetime(2025, 1, 8, 12, 0, 0)
    df = spark.createDataFrame([(s,) for s in stamps], "s timestamp_ntz")
    got = [r.a for r in df.select(elapsed_days("s", as_of).alias("a")).collect()]
    assert got == [(as_of - s) // dt.timedelta(days=1) for s in stamps]
