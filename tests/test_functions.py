"""Edge cases of the expression builders, on rows built here (all made up for the tests)."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchbook.config import DEFAULT_PRICE_RULES, AgeBuckets
from branchbook.functions.buckets import bucket_label, bucket_order
from branchbook.functions.dates import (
    calendar_days,
    elapsed_days,
    parse_db_timestamp,
    run_date_label,
    weekly_run_times,
)
from branchbook.functions.numeric import rounded_total, safe_ratio, thousands_text, whole_units
from branchbook.functions.rules import matched_priority, rule_price_expr

AS_OF = dt.datetime(2025, 1, 8, 12, 0, 0)


def test_db_timestamp_parsing_is_strict(spark):
    texts = [
        "2024-10-24 00:00:00.000", "2024-10-24 13:45:10", "2024-02-30 00:00:00.000", "", "N/A", "TBD",
        None, "2024-10-24", "1900-01-01 00:00:00.000", "2024-10-24 00:00:00.0001", " 2024-10-24 00:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_db_timestamp("t").alias("p")).collect()]
    assert got == [
        dt.datetime(2024, 10, 24), dt.datetime(2024, 10, 24, 13, 45, 10), None, None, None, None,
        None, None, dt.datetime(1900, 1, 1), None, None,
    ]


def test_elapsed_days_counts_whole_24_hour_periods(spark):
    starts = [
        dt.datetime(2025, 1, 7, 12, 0, 0),   # exactly one day
        dt.datetime(2025, 1, 7, 12, 0, 1),   # a second short of one day
        dt.datetime(2025, 1, 8, 13, 0, 0),   # one hour in the future
        dt.datetime(2025, 1, 8, 12, 0, 0),   # the run time itself
        None,
    ]
    df = spark.createDataFrame([(s,) for s in starts], "s timestamp_ntz")
    got = [r.a for r in df.select(elapsed_days("s", AS_OF).alias("a")).collect()]
    assert got == [1, 0, -1, 0, None]


def test_calendar_days_ignore_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 7, 23, 0),), (dt.datetime(2025, 1, 8, 9, 0),)], "s timestamp_ntz")
    got = [r.a for r in df.select(calendar_days("s", AS_OF).alias("a")).collect()]
    assert got == [1, 0]


def test_ages_do_not_depend_on_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30),)], "s timestamp_ntz")
        got = df.select(elapsed_days("s", dt.datetime(2024, 3, 11, 1, 30)).alias("a")).first().a
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1


def _py_bucket(age):
    if age is None:
        return None
    for i, (lo, hi) in enumerate([(0, 30), (30, 60), (60, 90), (90, 180)]):
        if lo < age <= hi:
            return i + 1
    return 5 if age > 180 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-400, max_value=400)), min_size=1, max_size=40))
def test_buckets_match_right_closed_edges(spark, ages):
    b = AgeBuckets()
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    rows = df.select(bucket_order(F.col("a"), b).alias("o"), bucket_label(F.col("a"), b).alias("l")).collect()
    for age, r in zip(ages, rows):
        assert r.o == _py_bucket(age)
        assert r.l == (None if r.o is None else b.labels[r.o - 1])


def test_bucket_boundaries(spark):
    ages = [0, 1, 30, 31, 60, 61, 90, 91, 180, 181, -5]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    got = [r.l for r in df.select(bucket_label(F.col("a"), AgeBuckets()).alias("l")).collect()]
    assert got == [None, "0-30", "0-30", "30-60", "30-60", "60-90", "60-90", "90-180", "90-180", "180+", None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-10000, max_value=10000, places=4)), min_size=1, max_size=30))
def test_rounded_total_is_exact_sum_rounded_half_even(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(19,4)")
    got = df.agg(rounded_total("v").alias("t")).first().t
    exact = sum((v for v in values if v is not None), Decimal(0))
    assert got == int(exact.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def test_half_even_ties(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("-2.5"),), (Decimal("3.5"),), (Decimal("0.5"),)], "v decimal(19,4)")
    assert [r.w for r in df.select(whole_units(F.col("v")).alias("w")).collect()] == [2, -2, 4, 0]


def test_all_null_total_is_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "v decimal(19,4)")
    assert df.agg(rounded_total("v").alias("t")).first().t == 0


def test_thousands_text(spark):
    df = spark.createDataFrame([(1234567,), (-1234,), (0,), (999,)], "v long")
    assert [r.t for r in df.select(thousands_text("v").alias("t")).collect()] == ["1,234,567", "-1,234", "0", "999"]


def test_safe_ratio_gives_null_for_zero_or_missing(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (5.0, 10.0)], "a double, b double")
    assert [r.r for r in df.select(safe_ratio(F.col("a"), F.col("b")).alias("r")).collect()] == [None, None, 0.5]


def test_run_labels_and_weekly_times():
    assert run_date_label(AS_OF) == "8_Jan_2025"
    runs = weekly_run_times(dt.datetime(2024, 10, 2, 12), AS_OF)
    assert len(runs) == 15 and runs[0].weekday() == 2 and runs[-1] == AS_OF


@pytest.mark.parametrize(
    "part,supplier,expected_rule",
    [
        ("QX-4410-7B", 130101, 1),   # a part rule before the supplier rules
        ("RK-CM0808", 130101, 4),    # supplier 130101 outranks the later part rule
        ("RK-CM0808", 130999, 11),
        (None, 130108, 12),          # a null part matches no part rule
        ("HV2290", None, 2),
        (None, None, 14),
        ("ZZZ", 130109, 13),
    ],
)
def test_price_rules_first_match_wins(spark, part, supplier, expected_rule):
    df = spark.createDataFrame(
        [(part, supplier, Decimal("100.0000"), Decimal("120.0000"))],
        "supplier_part_number string, primary_supplier_id bigint, highest_mac decimal(19,4), highest_cost decimal(19,4)",
    )
    r = df.select(
        matched_priority(DEFAULT_PRICE_RULES).alias("p"), rule_price_expr(DEFAULT_PRICE_RULES).alias("price")
    ).first()
    assert r.p == expected_rule
    expected_price = {1: 100.0 * 1.1, 2: 240.0, 4: 120.0 / 0.75, 11: 120.0 / 0.87, 12: 120.0 / 0.87,
                      13: 120.0 / 0.84, 14: 120.0 / 0.9}[expected_rule]
    assert r.price == pytest.approx(expected_price, rel=1e-12)


def test_null_cost_gives_null_price_but_rule_counts(spark):
    df = spark.createDataFrame(
        [("X", 130101, None, None)],
        "supplier_part_number string, primary_supplier_id bigint, highest_mac decimal(19,4), highest_cost decimal(19,4)",
    )
    r = df.select(matched_priority(DEFAULT_PRICE_RULES).alias("p"), rule_price_expr(DEFAULT_PRICE_RULES).alias("x")).first()
    assert (r.p, r.x) == (4, None)


def test_include_lowest_puts_age_zero_in_the_first_bucket(spark):
    b = AgeBuckets(include_lowest=True)
    df = spark.createDataFrame([(0,), (-1,), (30,)], "a int")
    assert [r.o for r in df.select(bucket_order(F.col("a"), b).alias("o")).collect()] == [1, None, 1]


def test_strict_parse_fails_on_bad_text(spark):
    df = spark.createDataFrame([("TBD",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_db_timestamp("t", strict=True)).collect()


def test_union_extracts_keeps_repeats_and_fills_missing_columns(spark):
    from branchbook.operators.scope import union_extracts

    a = spark.createDataFrame([(1, "x"), (1, "x")], "location_id long, v string")
    b = spark.createDataFrame([(2,)], "location_id long")
    rows = sorted(map(tuple, union_extracts([a, b]).collect()), key=lambda r: r[0])
    assert rows == [(1, "x"), (1, "x"), (2, None)]


def test_generated_sql_quotes_awkward_values(spark):
    from branchbook.config import PriceRule

    part = "O'BRIEN\\X-1"  # made-up part number with a quote and a backslash
    rules = (PriceRule(1, "supplier_part_number", (part,), None, constant=7.0), PriceRule(2, None, (), divisor=0.5))
    df = spark.createDataFrame(
        [(part, 1, Decimal("1")), ("O'BRIEN", 1, Decimal("1"))],
        "supplier_part_number string, primary_supplier_id bigint, highest_cost decimal(19,4)",
    )
    got = [(r.p, r.x) for r in df.select(matched_priority(rules).alias("p"), rule_price_expr(rules).alias("x")).collect()]
    assert got == [(1, 7.0), (2, 2.0)]
