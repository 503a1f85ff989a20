"""Approximate queries and learned estimates against brute force and held-out data."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchbook.config import WEEKLY
from branchbook.plans import models, sales
from branchbook.sources.loader import ErpSource


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, spark, data_root):
    return ErpSource(spark, os.path.join(data_root, request.param))


def test_distinct_customer_estimates_within_five_percent(src):
    got = {(r.report, r.location_id): r for r in sales.approx_distinct_customers(src.quote_lines, src.order_lines).collect()}
    for report, lines in (("quotes", src.quote_lines), ("orders", src.order_lines)):
        exact = lines.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("d"))
        for r in exact.collect():
            est = got[(report, r.location_id)]
            assert est.line_count == r.n
            assert abs(est.distinct_customers - r.d) <= 0.05 * r.d


def test_age_quantiles_within_one_percent_of_rank(src):
    got = {r.location_id: r for r in sales.approx_order_age_quantiles(src.order_lines, WEEKLY).collect()}
    lines = sales.branch_order_lines(src.order_lines, WEEKLY).where(F.col("order_date").isNotNull())
    ages = {}
    for r in lines.select("location_id", "order_date").collect():
        ages.setdefault(r.location_id, []).append((WEEKLY.as_of - r.order_date).total_seconds() / 86400)
    assert set(got) == set(ages)
    for loc, values in ages.items():
        values.sort()
        n = len(values)
        assert got[loc].line_count == n
        for q, est in ((0.5, got[loc].p50_days), (0.9, got[loc].p90_days)):
            lo = values[max(0, int(np.floor((q - 0.01) * n)) - 1)]
            hi = values[min(n - 1, int(np.ceil((q + 0.01) * n)))]
            assert lo - 1e-6 <= est <= hi + 1e-6


def test_frequent_items_bounds(src):
    q = src.quote_lines
    n = q.count()
    counts = {r.item_id: r["count"] for r in q.groupBy("item_id").count().collect()}
    got = {r.item_id: r for r in sales.frequent_quoted_items(q).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, r in got.items():
        assert abs(r.est_lines - counts[item]) <= 0.001 * n
        assert r.share == pytest.approx(r.est_lines / n)


def test_transit_limit_is_calibrated_on_held_out_transfers(spark, data_root):
    hdr = ErpSource(spark, os.path.join(data_root, "sf0.1")).transfer_hdr
    transits = models.received_transits(hdr).withColumn("fold", F.pmod(F.xxhash64("transfer_no"), F.lit(5)))
    train, test = transits.where(F.col("fold") != 0), transits.where(F.col("fold") == 0)
    limit = models.fit_transit_model(train)["all"].first().limit_days
    share_late = test.where(F.col("transit_days") > limit).count() / test.count()
    assert 0.03 <= share_late <= 0.17


def headers(spark, transfers):
    """Transfer headers made up for the test: (from, to, carrier, days until receipt or None, days since shipping)."""
    rows = [
        (k, a, b, c, WEEKLY.as_of - dt.timedelta(days=since), days and WEEKLY.as_of - dt.timedelta(days=since - days), "Y", "N", "N")
        for k, (a, b, c, days, since) in enumerate(transfers)
    ]
    return spark.createDataFrame(
        rows,
        "transfer_no long, from_location_id long, to_location_id long, carrier_id long, shipping_date timestamp_ntz,"
        " received_date timestamp_ntz, shipped_flag string, delete_flag string, complete_flag string",
    )


def test_transit_limit_moves_smoothly_with_each_past_transfer(spark):
    limits = []
    for past in range(12):
        rows = headers(spark, [(1, 2, 7, 2, 50)] * 100 + [(3, 4, 8, 20, 50)] * past + [(3, 4, 8, None, 9)])
        scored = models.score_in_transit(rows, models.fit_transit_model(models.received_transits(rows))).collect()
        assert len(scored) == 1 and scored[0].support == past
        limits.append(scored[0].expected_days)
        assert scored[0].likely_late == (9 > limits[-1])
    assert limits[0] == 2 and limits == sorted(limits) and limits[-1] > 14
    assert max(b - a for a, b in zip(limits, limits[1:], strict=False)) < 6


def test_forecast_follows_intake(spark):
    """Orders made up for the test: 60% of each week's value stays open into the next week."""
    steady, falling = WEEKLY.branches[0].location_id, WEEKLY.branches[1].location_id
    rows = []
    for week in range(26):
        day = (WEEKLY.as_of - dt.timedelta(days=7 * week + 3)).strftime("%Y-%m-%d %H:%M:%S")
        for place, intake in ((steady, 1_000_000), (falling, 1000 if week < 4 else 5000)):
            rows.append((place, day, intake * 0.6**week))
    lines = spark.createDataFrame(rows, "location_id long, order_date string, value double").select(
        "location_id", "order_date", F.col("value").cast("decimal(19,4)").alias("open_value"),
        *[F.lit(None).cast("string").alias(c) for c in ("sales_location", "customer_name", "created_by")],
    )
    found = {}
    for r in models.open_order_value_forecast(lines).orderBy("weeks_ahead").collect():
        found.setdefault(r.location_id, [r.open_value]).append(r.forecast_open_value)
    assert all(value == pytest.approx(found[steady][0], rel=0.02) for value in found[steady])
    assert found[falling] == sorted(found[falling], reverse=True) and found[falling][-1] < 0.95 * found[falling][0]


def test_forecast_starts_from_open_orders_of_every_age(src):
    expected = {
        r.location_id: float(r.value or 0)
        for r in sales.branch_order_lines(src.order_lines).groupBy("location_id").agg(F.sum("open_value").alias("value")).collect()
    }
    found = {r.location_id: r.open_value for r in models.open_order_value_forecast(src.order_lines).collect()}
    assert found == pytest.approx(expected)
