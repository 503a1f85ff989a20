"""Simple learned estimates: transfer transit times and open order value trends.

Both are grouped aggregations, so they learn from every row in parallel and never
gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.config import WEEKLY, ReportSettings
from branchbook.functions.dates import calendar_days, elapsed_days, ts_literal
from branchbook.operators.lookups import is_exactly, with_address_name
from branchbook.plans.sales import branch_order_lines
from branchbook.plans.transfers import open_transfer_headers
from branchbook.sources.loader import open_source

# ---------------------------------------------------------------- transit delay model


def received_transits(transfer_hdr: DataFrame) -> DataFrame:
    """Shipped, received, not deleted transfers (one row each) with their transit days."""
    return (
        transfer_hdr.where(
            ~is_exactly("delete_flag", "Y")
            & is_exactly("shipped_flag", "Y")
            & F.col("shipping_date").isNotNull()
            & F.col("received_date").isNotNull()
        )
        .dropDuplicates(["transfer_no"])
        .withColumn("transit_days", F.datediff(F.to_date("received_date"), F.to_date("shipping_date")))
        .where(F.col("transit_days") >= 0)
    )


def fit_transit_model(transits: DataFrame, quantile: float = 0.9) -> dict[str, DataFrame]:
    """Transit-day quantile per (route, carrier), per route, and over all transfers.

    The transfers are counted once per route, carrier and number of days; every
    level is worked out from these counts.
    """
    route = ["from_location_id", "to_location_id"]
    days = transits.groupBy(*route, "carrier_id", "transit_days").agg(F.count(F.lit(1)).alias("n"))

    def limits(keys: list[str]) -> DataFrame:
        return days.groupBy(*keys).agg(
            F.sum("n").alias("support"), F.percentile("transit_days", quantile, F.col("n")).alias("limit_days")
        )

    return {"route_carrier": limits([*route, "carrier_id"]), "route": limits(route), "all": limits([])}


def score_in_transit(
    transfer_hdr: DataFrame,
    model: dict[str, DataFrame],
    settings: ReportSettings = WEEKLY,
    prior_transfers: float = 5.0,
) -> DataFrame:
    """Open shipped transfers not yet received, with the expected limit and a late flag.

    One formula holds for every transfer: the limit of all transfers is moved
    towards the route's, and that towards the limit of the route's carrier, each by
    the weight ``n / (n + prior_transfers)`` of its ``n`` past transfers.
    """
    in_transit = open_transfer_headers(transfer_hdr).where(
        is_exactly("shipped_flag", "Y") & F.col("received_date").isNull() & F.col("shipping_date").isNotNull()
    )
    scored = in_transit.withColumn("days_in_transit", calendar_days("shipping_date", settings.as_of))
    limit = model["all"].select("limit_days").scalar()
    for level, keys in (("route", 2), ("route_carrier", 3)):
        columns = ["from_location_id", "to_location_id", "carrier_id"][:keys]
        own = model[level].select(*columns, F.col("limit_days").alias(f"{level}_limit"), F.col("support").alias(f"{level}_support"))
        scored = scored.join(own, columns, "left")
        support = F.coalesce(f"{level}_support", F.lit(0))
        weight = support / (support + prior_transfers)
        limit = F.coalesce(weight * F.col(f"{level}_limit") + (1 - weight) * limit, limit)
    return scored.withColumns(
        {"expected_days": limit, "route_support": F.coalesce("route_support", F.lit(0)),
         "support": F.coalesce("route_carrier_support", F.lit(0))}
    ).withColumn("likely_late", F.col("days_in_transit") > F.col("expected_days"))


def transfer_receipt_delay_model(
    transfer_hdr: DataFrame, address: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    model = fit_transit_model(received_transits(transfer_hdr))
    scored = score_in_transit(transfer_hdr, model, settings)
    scored = with_address_name(scored, address, "from_location_id", "from_name")
    scored = with_address_name(scored, address, "to_location_id", "to_name")
    scored = with_address_name(scored, address, "carrier_id", "carrier_name")
    return scored.select(
        "transfer_no", "from_location_id", "from_name", "to_location_id", "to_name", "carrier_id",
        "carrier_name", F.to_date("shipping_date").alias("shipping_date"), "days_in_transit",
        "expected_days", "route_support", "support", "likely_late",
    )


# ---------------------------------------------------------------- open order value forecast


def open_value_by_week(order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Open value of each branch by the week the orders were placed in, 0 for the last seven days.

    Every open line counts; those without a date or dated after the run time have a null week.
    """
    age = elapsed_days("order_date", settings.as_of)
    return (
        branch_order_lines(order_lines, settings)
        .withColumn("age_week", F.when(age >= 0, F.floor(age / 7).cast("int")))
        .groupBy("location_id", "prefix", "age_week").agg(F.sum("open_value").cast("double").alias("open_value"))
    )


def open_order_value_forecast(
    order_lines: DataFrame,
    settings: ReportSettings = WEEKLY,
    weeks: int = 26,
    recent_weeks: int = 4,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Open order value of each branch in the coming weeks.

    Only orders still open are known, so older weeks hold what is left of them.
    How much stays open from one week to the next is estimated from the values of
    the last ``weeks`` weeks, all branches together: each age's value against that
    of the age before.
    A branch's new orders per week are what its last ``recent_weeks`` weeks took in,
    with what has closed since added back.  The forecast is what stays of today's
    open value, orders of every age included, plus what stays of the new orders.
    """
    by_week = open_value_by_week(order_lines, settings)
    older = F.sum(F.when(F.col("age_week").between(1, weeks - 1), F.col("open_value")))
    newer = F.sum(F.when(F.col("age_week") < weeks - 1, F.col("open_value")))
    stays = by_week.agg(F.least(F.lit(0.99), F.greatest(F.lit(0.01), F.coalesce(older / newer, F.lit(0.5))))).scalar()
    taken_in = F.when(F.col("age_week") < recent_weeks, F.col("open_value") / F.pow("weekly_share_kept", "age_week"))
    branches = by_week.withColumn("weekly_share_kept", stays).groupBy("location_id", "prefix", "weekly_share_kept").agg(
        F.coalesce(F.sum("open_value"), F.lit(0.0)).alias("open_value"),
        (F.coalesce(F.sum(taken_in), F.lit(0.0)) / recent_weeks).alias("new_per_week"),
    )
    kept = F.pow("weekly_share_kept", "weeks_ahead")
    new = F.col("new_per_week") * (1 - kept) / (1 - F.col("weekly_share_kept"))
    return branches.withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks)))).select(
        "location_id", "prefix", "weeks_ahead",
        (ts_literal(settings.as_of) + F.expr("INTERVAL 7 DAYS") * F.col("weeks_ahead")).alias("forecast_as_of"),
        (F.col("open_value") * kept + new).alias("forecast_open_value"),
        "open_value", "new_per_week", "weekly_share_kept",
    )


# ---------------------------------------------------------------- jobs over a folder of extracts


def run_transfer_receipt_delay_model(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    src = open_source(spark, source_dir)
    return transfer_receipt_delay_model(src.transfer_hdr, src.address, settings)


def run_open_order_value_forecast(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    return open_order_value_forecast(open_source(spark, source_dir).order_lines, settings)
