"""Published weekly runs compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.config import WEEKLY, AgeBuckets
from branchbook.functions.buckets import with_age_bucket
from branchbook.functions.dates import elapsed_days
from branchbook.sources.loader import open_source


def stock_price_drift(offer_history: DataFrame) -> DataFrame:
    """Each item's highest offer price in the latest run and in the run before it."""
    latest = offer_history.agg(F.max("as_of"))
    before = offer_history.where(F.col("as_of") < latest.scalar()).agg(F.max("as_of"))
    both = offer_history.withColumns({"is_current": F.col("as_of") == latest.scalar(), "is_previous": F.col("as_of") == before.scalar()})
    price = F.when(~F.isnan("offer_price"), F.col("offer_price"))
    items = both.where("is_current or is_previous").groupBy("item_id").agg(
        F.max(F.when(F.col("is_current"), price)).alias("current_price"),
        F.max(F.when(F.col("is_previous"), price)).alias("previous_price"),
        F.coalesce(F.bool_or("is_current"), F.lit(False)).alias("now"),
        F.coalesce(F.bool_or("is_previous"), F.lit(False)).alias("then"),
    )
    change = F.col("current_price") - F.col("previous_price")
    return items.select(
        "item_id", "current_price", "previous_price", change.alias("price_change"),
        F.when(F.col("previous_price") != 0, change / F.col("previous_price")).alias("change_ratio"),
        F.when(F.col("now") & F.col("then"), "both").when(F.col("now"), "added").otherwise("dropped").alias("listing"),
    )


def order_book_bridge(order_history: DataFrame) -> DataFrame:
    """How each branch's open order value went from one run to the next.

    Every order is counted once as this run's and once as the next run's earlier
    state; no run is joined with another.
    """
    in_time = Window.orderBy("as_of")
    runs = order_history.select("as_of").distinct().select(
        "as_of", F.lag("as_of").over(in_time).alias("run_before"), F.lead("as_of").over(in_time).alias("run_after")
    )
    states = F.array(
        F.struct(F.when(F.col("run_before").isNotNull(), F.col("as_of")).alias("as_of"), F.lit(True).alias("closing")),
        F.struct(F.col("run_after").alias("as_of"), F.lit(False).alias("closing")),
    )
    value = F.coalesce("open_value", F.lit(0))
    orders = (
        order_history.join(runs, "as_of").select("location_id", "order_no", value.alias("value"), F.explode(states).alias("s"))
        .where("s.as_of is not null").groupBy("s.as_of", "location_id", "order_no")
        .agg(F.max(F.when(F.col("s.closing"), F.col("value"))).alias("now"), F.max(F.when(~F.col("s.closing"), F.col("value"))).alias("then"))
    )
    now, then = F.col("now"), F.col("then")
    parts = {
        "opening_value": then,
        "new_value": F.when(then.isNull(), now),
        "increased_value": F.when(now > then, now - then),
        "reduced_value": F.when(now < then, now - then),
        "closed_value": F.when(now.isNull(), -then),
        "closing_value": now,
    }
    return orders.groupBy("as_of", "location_id").agg(
        *[F.coalesce(F.sum(part), F.lit(0)).alias(name) for name, part in parts.items()],
        F.count_if(then.isNull()).alias("new_orders"), F.count_if(now.isNull()).alias("closed_orders"),
    )


def order_retention(order_history: DataFrame, buckets: AgeBuckets = WEEKLY.buckets) -> DataFrame:
    """How much of the open order value is still open a week later, per branch and age.

    Only orders of runs that another run follows after exactly seven days are
    observed.  What is still open in the last run is an unfinished lifetime and says
    nothing about losses.  Every order is counted once as this run's and once as the
    state a week after the run before, so no run is joined with another.
    """
    week = F.expr("INTERVAL 7 DAYS")
    runs = order_history.select("as_of").distinct()
    observed = runs.join(runs.select((F.col("as_of") - week).alias("as_of")), "as_of", "left_semi")
    value = F.coalesce("open_value", F.lit(0))
    states = F.array(
        F.struct(F.col("as_of"), F.lit(True).alias("opening")), F.struct((F.col("as_of") - week).alias("as_of"), F.lit(False).alias("opening"))
    )
    opening = F.col("s.opening")
    orders = (
        order_history.select("location_id", "order_no", value.alias("value"), elapsed_days("order_date", F.col("as_of")).alias("age_days"), F.explode(states).alias("s"))
        .groupBy("s.as_of", "location_id", "order_no")
        .agg(
            F.max(F.when(opening, F.struct("age_days", "value"))).alias("then"),
            F.max(F.when(~opening, F.col("value"))).alias("kept"),
        )
        .where("then is not null").join(observed, "as_of", "left_semi")
    )
    aged = with_age_bucket(orders.withColumn("age_days", F.col("then.age_days")), "age_days", buckets)
    kept, before = F.col("kept_value"), F.col("opening_value")
    return (
        aged.groupBy("location_id", "age_bucket", "bucket_order")
        .agg(
            F.count(F.lit(1)).alias("observed_orders"), F.sum("then.value").alias("opening_value"),
            F.sum(F.coalesce("kept", F.lit(0))).alias("kept_value"),
        )
        .withColumn("retention", F.when(before > 0, kept / before))
    )


def quote_price_at_date(quote_lines: DataFrame, offer_history: DataFrame) -> DataFrame:
    """Each quote line with the stock offer price that was published last when it was quoted.

    Offers are looked up once for each item and quote date, in one sorted pass over an
    item's dates and runs.  Both are few, so an item that is quoted all the time costs
    no more than others; its lines then take up the price found for their date.
    """
    lines = quote_lines.dropDuplicates(["order_no", "line_no"]).select(
        "order_no", "line_no", "location_id", "item_id", "order_date", "unit_price"
    )
    offers = (
        offer_history.where(F.col("offer_price").isNotNull() & ~F.isnan("offer_price"))
        .groupBy("item_id", F.col("as_of").alias("moment")).agg(F.min("offer_price").alias("price"))
        .select("item_id", "moment", F.struct(F.col("price"), F.col("moment").alias("as_of")).alias("offer"))
    )
    dates = lines.select("item_id", F.col("order_date").alias("moment"), F.lit(None).cast(offers.schema["offer"].dataType).alias("offer")).distinct()
    sofar = Window.partitionBy("item_id").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.array_max(F.filter("runs", lambda run: run <= F.col("order_date")))
    found = (
        dates.unionByName(offers).withColumn("last", F.max(F.struct("offer.as_of", "offer.price")).over(sofar))
        .where("offer is null").select("item_id", F.col("moment").alias("order_date"), "last")
        .withColumn("runs", offer_history.agg(F.collect_set("as_of")).scalar())
        .withColumn("in_force", F.coalesce(F.col("last.as_of") == newest, F.lit(False)))
    )
    return lines.join(found, ["item_id", "order_date"]).select(
        "order_no", "line_no", "location_id", "item_id", "order_date", "unit_price",
        F.col("last.price").alias("offer_price"), F.col("last.as_of").alias("offer_as_of"), "in_force",
    )


# ---------------------------------------------------------------- jobs over a folder of extracts


def run_stock_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_price_drift(open_source(spark, source_dir).offer_history)


def run_order_book_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_book_bridge(open_source(spark, source_dir).order_history)


def run_order_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_retention(open_source(spark, source_dir).order_history)


def run_quote_price_at_date(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return quote_price_at_date(src.quote_lines, src.offer_history)
