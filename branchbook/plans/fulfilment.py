"""What stock can do for open orders and quotes: fill plans, transfers between locations, leads and delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.config import WEEKLY, ReportSettings
from branchbook.functions.dates import calendar_days
from branchbook.operators.lookups import is_exactly, with_address_name
from branchbook.plans import pricing
from branchbook.plans.sales import branch_quote_lines, typed_order_lines
from branchbook.plans.transfers import open_transfer_headers, overdue_headers
from branchbook.sources.loader import open_source

PLACE = ["item_id", "location_id"]


def free_stock(inv_loc: DataFrame) -> DataFrame:
    """(item_id, location_id, free): on hand less allocated less backordered, never below 0.

    A stock row with a null among the three counts 0.
    """
    own = F.coalesce(F.col("qty_on_hand") - F.col("qty_allocated") - F.col("qty_backordered"), F.lit(0))
    return inv_loc.groupBy(*PLACE).agg(F.greatest(F.sum(own), F.lit(0)).cast("decimal(29,4)").alias("free"))


def wanted_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with an open quantity; lines with the same order and line number are copies."""
    return order_lines.where("qty_open > 0").dropDuplicates(["order_no", "line_no"])


def order_fill_plan(order_lines: DataFrame, inv_loc: DataFrame) -> DataFrame:
    """Free stock of each location dealt to its open order lines, oldest order first."""
    turn = Window.partitionBy(*PLACE).orderBy(F.asc_nulls_last("order_date"), "order_no", "line_no")
    before = F.coalesce(F.sum("qty_open").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.greatest(F.coalesce("free", F.lit(0)) - before, F.lit(0))
    return (
        typed_order_lines(wanted_lines(order_lines)).join(free_stock(inv_loc), PLACE, "left")
        .withColumn("qty_filled", F.least("qty_open", left).cast("decimal(19,4)"))
        .select(
            "order_no", "line_no", "location_id", "item_id", "qty_open", "qty_filled",
            (F.col("qty_open") - F.col("qty_filled")).cast("decimal(19,4)").alias("qty_short"),
        )
    )


def _stretches(places: DataFrame, amount: Column, name: str) -> DataFrame:
    """Each location's amount as a stretch (from, to) of its item's running total, largest first."""
    turn = Window.partitionBy("item_id").orderBy(F.desc("amount"), "location_id")
    end = F.sum("amount").over(turn.rowsBetween(Window.unboundedPreceding, 0))
    return places.withColumn("amount", amount).where("amount > 0").select(
        "item_id", F.col("location_id").alias(f"{name}_location_id"),
        (end - F.col("amount")).alias(f"{name}_start"), end.alias(f"{name}_end"),
    )


def demand_and_stock(order_lines: DataFrame, inv_loc: DataFrame) -> DataFrame:
    """(item_id, location_id, demand, free): what open orders want and what is free, 0 for none."""
    demand = wanted_lines(order_lines).groupBy(*PLACE).agg(F.sum("qty_open").alias("demand"))
    return demand.join(free_stock(inv_loc), PLACE, "full_outer").na.fill(0, ["demand", "free"])


def transfer_proposal(order_lines: DataFrame, inv_loc: DataFrame) -> DataFrame:
    """Transfers that cover what locations lack for open orders with what others can spare.

    Lacks and spares of an item are laid end to end, largest first; where a lack and
    a spare overlap, that much is moved.
    """
    places = demand_and_stock(order_lines, inv_loc)
    lacks = _stretches(places, F.col("demand") - F.col("free"), "to")
    spares = _stretches(places, F.col("free") - F.col("demand"), "from")
    overlap = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return (
        spares.join(lacks, "item_id").withColumn("quantity", overlap.cast("decimal(29,4)")).where("quantity > 0")
        .select("item_id", "from_location_id", "to_location_id", "quantity")
    )


def cheapest_suppliers(inv_mast: DataFrame, item_supplier: DataFrame) -> DataFrame:
    """(item_id, supplier_id, supplier_part_no, cost, lead_time_days) of each item's best offer.

    The lowest cost wins, then the shortest known lead time, then the smallest record number.
    """
    order = ["cost", F.col("lead_time_days").isNull().alias("unknown"), "lead_time_days", "inventory_supplier_uid"]
    rest = ["supplier_id", "supplier_part_no"]
    return (
        item_supplier.where((F.col("cost") > 0) & ~is_exactly("delete_flag", "Y"))
        .join(inv_mast.select("inv_mast_uid", "item_id"), "inv_mast_uid")
        .groupBy("item_id").agg(F.min(F.struct(*order, *rest)).alias("best"))
        .select("item_id", *[f"best.{c}" for c in (*rest, "cost", "lead_time_days")])
    )


def purchase_proposal(
    order_lines: DataFrame, inv_loc: DataFrame, transfers: DataFrame, inv_mast: DataFrame, item_supplier: DataFrame
) -> DataFrame:
    """What locations still lack for open orders after ``transfers``, with the supplier to buy it from."""
    received = transfers.groupBy("item_id", F.col("to_location_id").alias("location_id")).agg(F.sum("quantity").alias("received"))
    lack = F.col("demand") - F.col("free") - F.coalesce("received", F.lit(0))
    return (
        demand_and_stock(order_lines, inv_loc).join(received, PLACE, "left")
        .select(*PLACE, lack.cast("decimal(29,4)").alias("quantity")).where("quantity > 0")
        .join(cheapest_suppliers(inv_mast, item_supplier), "item_id", "left")
    )


def orders_held_by_transfers(
    transfer_hdr: DataFrame, transfer_order_link: DataFrame, order_lines: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Open orders that wait on overdue transfers, with their value and the longest wait."""
    late = open_transfer_headers(overdue_headers(transfer_hdr, settings)).select("transfer_no", "transfer_date")
    links = transfer_order_link.select(F.col("po_no").alias("transfer_no"), "order_number").distinct()
    held = links.join(late, "transfer_no").groupBy("order_number").agg(
        F.count(F.lit(1)).alias("transfer_count"), F.min("transfer_date").alias("since")
    )
    orders = order_lines.groupBy("order_no", "location_id", "customer_id").agg(
        F.coalesce(F.sum("open_value"), F.lit(0)).cast("decimal(29,4)").alias("open_value")
    )
    return orders.join(held, F.col("order_no").cast("string") == F.col("order_number")).select(
        "order_no", "location_id", "customer_id", "transfer_count",
        calendar_days("since", settings.as_of).cast("int").alias("days_waiting"), "open_value",
    )


def offer_quote_leads(
    quote_lines: DataFrame, offer_list: DataFrame, address: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Open branch quote lines that ask for items on the stock offer list."""
    offers = offer_list.where("qty_available > 0 and offer_price is not null").groupBy("item_id").agg(
        F.min("offer_price").alias("lowest_offer_price"), F.collect_set("location_name").alias("offered_at")
    )
    lines = branch_quote_lines(quote_lines, settings).where("open_value > 0").dropDuplicates(["order_no", "line_no"])
    return with_address_name(lines.join(offers, "item_id"), address, "location_id", "own_name").select(
        "order_no", "line_no", "location_id", "customer_id", "created_by", "item_id", "qty_ordered", "unit_price",
        "lowest_offer_price", F.size("offered_at").cast("long").alias("location_count"),
        F.coalesce(F.array_contains("offered_at", F.col("own_name")), F.lit(False)).alias("at_own_branch"),
    )


# ---------------------------------------------------------------- jobs over a folder of extracts


def run_order_fill_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return order_fill_plan(src.order_lines, src.inv_loc)


def run_transfer_proposal(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return transfer_proposal(src.order_lines, src.inv_loc)


def run_orders_held_by_transfers(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return orders_held_by_transfers(src.transfer_hdr, src.transfer_order_link, src.order_lines, settings)


def run_offer_quote_leads(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return offer_quote_leads(src.quote_lines, pricing.run_stock_offer_list(spark, source_dir, settings), src.address, settings)
