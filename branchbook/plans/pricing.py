"""Stock offer list: price non-stock items on hand at sellable locations.

Stages, each a DataFrame:

* ``stock_cost_base`` (raw): non-zero stock rows with each item's peak
  costs over **all** its locations, taken before the exclusion lists are
  applied (so an excluded location can still set an item's price), then the
  item, supplier and supplier-part lookups.  The peaks are a window over
  ``item_id`` in the same scan, instead of an aggregate joined back.
* ``stock_offer_price``: the ordered price rules as one native CASE
  expression.
* ``stock_price_audit``: location label, sellable class, non-stock flag and
  gross margin.
* ``stock_offer_list`` (final): what is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.config import WEEKLY, ReportSettings, StockOfferSettings
from branchbook.functions.numeric import count_where, exact_total, safe_ratio
from branchbook.functions.rules import matched_priority, rule_price_expr
from branchbook.operators.lookups import with_address_name
from branchbook.operators.ranking import with_running_total
from branchbook.sources.loader import open_source

COST_BASE_COLUMNS = [
    "item_id", "location_id", "qty_available", "primary_supplier_id", "description", "supplier",
    "supplier_part_number", "standard_cost", "moving_average_cost", "stockable",
    "highest_std_cost", "highest_mac", "highest_cost",
]


def available_quantity() -> Column:
    """On hand less allocated less backordered; null when any term is null."""
    return (F.col("qty_on_hand") - F.col("qty_allocated") - F.col("qty_backordered")).cast("decimal(19,4)")


def highest_cost(std: Column, mac: Column) -> Column:
    """The standard cost peak when it is known and above the MAC peak, else the MAC peak.

    Unlike ``greatest``, a missing MAC peak gives a missing cost.
    """
    return F.when(std.isNotNull() & mac.isNotNull() & (std > mac), std).otherwise(mac)


def stock_rows(inv_loc: DataFrame) -> DataFrame:
    """Stock positions with something on hand (negative included, null excluded)."""
    return inv_loc.where(F.col("qty_on_hand") != 0)


def with_item_cost_peaks(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("item_id")
    rows = rows.withColumns(
        {
            "highest_mac": F.max("moving_average_cost").over(w),
            "highest_std_cost": F.max("standard_cost").over(w),
        }
    )
    return rows.withColumn("highest_cost", highest_cost(F.col("highest_std_cost"), F.col("highest_mac")))


def apply_exclusions(rows: DataFrame, stock: StockOfferSettings) -> DataFrame:
    supplier = F.col("primary_supplier_id")
    return rows.where(
        supplier.isNotNull()
        & ~supplier.isin(list(stock.excluded_suppliers))
        & ~F.col("location_id").isin(list(stock.excluded_locations))
        & ~F.col("item_id").isin(list(stock.excluded_items))
    )


def stock_cost_base_unsorted(
    inv_loc: DataFrame,
    inv_mast: DataFrame,
    address: DataFrame,
    item_supplier: DataFrame,
    settings: ReportSettings = WEEKLY,
    offered_only: bool = False,
) -> DataFrame:
    """``offered_only`` keeps just the rows that the offer list can take, before any join."""
    rows = stock_rows(inv_loc).where(F.col("item_id").isNotNull())
    rows = apply_exclusions(with_item_cost_peaks(rows), settings.stock)
    if offered_only:
        rows = rows.where((F.col("stockable") == "N") & F.col("location_id").isin(list(settings.stock.labelled_locations)))
    items = inv_mast.select(F.col("inv_mast_uid").alias("im_uid"), F.col("item_desc").alias("description"))
    rows = rows.join(items, F.col("inv_mast_uid") == F.col("im_uid"), "inner")
    rows = with_address_name(rows, address, "primary_supplier_id", "supplier", how="inner")
    parts = item_supplier.select(
        F.col("supplier_id").alias("is_supplier"),
        F.col("inv_mast_uid").alias("is_uid"),
        F.col("supplier_part_no").alias("supplier_part_number"),
    )
    rows = rows.join(
        parts,
        (F.col("primary_supplier_id") == F.col("is_supplier")) & (F.col("inv_mast_uid") == F.col("is_uid")),
        "inner",
    )
    return rows.withColumn("qty_available", available_quantity()).select(*COST_BASE_COLUMNS)


def stock_cost_base(
    inv_loc: DataFrame,
    inv_mast: DataFrame,
    address: DataFrame,
    item_supplier: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    return stock_cost_base_unsorted(inv_loc, inv_mast, address, item_supplier, settings).orderBy(
        "item_id", "location_id"
    )


def item_cost_peaks(inv_loc: DataFrame) -> DataFrame:
    rows = stock_rows(inv_loc).where(F.col("item_id").isNotNull())
    qty = available_quantity()
    peaks = rows.groupBy("item_id").agg(
        F.max("moving_average_cost").alias("highest_mac"),
        F.max("standard_cost").alias("highest_std_cost"),
        F.sum(qty).cast("decimal(29,4)").alias("total_qty_available"),
        F.count(F.lit(1)).alias("stock_rows"),
    )
    return peaks.select(
        "item_id", "highest_mac", "highest_std_cost",
        highest_cost(F.col("highest_std_cost"), F.col("highest_mac")).alias("highest_cost"),
        "total_qty_available", "stock_rows",
    )


def with_offer_price(base: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    rules = settings.stock.price_rules
    return base.withColumns({"rule_priority": matched_priority(rules), "offer_price": rule_price_expr(rules)})


def stock_offer_price(base: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return with_offer_price(base, settings).select(
        "item_id", "location_id", "primary_supplier_id", "supplier_part_number", "highest_mac",
        "highest_cost", "rule_priority", "offer_price",
    )


AUDIT_COLUMNS = COST_BASE_COLUMNS + [
    "location_name", "offer_price", "location_for_stockable", "column3", "gm_margin", "concated",
    "cc", "gm_pct",
]


def stock_price_audit(base: DataFrame, address: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Priced rows with location label, sellable class, non-stock flag and margin.

    Labels and sellable names come from the small address table: a
    location's label is its name when it is a labelled location, else the
    text ``NULL``; a row is sellable when its label equals the name of a
    sellable location, so a second location sharing that name counts too.
    """
    stock = settings.stock
    labels = address.where(F.col("id").isin(list(stock.labelled_locations))).select(
        F.col("id").alias("label_id"), F.col("name").alias("label_name")
    )
    sellable = (
        address.where(F.col("id").isin(list(stock.sellable_locations)) & F.col("name").isNotNull())
        .select(F.col("name").alias("sellable_name"))
        .distinct()
    )
    priced = with_offer_price(base, settings).join(labels, F.col("location_id") == F.col("label_id"), "left")
    location_name = F.when(F.col("label_id").isNotNull(), F.col("label_name")).otherwise(F.lit(stock.unlabelled))
    priced = priced.withColumn("location_name", location_name).where(
        F.col("location_name").isNotNull() & ~F.col("location_name").isin(list(stock.excluded_labels))
    )
    priced = priced.join(sellable, F.col("location_name") == F.col("sellable_name"), "left")
    sell_class = F.when(F.col("sellable_name").isNotNull(), F.lit(stock.sellable_label)).otherwise(
        F.lit(stock.not_sellable_label)
    )
    concated = F.concat(sell_class, F.lit("-"), F.col("stockable"))
    margin = F.col("offer_price") - F.col("moving_average_cost").cast("double")
    columns = {
        "location_for_stockable": sell_class,
        "column3": F.concat(sell_class, F.lit("-"), F.coalesce(F.col("stockable"), F.lit("None"))),
        "gm_margin": margin,
        "concated": concated,
        "cc": F.when(concated == F.lit(f"{stock.sellable_label}-N"), F.lit("Y")).otherwise(F.lit("N")),
        "gm_pct": safe_ratio(margin, F.col("offer_price")),
    }
    # One projection for every derived column, in the audit stage's column order.
    return priced.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in AUDIT_COLUMNS])


def margin_gate(settings: ReportSettings = WEEKLY) -> Column:
    """``yes`` for non-stock rows; otherwise ``no`` below the margin threshold; else ``yes``."""
    return (
        F.when(F.col("cc") == "Y", F.lit("yes"))
        .when(F.col("gm_margin") < settings.stock.margin_threshold, F.lit("no"))
        .otherwise(F.lit("yes"))
    )


def stock_offer_list(audit: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    offered = audit.where(F.col("cc") == "Y").where(margin_gate(settings) == "yes")
    return offered.select(
        "item_id",
        F.col("description").alias("item_desc"),
        "qty_available",
        F.col("supplier").alias("supplier_name"),
        "offer_price",
        "location_name",
    )


# Column names of the published offer list as readers see them.
OFFER_LIST_DISPLAY_NAMES = {
    "item_id": "Item ID",
    "item_desc": "Item Description",
    "qty_available": "Qty Available",
    "supplier_name": "Supplier Name",
    "offer_price": "MAC+10%",
    "location_name": "Location Name",
}


def low_margin_stock(audit: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return audit.where(margin_gate(settings) == "no").select(
        "item_id", "location_id", "location_name", "supplier", "offer_price", "moving_average_cost",
        "gm_margin", "gm_pct",
    )


def negative_stock_positions(inv_loc: DataFrame, inv_mast: DataFrame, address: DataFrame) -> DataFrame:
    rows = inv_loc.withColumn("qty_available", available_quantity()).where(F.col("qty_available") < 0)
    rows = with_address_name(rows, address, "location_id", "location_name")
    items = inv_mast.select(F.col("inv_mast_uid").alias("im_uid"), "item_desc")
    rows = rows.join(items, F.col("inv_mast_uid") == F.col("im_uid"), "left")
    return rows.select(
        "inv_mast_uid", "item_id", "location_id", "location_name", "item_desc", "qty_on_hand",
        "qty_allocated", "qty_backordered", "qty_available",
    )


def price_rule_coverage(priced: DataFrame) -> DataFrame:
    return priced.groupBy("rule_priority").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("item_id").alias("item_count"),
        count_where(F.col("offer_price").isNull()).alias("null_price_rows"),
        F.min("offer_price").alias("min_price"),
        F.max("offer_price").alias("max_price"),
    )


def offer_value_by_location(offer_list: DataFrame) -> DataFrame:
    value = F.col("qty_available").cast("double") * F.col("offer_price")
    return offer_list.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("item_id").alias("item_count"),
        F.sum("qty_available").cast("decimal(29,4)").alias("qty_total"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("offer_value"),
    )


def margin_by_supplier(audit: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return audit.groupBy("primary_supplier_id").agg(
        F.first("supplier", ignorenulls=True).alias("supplier"),
        F.count(F.lit(1)).alias("row_count"),
        F.avg("gm_pct").alias("avg_gm_pct"),
        F.min("gm_margin").alias("min_gm_margin"),
        count_where(F.col("gm_margin") < settings.stock.margin_threshold).alias("low_margin_rows"),
    )


def stock_value_by_location(inv_loc: DataFrame, address: DataFrame) -> DataFrame:
    on_hand = F.col("qty_on_hand")
    valued = (on_hand > 0) & F.col("moving_average_cost").isNotNull()
    per_location = inv_loc.groupBy("location_id").agg(
        count_where(on_hand > 0).alias("positive_rows"),
        count_where(on_hand == 0).alias("zero_rows"),
        count_where(on_hand < 0).alias("negative_rows"),
        exact_total(F.when(valued, on_hand.cast("decimal(18,4)") * F.col("moving_average_cost")), 38, 8).alias("on_hand_value"),
        count_where((on_hand > 0) & F.col("moving_average_cost").isNull()).alias("unvalued_rows"),
    )
    return with_address_name(per_location, address, "location_id", "location_name").select(
        "location_id", "location_name", "positive_rows", "zero_rows", "negative_rows",
        "on_hand_value", "unvalued_rows",
    )


def stock_value_classes(
    inv_loc: DataFrame, inv_mast: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Items ranked by stock value and classed by the share of all value that ranks before them.

    Items are A until those before hold ``a_percent`` of the total, B until they hold
    ``b_percent``, and C from there on.
    """
    valued = (F.col("qty_on_hand") > 0) & F.col("moving_average_cost").isNotNull()
    worth = exact_total(F.col("qty_on_hand").cast("decimal(18,4)") * F.col("moving_average_cost"), 38, 8)
    items = inv_loc.where(valued).groupBy("inv_mast_uid").agg(worth.alias("stock_value")).where("stock_value > 0")
    ranked = with_running_total(items, [F.desc("stock_value"), F.asc("inv_mast_uid")], "stock_value")

    def reached(percent: int) -> Column:  # in narrower decimals, so that the products stay exact
        before, total = F.col("before").cast("decimal(34,8)"), F.col("total").cast("decimal(34,8)")
        return before * F.lit(100).cast("decimal(3,0)") >= total * F.lit(percent).cast("decimal(3,0)")

    share = (F.col("before") + F.col("stock_value")).cast("double") / F.col("total").cast("double")
    names = inv_mast.select("inv_mast_uid", "item_id")
    return ranked.join(names, "inv_mast_uid", "left").select(
        "inv_mast_uid", "item_id", "stock_value", F.col("rank").cast("bigint").alias("value_rank"),
        share.alias("running_share"),
        F.when(reached(b_percent), "C").when(reached(a_percent), "B").otherwise("A").alias("value_class"),
    )


def stock_join_losses(
    inv_loc: DataFrame,
    inv_mast: DataFrame,
    address: DataFrame,
    item_supplier: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    """Why candidate stock rows are lost or multiplied by the pricing lookups.

    The supplier-part table is reduced to a match count per (supplier,
    item) before the join, so multiplied rows are counted, not produced.
    """
    rows = apply_exclusions(stock_rows(inv_loc).where(F.col("item_id").isNotNull()), settings.stock)
    items = inv_mast.select(F.col("inv_mast_uid").alias("im_uid"), F.lit(True).alias("has_item")).dropDuplicates(
        ["im_uid"]
    )
    rows = rows.join(items, F.col("inv_mast_uid") == F.col("im_uid"), "left")
    rows = rows.join(
        address.select(F.col("id").alias("sup_id"), F.lit(True).alias("has_supplier")),
        F.col("primary_supplier_id") == F.col("sup_id"),
        "left",
    )
    part_counts = item_supplier.groupBy(
        F.col("supplier_id").alias("is_supplier"), F.col("inv_mast_uid").alias("is_uid")
    ).agg(F.count(F.lit(1)).alias("part_matches"))
    rows = rows.join(
        part_counts,
        (F.col("primary_supplier_id") == F.col("is_supplier")) & (F.col("inv_mast_uid") == F.col("is_uid")),
        "left",
    )
    reason = (
        F.when(F.col("has_item").isNull(), F.lit("no item master"))
        .when(F.col("has_supplier").isNull(), F.lit("no supplier"))
        .when(F.col("part_matches").isNull(), F.lit("no supplier part"))
        .when(F.col("part_matches") > 1, F.lit("multiplied"))
        .otherwise(F.lit("kept once"))
    )
    return rows.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- jobs over a folder of extracts


def _base(
    spark: SparkSession, source_dir: str, settings: ReportSettings, offered_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    src = open_source(spark, source_dir)
    base = stock_cost_base_unsorted(
        src.inv_loc, src.inv_mast, src.address, src.item_supplier, settings, offered_only
    )
    return base, src.address


def run_stock_cost_base(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return stock_cost_base(src.inv_loc, src.inv_mast, src.address, src.item_supplier, settings)


def run_item_cost_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_cost_peaks(open_source(spark, source_dir).inv_loc)


def run_stock_offer_price(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    base, _ = _base(spark, source_dir, settings)
    return stock_offer_price(base, settings)


def run_stock_price_audit(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    base, address = _base(spark, source_dir, settings)
    return stock_price_audit(base, address, settings)


def run_stock_offer_list(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    base, address = _base(spark, source_dir, settings, offered_only=True)
    return stock_offer_list(stock_price_audit(base, address, settings), settings)


def run_negative_stock_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return negative_stock_positions(src.inv_loc, src.inv_mast, src.address)


def run_price_rule_coverage(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    base, _ = _base(spark, source_dir, settings)
    return price_rule_coverage(with_offer_price(base, settings))


def run_offer_value_by_location(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    base, address = _base(spark, source_dir, settings, offered_only=True)
    return offer_value_by_location(stock_offer_list(stock_price_audit(base, address, settings), settings))


def run_margin_by_supplier(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    base, address = _base(spark, source_dir, settings)
    return margin_by_supplier(stock_price_audit(base, address, settings), settings)


def run_low_margin_stock(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    base, address = _base(spark, source_dir, settings)
    return low_margin_stock(stock_price_audit(base, address, settings), settings)


def run_stock_value_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return stock_value_by_location(src.inv_loc, src.address)


def run_stock_join_losses(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return stock_join_losses(src.inv_loc, src.inv_mast, src.address, src.item_supplier, settings)


def run_stock_value_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return stock_value_classes(src.inv_loc, src.inv_mast)
