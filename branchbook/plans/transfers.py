"""Stock transfers between locations: open list, overdue and partly received.

The open-transfer list is built once per run and feeds every transfer
summary.  Its plan:

* repeated header rows collapse with one shuffle on ``transfer_no``;
* the sales-order link table is reduced to its greatest order number per
  transfer *before* the join (a transfer can carry hundreds of links), and
  that reduced table is joined on the same key, so the header side is not
  shuffled again;
* location and carrier names come from the small address table, which
  Spark's size check broadcasts, so no shuffle of the transfers is needed
  even though one location sends a third of all transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.config import NOT_AVAILABLE, WEEKLY, ReportSettings
from branchbook.functions.dates import calendar_days, ts_literal
from branchbook.functions.numeric import count_where
from branchbook.operators.lookups import (
    is_exactly,
    is_not_exactly,
    normalize_flag,
    with_address_flag,
    with_address_name,
)
from branchbook.operators.summaries import grouped_summary
from branchbook.sources.loader import open_source

OPEN_TRANSFER_COLUMNS = [
    "transfer_no", "from_name", "to_name", "transfer_date", "shipping_date", "shipped_flag",
    "received_date", "order_number", "created_by", "date_created", "carrier_name", "approved",
    "completed", "complete_flag", "transfer_tracking_no", "delete_flag", "days_since_transfer",
]


def open_transfer_headers(transfer_hdr: DataFrame) -> DataFrame:
    """One row per open transfer: neither deleted nor complete (a null flag is not open)."""
    return transfer_hdr.where(
        is_not_exactly("delete_flag", "Y") & is_not_exactly("complete_flag", "Y")
    ).dropDuplicates(["transfer_no"])


def latest_linked_order(transfer_order_link: DataFrame) -> DataFrame:
    """Greatest linked sales-order number per transfer, compared as text."""
    return transfer_order_link.groupBy(F.col("po_no").alias("transfer_no")).agg(
        F.max("order_number").alias("order_number")
    )


def open_transfers_unsorted(
    transfer_hdr: DataFrame,
    transfer_order_link: DataFrame,
    address: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    hdr = open_transfer_headers(transfer_hdr)
    hdr = hdr.join(latest_linked_order(transfer_order_link), "transfer_no", "left")
    hdr = with_address_name(hdr, address, "from_location_id", "from_name")
    hdr = with_address_name(hdr, address, "to_location_id", "to_name")
    hdr = with_address_name(hdr, address, "carrier_id", "carrier_lookup")
    return hdr.select(
        "transfer_no",
        "from_name",
        "to_name",
        F.to_date("transfer_date").alias("transfer_date"),
        F.to_date("shipping_date").alias("shipping_date"),
        "shipped_flag",
        F.to_date("received_date").alias("received_date"),
        "order_number",
        "created_by",
        F.to_date("date_created").alias("date_created"),
        F.coalesce(F.col("carrier_lookup"), F.lit("")).alias("carrier_name"),
        "approved",
        normalize_flag("complete_flag").alias("completed"),
        "complete_flag",
        F.coalesce(F.col("transfer_tracking_no"), F.lit(NOT_AVAILABLE)).alias("transfer_tracking_no"),
        "delete_flag",
        calendar_days("transfer_date", settings.as_of).alias("days_since_transfer"),
    )


def open_transfers(
    transfer_hdr: DataFrame,
    transfer_order_link: DataFrame,
    address: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    """Every open transfer with names, tracking, latest linked order and calendar age."""
    return open_transfers_unsorted(transfer_hdr, transfer_order_link, address, settings).orderBy(
        F.asc_nulls_first("shipping_date"), F.asc_nulls_first("received_date"), "transfer_no"
    )


def overdue(open_rows: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Open transfers shipped and at least ``min_transfer_days`` old."""
    return open_rows.where(
        is_exactly("shipped_flag", "Y") & (F.col("days_since_transfer") >= settings.min_transfer_days)
    )


def overdue_headers(transfer_hdr: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Headers that can be overdue.  Rows of one transfer are copies, so this may come before they collapse."""
    return transfer_hdr.where(
        is_exactly("shipped_flag", "Y") & (calendar_days("transfer_date", settings.as_of) >= settings.min_transfer_days)
    )


def aged_transfers(open_rows: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    keys = ["transfer_no", "from_name", "to_name", "shipped_flag", "transfer_tracking_no"]
    return grouped_summary(
        overdue(open_rows, settings),
        keys,
        {"total_days": F.sum("days_since_transfer").cast("long")},
    )


def partial_transfers(open_rows: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    rows = overdue(open_rows, settings).where(F.col("received_date").isNotNull())
    return grouped_summary(
        rows, ["transfer_no", "from_name", "to_name"], {"received_count": F.count("received_date")}
    )


def overdue_transfer_detail(open_rows: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return (
        overdue(open_rows, settings)
        .select(
            "transfer_no", "from_name", "to_name", "carrier_name", "transfer_tracking_no",
            "transfer_date", "shipping_date", "received_date", "order_number", "days_since_transfer",
            F.when(F.col("received_date").isNotNull(), F.lit("partly received"))
            .otherwise(F.lit("in transit"))
            .alias("receipt_state"),
        )
        .orderBy(F.desc("days_since_transfer"), "transfer_no")
    )


def transfer_lane_backlog(transfer_hdr: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    hdr = open_transfer_headers(transfer_hdr).withColumn(
        "age", calendar_days("transfer_date", settings.as_of)
    )
    shipped = is_exactly("shipped_flag", "Y")
    late = shipped & (F.col("age") >= settings.min_transfer_days)
    return hdr.groupBy("from_location_id", "to_location_id").agg(
        F.count(F.lit(1)).alias("open_count"),
        count_where(shipped).alias("shipped_count"),
        count_where(late).alias("overdue_count"),
        count_where(late & F.col("received_date").isNotNull()).alias("partial_count"),
        F.max("age").cast("int").alias("oldest_days"),
    )


def carrier_transfer_backlog(
    transfer_hdr: DataFrame, address: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    hdr = open_transfer_headers(transfer_hdr).withColumn(
        "age", calendar_days("transfer_date", settings.as_of)
    )
    late = (
        is_exactly("shipped_flag", "Y")
        & (F.col("age") >= settings.min_transfer_days)
        & F.col("received_date").isNull()
    )
    untracked = F.col("transfer_tracking_no").isNull() | (F.trim("transfer_tracking_no") == "")
    per_carrier = hdr.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("open_count"),
        count_where(late).alias("overdue_count"),
        count_where(late & untracked).alias("overdue_untracked"),
    )
    return with_address_name(per_carrier, address, "carrier_id", "carrier_name").select(
        "carrier_id", "carrier_name", "open_count", "overdue_count", "overdue_untracked"
    )


def transfer_transit_times(transfer_hdr: DataFrame) -> DataFrame:
    """Shipping-to-receipt days per route, over open and completed transfers.

    The exact median keeps a count per distinct day value, so its memory is
    bounded by the range of transit days, not by the number of transfers.
    """
    rows = (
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
    return rows.groupBy("from_location_id", "to_location_id").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.avg("transit_days").alias("avg_transit_days"),
        F.median("transit_days").cast("double").alias("median_transit_days"),
        F.max("transit_days").cast("int").alias("max_transit_days"),
    )


def transit_peak_by_lane(transfer_hdr: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """The most transfers under way on one day, per route, on how many days, and the first of them.

    Each transfer adds one on its shipping day and takes it back on the day after its
    receipt.  These changes are first added up per route and day, so a busy route has
    no more rows to sort than days.  Transfers not received count up to the run time
    if they are open, and not at all if they were closed or deleted.
    """
    today = F.to_date(ts_literal(settings.as_of))
    still_open = is_not_exactly("delete_flag", "Y") & is_not_exactly("complete_flag", "Y")
    received = F.to_date("received_date")
    end = F.when(received.isNotNull(), received).when(still_open, today)
    under_way = (
        transfer_hdr.where(~is_exactly("delete_flag", "Y") & is_exactly("shipped_flag", "Y") & F.col("shipping_date").isNotNull())
        .dropDuplicates(["transfer_no"])
        .select("from_location_id", "to_location_id", F.to_date("shipping_date").alias("first_day"), end.alias("last_day"))
        .where((F.col("last_day") >= F.col("first_day")) & (F.col("first_day") <= today))
    )
    changes = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add(F.least("last_day", today), 1).alias("day"), F.lit(-1).alias("change")),
    )
    route = ["from_location_id", "to_location_id"]
    in_time = Window.partitionBy(*route).orderBy("day")
    levels = (
        under_way.select(*route, F.explode(changes).alias("c")).groupBy(*route, "c.day").agg(F.sum("c.change").alias("change"))
        .select(
            *route, "day", F.sum("change").over(in_time).alias("level"),
            F.datediff(F.lead("day").over(in_time), F.col("day")).cast("long").alias("days"),
        )
        .where("days is not null")
    )
    # One row for each level; the greatest is the peak.
    return levels.groupBy(*route, "level").agg(F.sum("days").alias("days"), F.min("day").alias("first_day")).groupBy(*route).agg(
        F.max("level").alias("peak_count"), F.max_by("days", "level").alias("peak_days"),
        F.max_by("first_day", "level").alias("first_peak_day"),
    )


def transfer_link_fanout(transfer_hdr: DataFrame, transfer_order_link: DataFrame) -> DataFrame:
    """Links per transfer; reduced per transfer first, then kept for known transfers."""
    numeric = F.when(
        F.col("order_number").rlike(r"^[0-9]+\z"), F.col("order_number").try_cast("decimal(38,0)")
    )
    per_transfer = transfer_order_link.groupBy(F.col("po_no").alias("transfer_no")).agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.countDistinct("order_number").alias("distinct_orders"),
        F.max("order_number").alias("max_order_number"),
        F.max(numeric).try_cast("long").alias("max_order_numeric"),
    )
    known = transfer_hdr.select("transfer_no")
    return per_transfer.join(known, "transfer_no", "left_semi")


def column_width_profile(rows: DataFrame) -> DataFrame:
    """Display width per column: 2 + longest of the header and the values' text.

    Null, empty and zero values are skipped.  All widths come from a single
    aggregation pass; the one-row result is then turned into one row per
    column.
    """
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    maxes = []
    for f in rows.schema.fields:
        c = F.col(f.name)
        text = c.cast("string")
        keep = c.isNotNull() & (text != "")
        if f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal"):
            keep = keep & (c != 0)
        maxes.append(F.max(F.when(keep, F.char_length(text))).alias(f.name))
    one = rows.agg(*maxes)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(name).alias("column_name"),
                    (F.greatest(F.lit(len(name)), F.coalesce(F.col(name), F.lit(0))) + 2).alias("width"),
                )
                for i, name in enumerate(rows.columns)
            ]
        )
    )
    return one.select(stacked.alias("c")).select(
        F.col("c.ordinal").cast("int").alias("ordinal"),
        "c.column_name",
        F.col("c.width").cast("int").alias("width"),
    )


def transfer_hdr_quality(transfer_hdr: DataFrame, address: DataFrame) -> DataFrame:
    """Per sending location: repeats, missing or inconsistent dates, stray flags and unknown ids.

    Header rows that share a transfer number are copies of one another, so
    repeats are the rows beyond the distinct transfer numbers.
    """
    hdr = with_address_flag(transfer_hdr, address, "from_location_id", "__from_known")
    hdr = with_address_flag(hdr, address, "to_location_id", "__to_known")
    hdr = with_address_flag(hdr, address, "carrier_id", "__carrier_known")
    shipped = is_exactly("shipped_flag", "Y")
    lower_flag = F.lit(False)
    for c in ("shipped_flag", "complete_flag", "delete_flag", "approved"):
        lower_flag = lower_flag | is_exactly(c, "y")
    return hdr.groupBy("from_location_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) - F.countDistinct("transfer_no")).alias("repeated_rows"),
        count_where(F.col("transfer_date").isNull()).alias("null_transfer_date"),
        count_where(F.col("date_created") > F.col("transfer_date")).alias("created_after_transfer"),
        count_where(shipped & F.col("shipping_date").isNull()).alias("shipped_without_date"),
        count_where(~shipped & F.col("received_date").isNotNull()).alias("received_not_shipped"),
        count_where(lower_flag).alias("lower_case_flags"),
        count_where(~F.col("__to_known")).alias("unknown_to_location"),
        count_where(F.col("carrier_id").isNotNull() & ~F.col("__carrier_known")).alias("unknown_carrier"),
        F.max(F.when(F.col("__from_known"), 0).otherwise(1)).cast("int").alias("unknown_from_location"),
    )


# ---------------------------------------------------------------- jobs over a folder of extracts


def _open_rows(spark: SparkSession, source_dir: str, settings: ReportSettings, late_only: bool = False) -> DataFrame:
    src = open_source(spark, source_dir)
    headers = overdue_headers(src.transfer_hdr, settings) if late_only else src.transfer_hdr
    return open_transfers_unsorted(headers, src.transfer_order_link, src.address, settings)


def run_open_transfers(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return open_transfers(src.transfer_hdr, src.transfer_order_link, src.address, settings)


def run_aged_transfers(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return aged_transfers(_open_rows(spark, source_dir, settings, late_only=True), settings)


def run_partial_transfers(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return partial_transfers(_open_rows(spark, source_dir, settings, late_only=True), settings)


def run_overdue_transfer_detail(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    return overdue_transfer_detail(_open_rows(spark, source_dir, settings, late_only=True), settings)


def run_transfer_lane_backlog(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    return transfer_lane_backlog(open_source(spark, source_dir).transfer_hdr, settings)


def run_carrier_transfer_backlog(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    src = open_source(spark, source_dir)
    return carrier_transfer_backlog(src.transfer_hdr, src.address, settings)


def run_transfer_transit_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfer_transit_times(open_source(spark, source_dir).transfer_hdr)


def run_transfer_link_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return transfer_link_fanout(src.transfer_hdr, src.transfer_order_link)


def run_transfer_hdr_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return transfer_hdr_quality(src.transfer_hdr, src.address)


def run_column_width_profile(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    return column_width_profile(_open_rows(spark, source_dir, settings))


def run_transit_peak_by_lane(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return transit_peak_by_lane(open_source(spark, source_dir).transfer_hdr, settings)
