"""Customer returns (RMA) and supplier (inventory) returns.

Supplier return lines pass four checks before they are reported: a header
exists, both statuses are known codes, the header location is a known
address and the item has a stock record there.  The checks are joins in
that order: header (shuffle on the header id, or a broadcast when the
header side is small at run time), then the literal status list (a filter,
no join), then the small address table (broadcast by Spark's size check), then the stock position
(shuffle on location and item).  Unvouched documents can match a line
several times; reports that need one row per line reduce the unvouched
table per (document, line) first, so no line is multiplied.

Stock positions and unvouched documents grow with the return lines, so
both are merge-joined at any size.  Spark's size check goes by the
compressed files: it would broadcast millions of their few-column rows, and
every executor would hold them all in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.config import WEEKLY, ReportSettings
from branchbook.functions.buckets import with_age_bucket
from branchbook.functions.dates import calendar_days, elapsed_days
from branchbook.functions.numeric import count_few, count_where, exact_total, rounded_total, thousands_text
from branchbook.operators.lookups import code_name, names, with_address_flag, with_address_name
from branchbook.operators.summaries import spread_years
from branchbook.sources.loader import open_source

# ---------------------------------------------------------------- customer returns (RMA)

RMA_RENAMES = {"order_no": "rma_number", "location_id": "sales_location_id", "location_name": "sales_location_name"}
RMA_COLUMNS = [
    "order_no", "line_no", "item_id", "item_desc", "order_date", "source_location_id", "location_id",
    "taker", "order_salesrep_last_name", "customer_id", "customer_name", "unit_size",
    "unit_of_measure", "qty_ordered", "qty_canceled", "unit_price", "open_line_value", "approved",
    "job_id", "qty_open", "location_name", "confirmed_receipt_type",
]


def open_rma(rma_lines: DataFrame) -> DataFrame:
    """RMA lines with quantity still open (a null quantity is not open)."""
    return rma_lines.where(F.col("qty_open") > 0)


def open_rma_lines_unsorted(rma_lines: DataFrame) -> DataFrame:
    return open_rma(rma_lines).select(
        *[F.col(c).alias(RMA_RENAMES.get(c, c)) for c in RMA_COLUMNS],
        F.year("order_date").alias("order_year"),
    )


def open_rma_lines(rma_lines: DataFrame) -> DataFrame:
    return open_rma_lines_unsorted(rma_lines).orderBy("rma_number", "line_no")


def rma_by_location_year_from_detail(detail: DataFrame) -> DataFrame:
    """Long form of the RMA crosstab, from ``open_rma_lines`` rows."""
    rows = detail.where(F.col("sales_location_name").isNotNull() & F.col("order_year").isNotNull())
    return rows.groupBy("sales_location_name", "order_year").agg(
        F.countDistinct("rma_number").alias("rma_count"),
        rounded_total("open_line_value").alias("open_value"),
    )


def rma_by_location_year(rma_lines: DataFrame) -> DataFrame:
    return rma_by_location_year_from_detail(open_rma_lines_unsorted(rma_lines))


def rma_crosstab_from_detail(detail: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    years = list(settings.crosstab_years)
    rows = detail.where(F.col("order_year").isin(years))
    wide = spread_years(
        rma_by_location_year_from_detail(rows), "sales_location_name", "order_year",
        ["rma_count", "open_value"], years,
    )
    return wide.orderBy("sales_location_name")


def rma_crosstab(rma_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return rma_crosstab_from_detail(open_rma_lines_unsorted(rma_lines), settings)


def rma_aging(rma_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    lines = open_rma(rma_lines).where(F.col("location_name").isNotNull())
    aged = with_age_bucket(
        lines.withColumn("age_days", elapsed_days("order_date", settings.as_of)), "age_days", settings.buckets
    )
    return aged.groupBy(
        F.col("location_name").alias("sales_location_name"), "age_bucket", "bucket_order"
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_no").alias("rma_count"),
        rounded_total("open_line_value").alias("open_value"),
    )


def rma_customer_exposure(rma_lines: DataFrame) -> DataFrame:
    return open_rma(rma_lines).groupBy("customer_id").agg(
        F.countDistinct("order_no").alias("rma_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("qty_open").cast("decimal(29,4)").alias("qty_open"),
        exact_total("open_line_value").alias("open_value"),
        count_few("location_id").alias("location_count"),
    )


def display_formatted_totals(rma_lines: DataFrame) -> DataFrame:
    return rma_by_location_year(rma_lines).select(
        "sales_location_name", "order_year", "rma_count",
        thousands_text("open_value").alias("open_value_text"),
    )


def rma_lines_quality(rma_lines: DataFrame) -> DataFrame:
    """Per location: repeats, lines not open, missing dates, values and names, name spellings.

    Lines that share (order_no, line_no) are copies of one another, so
    repeats are the rows beyond the distinct line keys.
    """
    return rma_lines.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) - F.countDistinct("order_no", "line_no")).alias("repeated_rows"),
        count_where(~F.coalesce(F.col("qty_open") > 0, F.lit(False))).alias("not_open"),
        count_where(F.col("order_date").isNull()).alias("null_order_date"),
        count_where(F.col("open_line_value").isNull()).alias("null_open_value"),
        count_where(F.col("location_name").isNull()).alias("null_location_name"),
        count_few("location_name").alias("name_spellings"),
    )


# ---------------------------------------------------------------- supplier returns


def _status_known(code: Column, settings: ReportSettings) -> Column:
    return code.isin([c for c, _ in settings.return_status_names])


def not_yet_shipped_lines(return_line: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Lines whose status is not a closed one (a null status is not a candidate)."""
    return return_line.where(~F.col("row_status_flag").isin(list(settings.closed_return_statuses)))


def _header_columns(return_hdr: DataFrame) -> DataFrame:
    return return_hdr.select(
        "inventory_return_hdr_uid", "buyer_id", "date_created", "location_id", "return_number",
        "rma_number", "ship2_name", "supplier_id",
        F.col("row_status_flag").alias("hdr_status"),
    )


def qualifying_return_lines(
    return_hdr: DataFrame,
    return_line: DataFrame,
    address: DataFrame,
    inv_loc: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    """Not-yet-shipped lines that pass the header, status, location and stock checks.

    One row per input line (repeats kept), with header columns, decoded
    statuses, location name, moving average cost and the imputed price.
    """
    # Status checks apply to each side before the header join.
    lines = return_line.where(
        ~F.col("row_status_flag").isin(list(settings.closed_return_statuses))
        & _status_known(F.col("row_status_flag"), settings)
    ).withColumnRenamed("row_status_flag", "line_status_code")
    headers = _header_columns(return_hdr).where(_status_known(F.col("hdr_status"), settings))
    joined = lines.join(headers, "inventory_return_hdr_uid", "inner")
    joined = joined.join(names(address, "location_name"), F.col("location_id") == F.col("location_name__id"), "inner")
    stock = inv_loc.select(
        F.col("location_id").alias("stock_location_id"),
        F.col("inv_mast_uid").alias("stock_inv_mast_uid"),
        F.col("moving_average_cost").alias("mac"),
    )
    joined = joined.join(
        stock.hint("merge"),
        (F.col("location_id") == F.col("stock_location_id"))
        & (F.col("inv_mast_uid") == F.col("stock_inv_mast_uid")),
        "inner",
    )
    imputed = F.when(
        F.col("extended_price") == 0,
        F.round((F.col("qty_returned") - F.col("qty_vouched")).cast("decimal(18,4)") * F.col("mac"), 2),
    ).otherwise(F.lit(0))
    status_names = list(settings.return_status_names)
    return joined.withColumns(
        {
            "calc_ext_price": imputed.cast("decimal(19,2)"),
            "line_status": code_name(F.col("line_status_code"), status_names),
            "header_status": code_name(F.col("hdr_status"), status_names),
            "return_key": F.col("return_number").cast("string"),
        }
    )


OPEN_RETURN_COLUMNS = [
    "buyer_id", "date_created", "inventory_return_hdr_uid", "location_id", "return_number",
    "rma_number", "ship2_name", "supplier_id", "extended_price", "calc_ext_price", "unvouch_cost",
    "item_id", "line_number", "qty_picked", "qty_returned", "qty_to_return", "qty_vouched",
    "line_status", "header_status", "supplier_part_number", "l_unit_price", "l_unit_quantity",
    "location_name", "date_created_year",
]


def _unvouched_keys(unvouched: DataFrame) -> DataFrame:
    return unvouched.select(
        F.col("unvouched_document_no").alias("uv_document"),
        F.col("line_number").alias("uv_line"),
        "extended_cost_home",
    )


def open_returns_unsorted(
    return_hdr: DataFrame,
    return_line: DataFrame,
    address: DataFrame,
    inv_loc: DataFrame,
    unvouched: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    lines = qualifying_return_lines(return_hdr, return_line, address, inv_loc, settings)
    uv = _unvouched_keys(unvouched)
    joined = lines.join(
        uv.hint("merge"),
        (F.col("return_key") == F.col("uv_document")) & (F.col("line_number") == F.col("uv_line")),
        "left",
    )
    return joined.select(
        *[
            F.col("extended_cost_home").alias("unvouch_cost") if c == "unvouch_cost"
            else F.col("unit_price").alias("l_unit_price") if c == "l_unit_price"
            else F.col("unit_quantity").alias("l_unit_quantity") if c == "l_unit_quantity"
            else F.year("date_created").alias("date_created_year") if c == "date_created_year"
            else F.col(c)
            for c in OPEN_RETURN_COLUMNS
        ]
    )


def open_returns(
    return_hdr: DataFrame,
    return_line: DataFrame,
    address: DataFrame,
    inv_loc: DataFrame,
    unvouched: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    return open_returns_unsorted(return_hdr, return_line, address, inv_loc, unvouched, settings).orderBy(
        "return_number", "line_number"
    )


def returns_by_location_year_from_detail(detail: DataFrame) -> DataFrame:
    return detail.groupBy("location_name", "date_created_year").agg(
        F.countDistinct("inventory_return_hdr_uid").alias("return_count"),
        rounded_total("l_unit_price").alias("unit_price_total"),
    )


def returns_crosstab_from_detail(detail: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    years = list(settings.crosstab_years)
    long_form = returns_by_location_year_from_detail(detail.where(F.col("date_created_year").isin(years)))
    return spread_years(
        long_form, "location_name", "date_created_year", ["return_count", "unit_price_total"], years
    ).orderBy("location_name")


def _line_value() -> Column:
    return F.coalesce(F.col("extended_price"), F.lit(0)) + F.coalesce(F.col("calc_ext_price"), F.lit(0))


def supplier_return_exposure(
    return_hdr: DataFrame,
    return_line: DataFrame,
    address: DataFrame,
    inv_loc: DataFrame,
    unvouched: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    lines = qualifying_return_lines(return_hdr, return_line, address, inv_loc, settings)
    uv = (
        _unvouched_keys(unvouched)
        .groupBy("uv_document", "uv_line")
        .agg(F.sum("extended_cost_home").alias("uv_cost"))
    )
    lines = lines.join(
        uv.hint("merge"),
        (F.col("return_key") == F.col("uv_document")) & (F.col("line_number") == F.col("uv_line")),
        "left",
    )
    per_supplier = lines.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("inventory_return_hdr_uid").alias("return_count"),
        exact_total(_line_value()).alias("line_value"),
        exact_total("uv_cost").alias("unvouched_cost"),
    )
    return with_address_name(per_supplier, address, "supplier_id", "supplier_name").select(
        "supplier_id", "supplier_name", "line_count", "return_count", "line_value", "unvouched_cost"
    )


def returns_status_mix(return_hdr: DataFrame, return_line: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    lines = return_line.select("inventory_return_hdr_uid", F.col("row_status_flag").alias("line_status_code"))
    hdr = return_hdr.select(
        "inventory_return_hdr_uid", "location_id", F.col("row_status_flag").alias("header_status_code")
    )
    joined = lines.join(hdr, "inventory_return_hdr_uid", "inner")
    status_names = list(settings.return_status_names)
    counted = joined.groupBy("location_id", "line_status_code", "header_status_code").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("inventory_return_hdr_uid").alias("return_count"),
    )
    return counted.select(
        "location_id", "line_status_code", "header_status_code",
        code_name(F.col("line_status_code"), status_names, "unknown").alias("line_status"),
        code_name(F.col("header_status_code"), status_names, "unknown").alias("header_status"),
        "line_count", "return_count",
    )


def return_aging(
    return_hdr: DataFrame,
    return_line: DataFrame,
    address: DataFrame,
    inv_loc: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    lines = qualifying_return_lines(return_hdr, return_line, address, inv_loc, settings)
    aged = with_age_bucket(
        lines.withColumn("age_days", calendar_days("date_created", settings.as_of)), "age_days", settings.buckets
    )
    return aged.groupBy("location_name", "age_bucket", "bucket_order").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("inventory_return_hdr_uid").alias("return_count"),
        exact_total(_line_value()).alias("line_value"),
    )


def unvouched_multi_match(return_hdr: DataFrame, return_line: DataFrame, unvouched: DataFrame) -> DataFrame:
    """Return lines matched by two or more unvouched document lines.

    The unvouched side is reduced per (document, line) and filtered to
    multiple matches before it meets the distinct return-line keys.
    """
    pairs = (
        return_line.select("inventory_return_hdr_uid", "line_number")
        .join(return_hdr.select("inventory_return_hdr_uid", "return_number"), "inventory_return_hdr_uid")
        .select("return_number", "line_number")
        .distinct()
    )
    multi = (
        _unvouched_keys(unvouched)
        .groupBy("uv_document", "uv_line")
        .agg(F.count(F.lit(1)).alias("match_count"), exact_total("extended_cost_home").alias("cost_total"))
        .where(F.col("match_count") >= 2)
    )
    return pairs.join(
        multi,
        (F.col("return_number").cast("string") == F.col("uv_document")) & (F.col("line_number") == F.col("uv_line")),
        "inner",
    ).select("return_number", "line_number", "match_count", "cost_total")


def returns_dropped_lines(
    return_hdr: DataFrame,
    return_line: DataFrame,
    address: DataFrame,
    inv_loc: DataFrame,
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    """Why not-yet-shipped lines drop out of the open-returns report (first reason wins)."""
    lines = not_yet_shipped_lines(return_line, settings).withColumnRenamed("row_status_flag", "line_status_code")
    hdr = _header_columns(return_hdr).select(
        "inventory_return_hdr_uid", "location_id", "hdr_status", F.lit(True).alias("has_header")
    )
    joined = lines.join(hdr, "inventory_return_hdr_uid", "left")
    joined = with_address_flag(joined, address, "location_id", "known_location")
    stock = inv_loc.select(
        F.col("location_id").alias("stock_location_id"),
        F.col("inv_mast_uid").alias("stock_inv_mast_uid"),
        F.lit(True).alias("has_stock"),
    )
    joined = joined.join(
        stock,
        (F.col("location_id") == F.col("stock_location_id"))
        & (F.col("inv_mast_uid") == F.col("stock_inv_mast_uid")),
        "left",
    )
    status_ok = _status_known(F.col("line_status_code"), settings) & _status_known(F.col("hdr_status"), settings)
    reason = (
        F.when(F.col("has_header").isNull(), F.lit("no header"))
        .when(~F.coalesce(status_ok, F.lit(False)), F.lit("unknown status"))
        .when(~F.col("known_location"), F.lit("unknown location"))
        .when(F.col("has_stock").isNull(), F.lit("no stock record"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def return_lines_quality(
    return_hdr: DataFrame, return_line: DataFrame, inv_loc: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Per header location: supplier-return lines, repeats, missing headers, statuses, prices, stock.

    Lines without a header are grouped under a null location.  Lines that
    share (header, line number) are copies, so repeats are the rows beyond
    the distinct line keys.
    """
    lines = return_line.withColumnRenamed("row_status_flag", "line_status_code")
    hdr = return_hdr.select("inventory_return_hdr_uid", "location_id", F.lit(True).alias("__has_header"))
    joined = lines.join(hdr, "inventory_return_hdr_uid", "left")
    stock = inv_loc.select(
        F.col("location_id").alias("__stock_location"),
        F.col("inv_mast_uid").alias("__stock_item"),
        F.lit(True).alias("__has_stock"),
    )
    joined = joined.join(
        stock,
        (F.col("location_id") == F.col("__stock_location")) & (F.col("inv_mast_uid") == F.col("__stock_item")),
        "left",
    )
    described = F.coalesce(_status_known(F.col("line_status_code"), settings), F.lit(False))
    return joined.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        (F.count(F.lit(1)) - F.countDistinct("inventory_return_hdr_uid", "line_number")).alias("repeated_rows"),
        count_where(F.col("__has_header").isNull()).alias("no_header"),
        count_where(F.col("line_status_code").isNull()).alias("null_line_status"),
        count_where(~described).alias("undescribed_line_status"),
        count_where(F.col("unit_price").isNull()).alias("null_unit_price"),
        count_where(F.col("extended_price").isNull()).alias("null_extended_price"),
        count_where(F.col("qty_vouched").isNull()).alias("null_qty_vouched"),
        count_where(F.col("__has_header").isNotNull() & F.col("__has_stock").isNull()).alias("no_stock_record"),
    )


def normalized_document(c: Column) -> Column:
    """Document number with surrounding spaces and leading zeros removed."""
    return F.regexp_replace(F.trim(c), r"^0+(?=[0-9])", "")


def unvouched_key_variants(return_hdr: DataFrame, unvouched: DataFrame) -> DataFrame:
    """How unvouched document lines relate to supplier return numbers.

    ``exact``: the document text equals a return number written as plain
    digits (the match the open-returns report uses); ``trim or zeros``: it
    matches only once spaces and leading zeros are removed, so the report
    misses it; ``none``: no return has that number.
    """
    numbers = return_hdr.select(F.col("return_number").cast("string").alias("__number")).distinct()
    exact = numbers.select(F.col("__number").alias("__exact"))
    loose = numbers.select(F.col("__number").alias("__loose"))
    docs = unvouched.select("unvouched_document_no", "extended_cost_home")
    docs = docs.join(exact, F.col("unvouched_document_no") == F.col("__exact"), "left")
    docs = docs.join(loose, normalized_document(F.col("unvouched_document_no")) == F.col("__loose"), "left")
    kind = (
        F.when(F.col("__exact").isNotNull(), F.lit("exact"))
        .when(F.col("__loose").isNotNull(), F.lit("trim or zeros"))
        .otherwise(F.lit("none"))
    )
    return docs.groupBy(kind.alias("match_kind")).agg(
        F.count(F.lit(1)).alias("unvouched_rows"),
        F.countDistinct("unvouched_document_no").alias("document_count"),
        exact_total("extended_cost_home").alias("cost_total"),
    )


# ---------------------------------------------------------------- jobs over a folder of extracts


def _returns_inputs(spark: SparkSession, source_dir: str):
    src = open_source(spark, source_dir)
    return src.return_hdr, src.return_line, src.address, src.inv_loc


def run_open_rma_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_rma_lines(open_source(spark, source_dir).rma_lines)


def run_rma_by_location_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return rma_by_location_year(open_source(spark, source_dir).rma_lines)


def run_rma_crosstab(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return rma_crosstab(open_source(spark, source_dir).rma_lines, settings)


def run_rma_aging(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return rma_aging(open_source(spark, source_dir).rma_lines, settings)


def run_rma_lines_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return rma_lines_quality(open_source(spark, source_dir).rma_lines)


def run_rma_customer_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return rma_customer_exposure(open_source(spark, source_dir).rma_lines)


def run_display_formatted_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return display_formatted_totals(open_source(spark, source_dir).rma_lines)


def run_open_returns(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return open_returns(src.return_hdr, src.return_line, src.address, src.inv_loc, src.unvouched, settings)


def run_returns_by_location_year(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    src = open_source(spark, source_dir)
    detail = open_returns_unsorted(src.return_hdr, src.return_line, src.address, src.inv_loc, src.unvouched, settings)
    return returns_by_location_year_from_detail(detail)


def run_returns_crosstab(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    detail = open_returns_unsorted(src.return_hdr, src.return_line, src.address, src.inv_loc, src.unvouched, settings)
    return returns_crosstab_from_detail(detail, settings)


def run_supplier_return_exposure(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    src = open_source(spark, source_dir)
    return supplier_return_exposure(
        src.return_hdr, src.return_line, src.address, src.inv_loc, src.unvouched, settings
    )


def run_returns_status_mix(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return returns_status_mix(src.return_hdr, src.return_line, settings)


def run_return_aging(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return return_aging(*_returns_inputs(spark, source_dir), settings)


def run_return_lines_quality(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return return_lines_quality(src.return_hdr, src.return_line, src.inv_loc, settings)


def run_unvouched_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return unvouched_key_variants(src.return_hdr, src.unvouched)


def run_unvouched_multi_match(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return unvouched_multi_match(src.return_hdr, src.return_line, src.unvouched)


def run_returns_dropped_lines(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return returns_dropped_lines(*_returns_inputs(spark, source_dir), settings)
