"""Quotes and open orders: branch summaries, aging, backlog and demand.

Every report here is one lazy plan over one scan of ``quote_lines`` or
``order_lines``.  Branches are a filter plus a literal prefix (no loop over
branches, no per-branch query); summaries are single grouped aggregations
with map-side partial aggregation, so a dominant customer or branch is
combined inside each input task before anything is shuffled.

Plan functions take DataFrames and settings; ``run_*`` functions take a
session and the folder that holds the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.config import NOT_AVAILABLE, WEEKLY, ReportSettings
from branchbook.functions.buckets import with_age_bucket
from branchbook.functions.dates import (
    elapsed_days,
    fractional_days,
    parse_db_timestamp,
    ts_literal,
    weekly_run_times,
)
from branchbook.functions.numeric import count_few, count_where, exact_total, rounded_total
from branchbook.operators.aging import ages_at_runs
from branchbook.operators.lookups import with_address_flag
from branchbook.operators.scope import branch_scope, line_counts_by_branch
from branchbook.operators.summaries import grouped_summary, top_n_per_group
from branchbook.sources.loader import open_source

# ---------------------------------------------------------------- inputs


def typed_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with ``order_date`` parsed from text (unusable text gives null)."""
    return order_lines.withColumn("order_date", parse_db_timestamp("order_date"))


def branch_quote_lines(quote_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return branch_scope(quote_lines, settings.branches)


def branch_order_lines(order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return typed_order_lines(branch_scope(order_lines, settings.branches))


# ---------------------------------------------------------------- aging


def aging_summary(lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Open value by sales location name and age bucket, as of the run time.

    Lines of every branch are pooled, so two branches that share a name share
    a row.  Ages of 0 or less and missing dates fall in no bucket and drop.
    """
    aged = with_age_bucket(
        lines.withColumn("age_days", elapsed_days("order_date", settings.as_of)),
        "age_days",
        settings.buckets,
    )
    return (
        aged.where(F.col("sales_location").isNotNull())
        .groupBy("sales_location", "age_bucket", "bucket_order")
        .agg(rounded_total("open_value").alias("open_value"))
    )


def quote_aging(quote_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return aging_summary(branch_quote_lines(quote_lines, settings), settings).orderBy(
        "sales_location", "bucket_order"
    )


def order_aging(order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return aging_summary(branch_order_lines(order_lines, settings), settings).orderBy(
        "sales_location", "bucket_order"
    )


def aging_dense_grid(
    quote_lines: DataFrame, order_lines: DataFrame, address: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Both aging tables on a full grid: every branch name x bucket x report, zeros filled.

    The grid is small and bounded (branch names x buckets x 2); the
    aggregated values are joined onto it.
    """
    def cells(lines: DataFrame, report: str) -> DataFrame:
        aged = with_age_bucket(
            lines.withColumn("age_days", elapsed_days("order_date", settings.as_of)),
            "age_days",
            settings.buckets,
        )
        return (
            aged.where(F.col("sales_location").isNotNull())
            .groupBy("sales_location", "age_bucket")
            .agg(F.count(F.lit(1)).alias("line_count"), rounded_total("open_value").alias("open_value"))
            .withColumn("report", F.lit(report))
        )

    values = cells(branch_quote_lines(quote_lines, settings), "quotes").unionByName(
        cells(branch_order_lines(order_lines, settings), "orders")
    )
    branch_ids = [b.location_id for b in settings.branches]
    # The grid comes from literal lists expanded per branch name: no join.
    bucket_cells = F.array(
        *[
            F.struct(F.lit(label).alias("age_bucket"), F.lit(i + 1).alias("bucket_order"))
            for i, label in enumerate(settings.buckets.labels)
        ]
    )
    grid = (
        address.where(F.col("id").isin(branch_ids) & F.col("name").isNotNull())
        .select(F.col("name").alias("sales_location"))
        .distinct()
        .withColumn("report", F.explode(F.array(F.lit("quotes"), F.lit("orders"))))
        .withColumn("cell", F.explode(bucket_cells))
        .select("report", "sales_location", "cell.age_bucket", "cell.bucket_order")
    )
    return grid.join(values, ["report", "sales_location", "age_bucket"], "left").select(
        "report",
        "sales_location",
        "age_bucket",
        "bucket_order",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("open_value", F.lit(0)).cast("long").alias("open_value"),
    )


def weekly_aging_history(
    order_lines: DataFrame, run_times: list, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """The order aging table recomputed for each run time of a list.

    Lines are reduced to exact totals per sales location and age before
    they are repeated once per run time (see ``ages_at_runs``).
    """
    lines = branch_order_lines(order_lines, settings).where(
        F.col("sales_location").isNotNull() & F.col("order_date").isNotNull()
    )
    per_run = ages_at_runs(lines, "order_date", run_times, ["sales_location"], "open_value")
    aged = with_age_bucket(per_run, "age_days", settings.buckets)
    return aged.groupBy("as_of", "sales_location", "age_bucket", "bucket_order").agg(
        rounded_total("open_value").alias("open_value")
    )


def salesrep_order_aging(order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    lines = branch_order_lines(order_lines, settings)
    aged = with_age_bucket(
        lines.withColumn("age_days", elapsed_days("order_date", settings.as_of)),
        "age_days",
        settings.buckets,
    )
    return aged.groupBy("location_id", "salesrep", "age_bucket").agg(
        F.count(F.lit(1)).alias("line_count"), rounded_total("open_value").alias("open_value")
    )


# ---------------------------------------------------------------- branch summaries


def quote_summary(quote_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return summarize_branch_quotes(branch_quote_lines(quote_lines, settings))


def summarize_branch_quotes(branch_lines: DataFrame) -> DataFrame:
    """Quote value per branch, customer, taker, rep, quote, PO, job, item and month."""
    lines = branch_lines.withColumns({"month": F.month("order_date"), "year": F.year("order_date")})
    keys = [
        "location_id", "prefix", "customer_name", "created_by", "last_name", "order_no",
        "po_no", "job_name", "item_id", "month", "year",
    ]
    return grouped_summary(lines, keys, {"open_value": exact_total("open_value")})


def _with_job(branch_lines: DataFrame) -> DataFrame:
    return branch_lines.withColumn("job_name", F.coalesce(F.col("job_name"), F.lit(NOT_AVAILABLE)))


def summarize_orders_by_taker(branch_lines: DataFrame) -> DataFrame:
    """Rounded open value per branch, taker, customer, PO and job, from typed branch lines."""
    keys = ["location_id", "prefix", "created_by", "customer_name", "po_no", "job_name"]
    return grouped_summary(_with_job(branch_lines), keys, {"open_value": rounded_total("open_value")})


def summarize_orders_by_customer(branch_lines: DataFrame) -> DataFrame:
    """Rounded open value per branch, customer, taker, order, rep, PO, job and order date."""
    keys = [
        "location_id", "prefix", "customer_name", "created_by", "order_no", "salesrep",
        "po_no", "job_name", "order_date",
    ]
    return grouped_summary(_with_job(branch_lines), keys, {"open_value": rounded_total("open_value")})


def orders_by_taker(order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return summarize_orders_by_taker(branch_order_lines(order_lines, settings))


def orders_by_customer(order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    return summarize_orders_by_customer(branch_order_lines(order_lines, settings))


def branch_coverage(
    quote_lines: DataFrame, order_lines: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    spark = quote_lines.sparkSession
    return line_counts_by_branch(spark, quote_lines, settings.branches, "quotes").unionByName(
        line_counts_by_branch(spark, order_lines, settings.branches, "orders")
    )


def open_value_by_branch_month(order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    lines = branch_order_lines(order_lines, settings).where(F.col("order_date").isNotNull())
    return lines.groupBy(
        "location_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_no").alias("order_count"),
        exact_total("open_value").alias("open_value"),
    )


def top_customers_open_orders(
    order_lines: DataFrame, settings: ReportSettings = WEEKLY, n: int = 10
) -> DataFrame:
    per_customer = (
        branch_scope(order_lines, settings.branches)
        .groupBy("location_id", "customer_id")
        .agg(exact_total("open_value").alias("open_value"), F.count(F.lit(1)).alias("line_count"))
    )
    ranked = top_n_per_group(
        per_customer, ["location_id"], [F.desc("open_value"), F.asc("customer_id")], n
    )
    return ranked.select(
        "location_id", F.col("rank").cast("int"), "customer_id", "open_value", "line_count"
    )


def taker_quote_backlog(quote_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    lines = branch_quote_lines(quote_lines, settings).withColumn(
        "age_days", elapsed_days("order_date", settings.as_of)
    )
    return lines.groupBy("location_id", "created_by").agg(
        F.countDistinct("order_no").alias("quote_count"),
        F.count(F.lit(1)).alias("line_count"),
        exact_total("open_value").alias("open_value"),
        exact_total(F.when(F.col("age_days") > 90, F.col("open_value"))).alias("value_over_90"),
        F.min("order_date").alias("oldest_order_date"),
    )


def stale_quotes(
    quote_lines: DataFrame, settings: ReportSettings = WEEKLY, min_age_days: int = 180
) -> DataFrame:
    lines = branch_quote_lines(quote_lines, settings)
    age = elapsed_days("order_date", settings.as_of)
    return (
        lines.where(age > min_age_days)
        .groupBy("location_id", "customer_id", "order_no", "order_date")
        .agg(F.count(F.lit(1)).alias("line_count"), exact_total("open_value").alias("open_value"))
        .where(F.col("open_value") > 0)
        .select(
            "location_id", "customer_id", "order_no", "order_date",
            elapsed_days("order_date", settings.as_of).alias("days_open"),
            "line_count", "open_value",
        )
    )


def item_quote_demand(quote_lines: DataFrame) -> DataFrame:
    return quote_lines.groupBy("item_id").agg(
        F.countDistinct("order_no").alias("quote_count"),
        F.sum("qty_ordered").cast("decimal(29,4)").alias("qty_quoted"),
        exact_total("open_value").alias("open_value"),
        count_few("location_id").alias("location_count"),
    )


def quote_order_customer_overlap(
    quote_lines: DataFrame, order_lines: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Branch customers with both open quotes and open orders.

    Each side is aggregated to one row per (branch, customer) before the
    join, so the join never sees line-level fan-out.
    """
    q = (
        branch_scope(quote_lines, settings.branches)
        .groupBy("location_id", "customer_id")
        .agg(F.countDistinct("order_no").alias("quote_count"), exact_total("open_value").alias("quote_value"))
    )
    o = (
        branch_scope(order_lines, settings.branches)
        .groupBy("location_id", "customer_id")
        .agg(F.countDistinct("order_no").alias("order_count"), exact_total("open_value").alias("order_value"))
    )
    return q.join(o, ["location_id", "customer_id"], "inner").select(
        "location_id", "customer_id", "quote_count", "quote_value", "order_count", "order_value"
    )


def extract_preview(quote_lines: DataFrame, settings: ReportSettings = WEEKLY, n: int = 5) -> DataFrame:
    """The first ``n`` distinct lines of each branch by (order_no, line_no).

    Repeated lines tie on a dense rank, so the limit keeps at most ``n``
    distinct lines per branch (applied per input partition before the
    shuffle); copies are then removed from that handful of rows.
    """
    lines = quote_lines.where(F.col("location_id").isin([b.location_id for b in settings.branches]))
    ranked = top_n_per_group(
        lines, ["location_id"], [F.asc("order_no"), F.asc("line_no")], n, "preview_rank", dense=True
    )
    return ranked.dropDuplicates(["location_id", "order_no", "line_no"]).select(
        "location_id",
        F.col("preview_rank").cast("int"),
        "order_no",
        "line_no",
        "customer_name",
        "item_id",
        "open_value",
    )


# ---------------------------------------------------------------- data quality


def quote_lines_quality(
    quote_lines: DataFrame, address: DataFrame, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Per-location profile of the quote extract.

    Lines of one order with the same number are copies, so repeats are the rows
    beyond the distinct (order_no, line_no) pairs.
    """
    flagged = with_address_flag(quote_lines, address, "location_id", "__known")
    return (
        flagged.groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(F.struct("order_no", "line_no")).alias("__distinct"),
            count_where(F.col("po_no").isNull()).alias("null_po_no"),
            count_where(F.col("job_name").isNull()).alias("null_job_name"),
            count_where(F.col("last_name").isNull()).alias("null_last_name"),
            count_where(F.col("open_value").isNull()).alias("null_open_value"),
            count_where(F.col("open_value") < 0).alias("negative_open_value"),
            count_where(F.col("order_date") > ts_literal(settings.as_of)).alias("future_dated"),
            F.max(F.when(F.col("__known"), 0).otherwise(1)).cast("int").alias("unknown_location"),
        )
        .withColumn("repeated_rows", F.col("row_count") - F.col("__distinct"))
        .select(
            "location_id", "row_count", "repeated_rows", "null_po_no", "null_job_name",
            "null_last_name", "null_open_value", "negative_open_value", "future_dated",
            "unknown_location",
        )
    )


SENTINEL_BEFORE = "1901-01-01 00:00:00"


def order_lines_quality(order_lines: DataFrame) -> DataFrame:
    parsed = parse_db_timestamp("order_date")
    return (
        order_lines.groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(F.struct("order_no", "line_no")).alias("__distinct"),
            count_where(F.col("order_date").isNotNull() & parsed.isNull()).alias("bad_date"),
            count_where(F.col("order_date").isNull()).alias("null_date"),
            count_where(parsed < F.lit(SENTINEL_BEFORE).cast("timestamp_ntz")).alias("sentinel_date"),
            count_where(F.col("po_no").isNull()).alias("null_po_no"),
            count_where(F.col("job_name").isNull()).alias("null_job_name"),
            count_where(F.col("salesrep").isNull()).alias("null_salesrep"),
            count_where(F.col("open_value").isNull()).alias("null_open_value"),
        )
        .withColumn("repeated_rows", F.col("row_count") - F.col("__distinct"))
        .select(
            "location_id", "row_count", "repeated_rows", "bad_date", "null_date", "sentinel_date",
            "null_po_no", "null_job_name", "null_salesrep", "null_open_value",
        )
    )


def order_lines_split(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into (clean lines with a typed date, quarantined lines with a reason)."""
    parsed = parse_db_timestamp("order_date")
    reason = F.when(parsed.isNull(), F.lit("bad_order_date")).when(
        F.col("open_value").isNull(), F.lit("null_open_value")
    )
    tagged = order_lines.withColumns({"__parsed": parsed, "reason": reason})
    clean = tagged.where(F.col("reason").isNull()).withColumn("order_date", F.col("__parsed")).select(
        *order_lines.columns
    )
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "order_no", "line_no", "location_id", F.col("order_date").alias("order_date_text"), "reason"
    )
    return clean, quarantined


# ---------------------------------------------------------------- estimates


def approx_distinct_customers(quote_lines: DataFrame, order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per location (relative error ``rsd``)."""

    def one(lines: DataFrame, report: str) -> DataFrame:
        return lines.groupBy("location_id").agg(
            F.lit(report).alias("report"),
            F.count(F.lit(1)).alias("line_count"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"),
        )

    return one(quote_lines, "quotes").unionByName(one(order_lines, "orders")).select(
        "report", "location_id", "line_count", "distinct_customers"
    )


def approx_order_age_quantiles(
    order_lines: DataFrame, settings: ReportSettings = WEEKLY, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile of line ages per branch (rank error 1/accuracy)."""
    lines = branch_order_lines(order_lines, settings).where(F.col("order_date").isNotNull())
    q = F.percentile_approx(fractional_days("order_date", settings.as_of), [0.5, 0.9], accuracy)
    return (
        lines.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("__q"))
        .select(
            "location_id",
            "line_count",
            F.col("__q")[0].alias("p50_days"),
            F.col("__q")[1].alias("p90_days"),
        )
    )


def frequent_quoted_items(quote_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items on at least ``min_share`` of all quote lines, with their line counts.

    Counts come from one partially aggregated group-by; the total line count
    is a scalar subquery, so no side is collected or crossed.
    """
    total = quote_lines.select(F.count(F.lit(1))).scalar()
    counts = quote_lines.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    return counts.where(F.col("est_lines") >= total * F.lit(min_share)).select(
        "item_id", "est_lines", (F.col("est_lines") / total).alias("share")
    )


# ---------------------------------------------------------------- subtotals


def open_value_subtotals(order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Open order value with distinct orders and customers for the company, branches, reps and customers.

    Lines are first reduced to one row per order; all four levels then come from one
    grouped pass.  ``level`` tells a rep without a name from a subtotal.
    """
    keys = ["location_id", "salesrep", "customer_id"]
    orders = branch_scope(order_lines, settings.branches).groupBy(*keys, "order_no").agg(F.sum("open_value").alias("open_value"))
    levels = [keys[:n] for n in range(len(keys) + 1)]
    totals = orders.groupingSets(levels, *keys).agg(
        F.grouping_id().alias("left_out"), exact_total("open_value").alias("open_value"),
        F.countDistinct("order_no").alias("order_count"), F.countDistinct(F.col("customer_id") + 0).alias("customer_count"),
    )
    names = {7: "company", 3: "branch", 1: "salesrep", 0: "customer"}  # a bit for each key that is left out
    level = F.create_map(*[F.lit(v) for pair in names.items() for v in pair])[F.col("left_out").cast("int")]
    return totals.select(level.alias("level"), *keys, "open_value", "order_count", "customer_count")


# ---------------------------------------------------------------- jobs over a folder of extracts


def run_order_aging(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return order_aging(open_source(spark, source_dir).order_lines, settings)


def run_quote_aging(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return quote_aging(open_source(spark, source_dir).quote_lines, settings)


def run_aging_dense_grid(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return aging_dense_grid(src.quote_lines, src.order_lines, src.address, settings)


def run_weekly_aging_history(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY, weeks: int = 15
) -> DataFrame:
    import datetime as dt

    first = settings.as_of - dt.timedelta(days=7 * (weeks - 1))
    runs = weekly_run_times(first, settings.as_of)
    return weekly_aging_history(open_source(spark, source_dir).order_lines, runs, settings)


def run_salesrep_order_aging(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return salesrep_order_aging(open_source(spark, source_dir).order_lines, settings)


def run_quote_summary(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return quote_summary(open_source(spark, source_dir).quote_lines, settings)


def run_orders_by_taker(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return orders_by_taker(open_source(spark, source_dir).order_lines, settings)


def run_orders_by_customer(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return orders_by_customer(open_source(spark, source_dir).order_lines, settings)


def run_branch_coverage(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return branch_coverage(src.quote_lines, src.order_lines, settings)


def run_open_value_by_branch_month(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    return open_value_by_branch_month(open_source(spark, source_dir).order_lines, settings)


def run_top_customers_open_orders(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    return top_customers_open_orders(open_source(spark, source_dir).order_lines, settings)


def run_taker_quote_backlog(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return taker_quote_backlog(open_source(spark, source_dir).quote_lines, settings)


def run_stale_quotes(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return stale_quotes(open_source(spark, source_dir).quote_lines, settings)


def run_item_quote_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_quote_demand(open_source(spark, source_dir).quote_lines)


def run_quote_order_customer_overlap(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    src = open_source(spark, source_dir)
    return quote_order_customer_overlap(src.quote_lines, src.order_lines, settings)


def run_extract_preview(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return extract_preview(open_source(spark, source_dir).quote_lines, settings)


def run_quote_lines_quality(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return quote_lines_quality(src.quote_lines, src.address, settings)


def run_order_lines_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_lines_quality(open_source(spark, source_dir).order_lines)


def run_approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return approx_distinct_customers(src.quote_lines, src.order_lines)


def run_approx_order_age_quantiles(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    return approx_order_age_quantiles(open_source(spark, source_dir).order_lines, settings)


def run_frequent_quoted_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_quoted_items(open_source(spark, source_dir).quote_lines)


def run_open_value_subtotals(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return open_value_subtotals(open_source(spark, source_dir).order_lines, settings)
