"""The weekly runs: each report family written as one published set of tables.

A run fixes one ``as_of`` for every table it writes, reads each source once
(later tables are derived from tables already written in the same attempt,
which also cuts the lineage back to the sources), and publishes the whole
set with a single commit (see :mod:`branchbook.sinks.store`).  A rerun for
the same run date replaces the set; a stopped run stays invisible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.config import DEFAULT_AS_OF, WEEKLY, ReportSettings
from branchbook.functions.dates import run_date_label
from branchbook.functions.numeric import exact_total
from branchbook.operators.scope import branch_frame, line_counts_by_branch
from branchbook.plans import fulfilment, pricing, returns, sales, transfers
from branchbook.session import output_root
from branchbook.sinks.store import RunStore, row_counts
from branchbook.sources.loader import BranchExtracts, TableSource, open_source
from branchbook.sources.schemas import TABLES

QUOTES_ORDERS = "quotes_orders"
TRANSFERS_RETURNS = "transfers_RMA_inventory_returns"
STOCK_OFFER = "stock_offer"


def run_key(as_of: dt.datetime) -> str:
    """Run date of a run time, as ``yyyy-MM-dd``."""
    return as_of.date().isoformat()


# ---------------------------------------------------------------- quotes and orders


def quotes_orders_run(spark: SparkSession, source, root: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Write branch detail, summaries, both aging tables and branch coverage; return the aging rows."""
    store = RunStore(spark, root, QUOTES_ORDERS)
    attempt = store.begin(run_key(settings.as_of), run_date_label(settings.as_of))
    quotes = attempt.write(
        "quote_lines", sales.branch_quote_lines(source.table("quote_lines"), settings), ["prefix"]
    )
    orders = attempt.write(
        "order_lines", sales.branch_order_lines(source.table("order_lines"), settings), ["prefix"]
    )
    attempt.write("quote_summary", sales.summarize_branch_quotes(quotes), ["prefix"])
    attempt.write("orders_by_taker", sales.summarize_orders_by_taker(orders), ["prefix"])
    attempt.write("orders_by_customer", sales.summarize_orders_by_customer(orders), ["prefix"])
    attempt.write("quote_aging", sales.aging_summary(quotes, settings).orderBy("sales_location", "bucket_order"))
    attempt.write("order_aging", sales.aging_summary(orders, settings).orderBy("sales_location", "bucket_order"))
    coverage = line_counts_by_branch(spark, quotes, settings.branches, "quotes").unionByName(
        line_counts_by_branch(spark, orders, settings.branches, "orders")
    )
    attempt.write("branch_coverage", coverage)
    attempt.commit()
    key = run_key(settings.as_of)
    return (
        store.read("quote_aging", key)
        .select(F.lit("quotes").alias("report"), "*")
        .unionByName(store.read("order_aging", key).select(F.lit("orders").alias("report"), "*"))
    )


# ---------------------------------------------------------------- transfers and returns

BUNDLE_TABLES = (
    "open_transfers", "aged_transfers", "partial_transfers", "open_rma_lines", "rma_crosstab",
    "open_returns", "returns_crosstab",
)


def transfers_returns_run(
    spark: SparkSession, source, root: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Write the seven-table bundle; return each table's row count, in bundle order.

    The fixed address table is snapshotted into the attempt first, so both
    the transfer and the return tables use the same copy.
    """
    store = RunStore(spark, root, TRANSFERS_RETURNS)
    attempt = store.begin(run_key(settings.as_of), run_date_label(settings.as_of))
    address = attempt.write("address_snapshot", source.table("address"))
    open_rows = attempt.write(
        "open_transfers",
        transfers.open_transfers(
            source.table("transfer_hdr"), source.table("transfer_order_link"), address, settings
        ),
    )
    attempt.write("aged_transfers", transfers.aged_transfers(open_rows, settings))
    attempt.write("partial_transfers", transfers.partial_transfers(open_rows, settings))
    rma = attempt.write("open_rma_lines", returns.open_rma_lines(source.table("rma_lines")))
    attempt.write("rma_crosstab", returns.rma_crosstab_from_detail(rma, settings))
    open_ret = attempt.write(
        "open_returns",
        returns.open_returns(
            source.table("return_hdr"), source.table("return_line"), address,
            source.table("inv_loc"), source.table("unvouched"), settings,
        ),
    )
    attempt.write("returns_crosstab", returns.returns_crosstab_from_detail(open_ret, settings))
    attempt.commit()
    key = run_key(settings.as_of)
    return row_counts([(t, store.read(t, key)) for t in BUNDLE_TABLES])


# ---------------------------------------------------------------- stock offer

STAGES = (("raw", "stock_cost_base"), ("audit", "stock_price_audit"), ("final", "stock_offer_list"))


def stock_offer_run(spark: SparkSession, source, root: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Write the raw, audit and final stages from one read of the sources; return stage row counts.

    The final stage is also written with the column names readers see.
    """
    store = RunStore(spark, root, STOCK_OFFER)
    attempt = store.begin(run_key(settings.as_of), run_date_label(settings.as_of))
    address = attempt.write("address_snapshot", source.table("address"))
    raw = attempt.write(
        "stock_cost_base",
        pricing.stock_cost_base(
            source.table("inv_loc"), source.table("inv_mast"), address, source.table("item_supplier"), settings
        ),
    )
    audit = attempt.write("stock_price_audit", pricing.stock_price_audit(raw, address, settings))
    final = attempt.write("stock_offer_list", pricing.stock_offer_list(audit, settings))
    attempt.write("stock_offer_list_display", final.withColumnsRenamed(pricing.OFFER_LIST_DISPLAY_NAMES))
    attempt.commit()
    key = run_key(settings.as_of)
    return row_counts([(stage, store.read(table, key)) for stage, table in STAGES], name_col="stage")


# ---------------------------------------------------------------- dispatch

REPORTS = {
    QUOTES_ORDERS: quotes_orders_run,
    TRANSFERS_RETURNS: transfers_returns_run,
    STOCK_OFFER: stock_offer_run,
}


def report_dispatch(
    spark: SparkSession, source, root: str, names: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Run the reports named in ``names`` (separated by ', ') in order, skipping unknown names.

    Names match exactly.  Every report of the call uses the same ``as_of``.
    """
    listed = names.split(", ") if names else []
    outcome = []
    for position, name in enumerate(listed, start=1):
        run = REPORTS.get(name)
        if run is not None:
            run(spark, source, root, settings)
        outcome.append((position, name, run is not None))
    return spark.createDataFrame(outcome, "position int, report_name string, ran boolean")


# ---------------------------------------------------------------- replenishment

REPLENISHMENT = "replenishment"


def replenishment_run(spark: SparkSession, source, root: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Write the week's transfers and the purchases for what they leave open; return the purchases.

    Purchases are written as one list for each supplier, with one for items that none sells.
    """
    store = RunStore(spark, root, REPLENISHMENT)
    attempt = store.begin(run_key(settings.as_of), run_date_label(settings.as_of))
    orders, stock = source.table("order_lines"), source.table("inv_loc")
    moved = attempt.write("transfers", fulfilment.transfer_proposal(orders, stock))
    bought = fulfilment.purchase_proposal(orders, stock, moved, source.table("inv_mast"), source.table("item_supplier"))
    attempt.write("purchases", bought, ["supplier_id"])
    attempt.commit()
    return store.read("purchases", run_key(settings.as_of)).select(
        "item_id", "location_id", "quantity", "supplier_id", "supplier_part_no", "cost", "lead_time_days"
    )


# ---------------------------------------------------------------- reports from one extract per branch

BRANCH_EXTRACTS = "branch_extracts"


def reports_from_branch_extracts(spark: SparkSession, source, root: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Run all weekly reports, reading quotes and orders one branch at a time.

    The stacked quotes and orders are written first, and the report of quotes and
    orders is made from them.  Returns control totals for each branch, also for those
    without lines, to be held against the database.
    """
    extracts = BranchExtracts(source, [b.location_id for b in settings.branches])
    attempt = RunStore(spark, root, BRANCH_EXTRACTS).begin(run_key(settings.as_of), run_date_label(settings.as_of))
    stacked = {name: attempt.write(name, extracts.table(name)) for name in ("quote_lines", "order_lines")}
    attempt.commit()
    quotes_orders_run(spark, TableSource(stacked), root, settings)
    transfers_returns_run(spark, source, root, settings)
    stock_offer_run(spark, source, root, settings)
    branches = branch_frame(spark, settings.branches).select("location_id")
    totals = [
        branches.join(lines, "location_id", "left").groupBy("location_id").agg(
            F.count("order_no").alias("row_count"), F.countDistinct("order_no").alias("order_count"),
            exact_total("open_value").alias("open_value"), F.min("requested_date").alias("first_requested"),
            F.max("requested_date").alias("last_requested"),
        ).select(F.lit(report).alias("report"), "*")
        for report, lines in (("quotes", stacked["quote_lines"]), ("orders", stacked["order_lines"]))
    ]
    return totals[0].unionByName(totals[1])


# ---------------------------------------------------------------- history of weekly runs

HISTORY = "history"


def _history_plans(source, settings: ReportSettings) -> dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]]:
    """The fifteen report tables of one run time; each plan may build on the tables before it."""
    q, o, a = source.table("quote_lines"), source.table("order_lines"), source.table("address")
    hdr, link = source.table("transfer_hdr"), source.table("transfer_order_link")
    rma = source.table("rma_lines")
    rh, rl, il, uv = (source.table(t) for t in ("return_hdr", "return_line", "inv_loc", "unvouched"))
    items, parts = source.table("inv_mast"), source.table("item_supplier")
    return {
        "quote_summary": lambda done: sales.quote_summary(q, settings),
        "orders_by_taker": lambda done: sales.orders_by_taker(o, settings),
        "orders_by_customer": lambda done: sales.orders_by_customer(o, settings),
        "quote_aging": lambda done: sales.quote_aging(q, settings),
        "order_aging": lambda done: sales.order_aging(o, settings),
        "open_transfers": lambda done: transfers.open_transfers_unsorted(hdr, link, a, settings),
        "aged_transfers": lambda done: transfers.aged_transfers(done["open_transfers"], settings),
        "partial_transfers": lambda done: transfers.partial_transfers(done["open_transfers"], settings),
        "open_rma_lines": lambda done: returns.open_rma_lines_unsorted(rma),
        "rma_crosstab": lambda done: returns.rma_crosstab(rma, settings),
        "open_returns": lambda done: returns.open_returns_unsorted(rh, rl, a, il, uv, settings),
        "returns_crosstab": lambda done: returns.returns_crosstab_from_detail(done["open_returns"], settings),
        "stock_cost_base": lambda done: pricing.stock_cost_base_unsorted(il, items, a, parts, settings),
        "stock_price_audit": lambda done: pricing.stock_price_audit(done["stock_cost_base"], a, settings),
        "stock_offer_list": lambda done: pricing.stock_offer_list(done["stock_price_audit"], settings),
    }


def history_tables(source, settings: ReportSettings = WEEKLY) -> list[tuple[str, DataFrame]]:
    """The fifteen report tables of one run time, as lazy plans."""
    done: dict[str, DataFrame] = {}
    for name, plan in _history_plans(source, settings).items():
        done[name] = plan(done)
    return list(done.items())


def write_history(spark: SparkSession, source, root: str, settings: ReportSettings = WEEKLY) -> str:
    """Write the fifteen tables of one run under its run date and publish them together.

    Tables that build on others read them as written, so each is computed once.
    """
    attempt = RunStore(spark, root, HISTORY).begin(run_key(settings.as_of), run_date_label(settings.as_of))
    done: dict[str, DataFrame] = {}
    for name, plan in _history_plans(source, settings).items():
        done[name] = attempt.write(name, plan(done))
    attempt.commit()
    return attempt.run_key


def history_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(run_date, table_name, row_count) over every published run date."""
    store = RunStore(spark, root, HISTORY)
    out = None
    for key, commit in store.published().items():
        counts = row_counts([(t, store.read(t, key, commit)) for t in commit["tables"]]).select(
            F.lit(key).cast("date").alias("run_date"), "table_name", "row_count"
        )
        out = counts if out is None else out.unionByName(counts)
    if out is None:
        return spark.createDataFrame([], "run_date date, table_name string, row_count bigint")
    return out


def stopped_and_repeated_runs(
    spark: SparkSession, source, root: str, runs: tuple[dt.datetime, dt.datetime], tables_before_stop: int = 6
) -> DataFrame:
    """Rehearse a stopped run: write the first run, stop the second part-way, then repeat it.

    Returns the row counts of the history afterwards, which show what readers see.
    """
    first, second = (WEEKLY.with_as_of(as_of) for as_of in runs)
    write_history(spark, source, root, first)
    stopped = RunStore(spark, root, HISTORY).begin(run_key(second.as_of))
    for name, df in history_tables(source, second)[:tables_before_stop]:
        stopped.write(name, df)
    write_history(spark, source, root, second)
    return history_row_counts(spark, root)


# ---------------------------------------------------------------- landing and quarantine

LANDING = "landing"


def land_extracts(spark: SparkSession, source, root: str, tables=TABLES, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Copy each extract, every row as it is, into a landing table of the same name.

    Each source is checked for its required columns when it is read (a
    missing one fails the run, naming table and column).
    """
    attempt = RunStore(spark, root, LANDING).begin(run_key(as_of), run_date_label(as_of))
    landed = []
    for t in tables:
        landed.append((t, attempt.write(t, source.table(t))))
    attempt.commit()
    counts = row_counts(landed)
    widths = spark.createDataFrame([(t, len(df.columns)) for t, df in landed], "table_name string, column_count int")
    return counts.join(widths, "table_name").select("table_name", "row_count", "column_count")


QUARANTINE = "order_lines_quarantine"


def quarantine_order_lines(
    spark: SparkSession, source, root: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    """Write clean order lines (typed date) and quarantined lines (with reason); return the latter."""
    attempt = RunStore(spark, root, QUARANTINE).begin(run_key(settings.as_of), run_date_label(settings.as_of))
    clean, quarantined = sales.order_lines_split(source.table("order_lines"))
    attempt.write("clean", clean)
    attempt.write("quarantined", quarantined)
    attempt.commit()
    return RunStore(spark, root, QUARANTINE).read("quarantined", run_key(settings.as_of))


# ---------------------------------------------------------------- jobs over a folder of extracts


def run_quotes_orders(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return quotes_orders_run(spark, open_source(spark, source_dir), output_root(spark, "reports"), settings)


def run_transfers_returns(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return transfers_returns_run(spark, open_source(spark, source_dir), output_root(spark, "reports"), settings)


def run_stock_offer(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return stock_offer_run(spark, open_source(spark, source_dir), output_root(spark, "reports"), settings)


def run_report_dispatch(
    spark: SparkSession,
    source_dir: str,
    names: str = "stock_offer, Quotes, quotes_orders, transfers_RMA_inventory_returns",
    settings: ReportSettings = WEEKLY,
) -> DataFrame:
    return report_dispatch(spark, open_source(spark, source_dir), output_root(spark, "reports"), names, settings)


def run_land_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return land_extracts(spark, open_source(spark, source_dir), output_root(spark, "landing"))


def run_order_lines_quarantine(
    spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY
) -> DataFrame:
    return quarantine_order_lines(spark, open_source(spark, source_dir), output_root(spark, "quarantine"), settings)


def run_replenishment(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    return replenishment_run(spark, open_source(spark, source_dir), output_root(spark, "plans"), settings)


def run_reports_from_branch_extracts(spark: SparkSession, source, settings: ReportSettings = WEEKLY) -> DataFrame:
    """``source`` is a folder of extracts or a source object, such as a database."""
    return reports_from_branch_extracts(spark, open_source(spark, source), output_root(spark, "reports"), settings)


def run_stopped_and_repeated_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history after the run of 1 January 2025, a stopped run a week later, and its repeat."""
    root = output_root(spark, "history-rehearsals", uuid.uuid4().hex[:12])
    weeks = (DEFAULT_AS_OF - dt.timedelta(days=7), DEFAULT_AS_OF)
    return stopped_and_repeated_runs(spark, open_source(spark, source_dir), root, weeks)
