"""Weekly runs: one published set per run date, stale output never visible, sources checked."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from branchbook.config import WEEKLY
from branchbook.plans import runs, runs_sql
from branchbook.sinks.store import RunStore
from branchbook.sources.loader import ErpSource, JdbcSource, TableSource
from branchbook.sources.schemas import MissingColumnError
from reference import compare, duck_connection


@pytest.fixture()
def root(scratch):
    return os.path.join(scratch, "out-" + uuid.uuid4().hex[:8])


def _tables(spark, folder):
    src = ErpSource(spark, folder)
    return {t: src.table(t) for t in ("quote_lines", "order_lines", "address")}


def test_rerun_replaces_stale_branches_and_keeps_other_dates(spark, data_root, root):
    folder = os.path.join(data_root, "sf0.001")
    full = _tables(spark, folder)
    runs.quotes_orders_run(spark, TableSource(full), root, WEEKLY)
    store = RunStore(spark, root, runs.QUOTES_ORDERS)
    key = runs.run_key(WEEKLY.as_of)
    before = {r.prefix for r in store.read("quote_lines", key).select("prefix").distinct().collect()}
    assert "B01" in before
    # Second run for the same date without branch 10001: its partition must disappear.
    fewer = dict(full, quote_lines=full["quote_lines"].where(F.col("location_id") != 10001))
    runs.quotes_orders_run(spark, TableSource(fewer), root, WEEKLY)
    after = {r.prefix for r in store.read("quote_lines", key).select("prefix").distinct().collect()}
    assert after == before - {"B01"}
    assert store.latest(key)["label"] == "8_Jan_2025"
    # A stopped run for the same date (no commit) stays invisible.
    stopped = store.begin(key)
    stopped.write("quote_lines", full["quote_lines"].limit(3).withColumn("prefix", F.lit("B99")), ["prefix"])
    assert "B99" not in {r.prefix for r in store.read("quote_lines", key).select("prefix").distinct().collect()}
    # Another run date leaves this one alone.
    runs.quotes_orders_run(spark, TableSource(full), root, WEEKLY.with_as_of(dt.datetime(2025, 1, 15, 12)))
    assert store.run_keys() == ["2025-01-08", "2025-01-15"]
    assert {r.prefix for r in store.read("quote_lines", key).select("prefix").distinct().collect()} == after


def test_bundle_counts_match_the_queries(spark, data_root, root):
    folder = os.path.join(data_root, "sf0.001")
    got = runs.transfers_returns_run(spark, ErpSource(spark, folder), root, WEEKLY).collect()
    assert [r.table_name for r in got] == list(runs.BUNDLE_TABLES)
    from branchbook.plans import transfers
    expected = transfers.run_open_transfers(spark, folder).count()
    assert got[0].row_count == expected


def test_stock_offer_run_stage_laws(spark, data_root, root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.stage: r.row_count for r in runs.stock_offer_run(spark, ErpSource(spark, folder), root, WEEKLY).collect()}
    raw = RunStore(spark, root, runs.STOCK_OFFER).read("stock_cost_base", "2025-01-08")
    assert got["audit"] == raw.where(F.col("location_id") != 10016).count()
    assert got["final"] <= got["audit"] <= got["raw"]
    display = RunStore(spark, root, runs.STOCK_OFFER).read("stock_offer_list_display", "2025-01-08")
    assert "MAC+10%" in display.columns


def test_dispatch_runs_known_names_in_order(spark, data_root, root, monkeypatch):
    calls = []
    monkeypatch.setitem(runs.REPORTS, "stock_offer", lambda *a: calls.append("stock_offer"))
    monkeypatch.setitem(runs.REPORTS, "quotes_orders", lambda *a: calls.append("quotes_orders"))
    out = runs.report_dispatch(spark, None, root, "stock_offer, Quotes, quotes_orders, stock_offer", WEEKLY)
    assert [(r.position, r.report_name, r.ran) for r in out.collect()] == [
        (1, "stock_offer", True), (2, "Quotes", False), (3, "quotes_orders", True), (4, "stock_offer", True)]
    assert calls == ["stock_offer", "quotes_orders", "stock_offer"]


def test_missing_required_column_fails_naming_it(spark, data_root, root):
    src = ErpSource(spark, os.path.join(data_root, "sf0.001"))
    broken = TableSource({"address": src.table("address").drop("name")})
    with pytest.raises(MissingColumnError, match="'address'.*'name'"):
        runs.land_extracts(spark, broken, root, tables=["address"])


def test_landing_keeps_every_row_and_extra_columns(spark, data_root, root):
    src = ErpSource(spark, os.path.join(data_root, "odd"))
    extra = TableSource({"unvouched": src.table("unvouched").withColumn("note", F.lit("x"))})
    got = runs.land_extracts(spark, extra, root, tables=["unvouched"]).first()
    assert got.row_count == src.table("unvouched").count() and got.column_count == 7


def test_quarantine_partitions_every_row(spark, data_root, root):
    src = ErpSource(spark, os.path.join(data_root, "odd"))
    quarantined = runs.quarantine_order_lines(spark, src, root, WEEKLY)
    clean = RunStore(spark, root, runs.QUARANTINE).read("clean", "2025-01-08")
    assert clean.count() + quarantined.count() == src.table("order_lines").count()
    assert dict(clean.dtypes)["order_date"] == "timestamp_ntz"


class RecordedReader:
    """Stands in for ``spark.read``: notes the arguments and answers with a given frame."""

    def __init__(self, answer):
        self.answer, self.calls = answer, []
        self.read = self

    def jdbc(self, url, relation, **options):
        self.calls.append((url, relation, options))
        return self.answer


def test_database_source_passes_its_options_and_conforms_rows(spark, data_root):
    hdr = ErpSource(spark, os.path.join(data_root, "sf0.001")).table("transfer_hdr")
    # A database folds names to upper case and gives instants where the reports want clock times.
    answer = hdr.withColumn("transfer_date", F.col("transfer_date").cast("timestamp")).toDF(*[c.upper() for c in hdr.columns])
    reader = RecordedReader(answer)
    source = JdbcSource(
        reader, "jdbc:some:db", {"user": "reports"}, relations={"transfer_hdr": "erp.transfers"},
        ranges={"transfer_hdr": ("transfer_no", 0, 100, 4)},
    )
    back = source.table("transfer_hdr")
    url, relation, options = reader.calls[0]
    assert (url, relation) == ("jdbc:some:db", "erp.transfers")
    assert options == {
        "column": "transfer_no", "lowerBound": 0, "upperBound": 100, "numPartitions": 4,
        "properties": {"preferTimestampNTZ": "true", "user": "reports"},
    }
    assert back.schema == hdr.schema and back.exceptAll(hdr).isEmpty() and hdr.exceptAll(back).isEmpty()


def test_reports_from_one_extract_per_branch(spark, data_root, root):
    folder = os.path.join(data_root, "odd")
    source = ErpSource(spark, folder)
    totals = runs.reports_from_branch_extracts(spark, source, root, WEEKLY)
    ok, msg = compare(totals, duck_connection(folder), runs_sql.REPORTS_FROM_BRANCH_EXTRACTS_SQL)
    assert ok, msg
    store = RunStore(spark, root, runs.QUOTES_ORDERS)
    aging = store.read("order_aging", "2025-01-08")
    assert sorted(map(tuple, aging.collect())) == sorted(map(tuple, runs.sales.order_aging(source.order_lines, WEEKLY).collect()))
    for report in (runs.TRANSFERS_RETURNS, runs.STOCK_OFFER, runs.BRANCH_EXTRACTS):
        assert RunStore(spark, root, report).run_keys() == ["2025-01-08"]


def test_history_after_a_stopped_run_has_every_table_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    by_date = {}
    for r in runs.run_stopped_and_repeated_runs(spark, folder).collect():
        by_date.setdefault(str(r.run_date), []).append((r.table_name, r.row_count))
    assert sorted(by_date) == ["2025-01-01", "2025-01-08"] and len(by_date["2025-01-01"]) == 15
    expected = [(name, df.count()) for name, df in runs.history_tables(ErpSource(spark, folder), WEEKLY)]
    assert sorted(by_date["2025-01-08"]) == sorted(expected)
