"""Physical plans stay JVM-side, never pair all rows, and push filters into the scan."""

import contextlib
import datetime as dt
import importlib
import io
import os
import re
from decimal import Decimal

import pytest

from rows import table

MODULES = ["sales", "transfers", "returns", "pricing", "models"]
JOBS = [
    (m, name)
    for m in MODULES
    for name in sorted(dir(importlib.import_module(f"branchbook.plans.{m}")))
    if name.startswith("run_")
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("module,job", JOBS, ids=[f"{m}.{j}" for m, j in JOBS])
def test_plan_has_no_python_or_pairwise_operators(spark, folder, module, job):
    df = getattr(importlib.import_module(f"branchbook.plans.{module}"), job)(spark, folder)
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, f"{job} plan contains {op}"


@pytest.mark.parametrize("job", ["run_order_aging", "run_quote_summary", "run_orders_by_taker"])
def test_branch_filter_reaches_the_parquet_scan(spark, folder, job):
    from branchbook.plans import sales

    text = plan_text(getattr(sales, job)(spark, folder))
    assert "PushedFilters: [In(location_id" in text


def test_scan_reads_only_needed_columns(spark, folder):
    from branchbook.plans import sales

    text = plan_text(sales.run_order_aging(spark, folder))
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "line_note" not in schema_line and "item_desc" not in schema_line


def test_address_lookups_are_broadcast(spark, folder):
    from branchbook.plans import transfers

    text = plan_text(transfers.run_open_transfers(spark, folder))
    assert text.count("BroadcastHashJoin") >= 3


def test_link_table_is_reduced_before_the_join(spark, folder):
    from branchbook.plans import transfers

    text = plan_text(transfers.run_open_transfers(spark, folder))
    assert "partial_max(order_number" in text.replace(" ", "") or "partial_max(order_number" in text


def test_age_and_bucket_expressions_are_not_copied_into_every_branch(spark, folder):
    from branchbook.plans import sales

    text = plan_text(sales.run_order_aging(spark, folder))
    # The text-date parse appears once in the scan filter and once in the projection.
    assert text.count("RLIKE") <= 4


@pytest.mark.parametrize("job", ["run_top_customers_open_orders", "run_extract_preview"])
def test_rank_limits_apply_before_the_shuffle(spark, folder, job):
    from branchbook.plans import sales

    text = plan_text(getattr(sales, job)(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.fixture(scope="module")
def few_returns(spark, tmp_path_factory):
    """Extracts of one open return line that two unvouched documents match (made up for the test)."""
    to = tmp_path_factory.mktemp("returns")
    rows = {
        "address": [{"id": 10001, "name": "ALDER CREEK", "kind": "LOCATION"}],
        "return_hdr": [{"inventory_return_hdr_uid": 1, "location_id": 10001, "return_number": 12345,
                        "supplier_id": 130500, "row_status_flag": 702, "date_created": dt.datetime(2024, 12, 1)}],
        "return_line": [{"inventory_return_hdr_uid": 1, "line_number": 1, "inv_mast_uid": 1, "item_id": "A",
                         "qty_returned": Decimal(1), "unit_price": Decimal(3), "row_status_flag": 702}],
        "inv_loc": [{"item_id": "A", "inv_mast_uid": 1, "location_id": 10001}],
        "unvouched": [{"unvouched_document_no": "12345", "line_number": 1, "extended_cost_home": Decimal(c)}
                      for c in (7, 8)],
    }
    for name, found in rows.items():
        table(spark, name, found).write.parquet(str(to / f"{name}.parquet"))
    return str(to)


def joins_by_right_key(text: str) -> dict[str, str]:
    return {key: join for join, key in re.findall(r"(\w+Join)\b.*\nLeft keys.*\nRight keys \[\d+\]: \[(\w+)#", text)}


def test_returns_by_location_year_never_broadcasts_stock_or_unvouched(spark, few_returns):
    from branchbook.plans import returns

    df = returns.run_returns_by_location_year(spark, few_returns)
    joins = joins_by_right_key(plan_text(df))
    assert joins["stock_location_id"] == joins["uv_document"] == "SortMergeJoin"
    assert [tuple(r) for r in df.collect()] == [("ALDER CREEK", 2024, 1, 6)]


def test_returns_crosstab_never_broadcasts_stock_or_unvouched(spark, few_returns):
    from branchbook.plans import returns

    df = returns.run_returns_crosstab(spark, few_returns)
    joins = joins_by_right_key(plan_text(df))
    assert joins["stock_location_id"] == joins["uv_document"] == "SortMergeJoin"
    row = df.collect()[0]
    assert (row.location_name, row.return_count_2024, row.unit_price_total_2024) == ("ALDER CREEK", 1, 6)
    assert (row.return_count_2023, row.unit_price_total_2023) == (0, 0)
