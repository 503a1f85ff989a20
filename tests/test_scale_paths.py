"""The same answers when every join is a shuffle join and partition counts change.

On a large cluster the item, supplier-part and stock tables pass the
broadcast threshold and are shuffle-joined; these tests force that path.
"""

import importlib
import os

import pytest

from reference import compare, duck_connection

JOIN_HEAVY = [
    ("transfers", "open_transfers"),
    ("transfers", "carrier_transfer_backlog"),
    ("returns", "open_returns"),
    ("returns", "supplier_return_exposure"),
    ("returns", "returns_dropped_lines"),
    ("returns", "unvouched_multi_match"),
    ("pricing", "stock_price_audit"),
    ("pricing", "stock_join_losses"),
    ("pricing", "negative_stock_positions"),
    ("sales", "quote_order_customer_overlap"),
    ("sales", "aging_dense_grid"),
    ("sales", "branch_coverage"),
    ("sales", "quote_lines_quality"),
    ("sales", "top_customers_open_orders"),
]


@pytest.fixture()
def shuffle_only(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("module,name", JOIN_HEAVY, ids=[n for _, n in JOIN_HEAVY])
def test_shuffle_joins_give_the_same_answer(shuffle_only, data_root, module, name):
    folder = os.path.join(data_root, "odd")
    df = getattr(importlib.import_module(f"branchbook.plans.{module}"), f"run_{name}")(shuffle_only, folder)
    sql = getattr(importlib.import_module(f"branchbook.plans.{module}_sql"), f"{name.upper()}_SQL")
    ok, msg = compare(df, duck_connection(folder), sql)
    assert ok, msg
