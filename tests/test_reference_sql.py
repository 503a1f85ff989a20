"""Each report against its reference SQL, on the small extracts and on the odd ones.

The odd extracts carry nulls, repeated rows and repeated keys.
"""

import importlib
import os

import pytest

from reference import compare, duck_connection

# (plan module, reference SQL module) pairs; a constant NAME_SQL checks run_name.
PAIRS = [
    ("branchbook.plans.sales", "branchbook.plans.sales_sql"),
    ("branchbook.plans.transfers", "branchbook.plans.transfers_sql"),
    ("branchbook.plans.returns", "branchbook.plans.returns_sql"),
    ("branchbook.plans.pricing", "branchbook.plans.pricing_sql"),
    ("branchbook.plans.network", "branchbook.plans.network_sql"),
    ("branchbook.plans.fulfilment", "branchbook.plans.fulfilment_sql"),
    ("branchbook.plans.history", "branchbook.plans.history_sql"),
    ("branchbook.plans.customers", "branchbook.plans.customers_sql"),
]
# Reports whose job function carries a different name than the report.
JOB_NAMES = {"order_lines_quarantine": ("branchbook.plans.runs", "run_order_lines_quarantine")}


def _cases():
    out = []
    for plan_mod, sql_mod in PAIRS:
        sql = importlib.import_module(sql_mod)
        for const in sorted(c for c in dir(sql) if c.endswith("_SQL")):
            name = const[: -len("_SQL")].lower()
            mod, fn = JOB_NAMES.get(name, (plan_mod, f"run_{name}"))
            out.append((name, mod, fn, sql_mod, const))
    return out


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name,mod,fn,sql_mod,const", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, duck, name, mod, fn, sql_mod, const):
    job = getattr(importlib.import_module(mod), fn)
    sql = getattr(importlib.import_module(sql_mod), const)
    ok, msg = compare(job(spark, folder), duck, sql)
    assert ok, msg
