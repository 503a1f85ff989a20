"""Report semantics on small hand-built extracts (every row here is made up for the tests)."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from branchbook.config import WEEKLY
from branchbook.operators.graph import connected_components
from branchbook.operators.summaries import grouped_summary, spread_years, top_n_per_group
from branchbook.plans import pricing, returns, sales, transfers
from rows import table

D = Decimal
T0 = dt.datetime(2024, 12, 1, 9, 0)

ADDRESS = [
    {"id": 10001, "name": "ALDER CREEK", "kind": "LOCATION"},
    {"id": 10002, "name": "BIRCHMONT", "kind": "LOCATION"},
    {"id": 10008, "name": "HARLOW", "kind": "LOCATION"},
    {"id": 10016, "name": "PINEHURST LANDING", "kind": "LOCATION"},
    {"id": 10018, "name": "HARLOW", "kind": "LOCATION"},
    {"id": 10020, "name": "STONEBRIDGE", "kind": "LOCATION"},
    {"id": 10021, "name": "CENTRAL DC", "kind": "LOCATION"},
    {"id": 130101, "name": "ACME ", "kind": "SUPPLIER"},
    {"id": 130500, "name": "BOLT CO", "kind": "SUPPLIER"},
    {"id": 200001, "name": "FASTFREIGHT", "kind": "CARRIER"},
    {"id": 200002, "name": None, "kind": "CARRIER"},
]


def test_grouped_summary_drops_rows_with_a_null_key(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("a", 3)], "k string, v int")
    out = grouped_summary(df, ["k"], {"v": F.sum("v")}).collect()
    assert [(r.k, r.v) for r in out] == [("a", 4)]


def test_spread_years_fills_missing_years_with_zero(spark):
    long_df = spark.createDataFrame([("X", 2020, 3), ("X", 2022, 5), ("Y", 2018, 9)], "k string, y int, n long")
    out = {r.k: r.asDict() for r in spread_years(long_df, "k", "y", ["n"], [2020, 2021, 2022]).collect()}
    assert out == {"X": {"k": "X", "n_2020": 3, "n_2021": 0, "n_2022": 5}}


def test_top_n_keeps_n_per_group_even_for_a_dominant_group(spark):
    rows = [("big", i, float(i)) for i in range(500)] + [("small", 1, 1.0)]
    df = spark.createDataFrame(rows, "g string, id int, v double").repartition(8)
    out = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3).collect()
    got = sorted((r.g, r["rank"], r.id) for r in out)
    assert got == [("big", 1, 499), ("big", 2, 498), ("big", 3, 497), ("small", 1, 1)]


def test_open_transfers_flags_links_names_and_repeats(spark):
    hdr_rows = [
        # open; repeated row must give one output row
        {"transfer_no": 1, "from_location_id": 10001, "to_location_id": 10002, "carrier_id": 200001,
         "transfer_date": T0, "delete_flag": "N", "complete_flag": "N", "shipped_flag": "Y",
         "created_by": "u", "date_created": T0},
        {"transfer_no": 1, "from_location_id": 10001, "to_location_id": 10002, "carrier_id": 200001,
         "transfer_date": T0, "delete_flag": "N", "complete_flag": "N", "shipped_flag": "Y",
         "created_by": "u", "date_created": T0},
        # lower-case 'y' is not 'Y', so still open; unknown carrier gives ''
        {"transfer_no": 2, "from_location_id": 10099, "to_location_id": 10001, "carrier_id": 299999,
         "transfer_date": None, "delete_flag": "y", "complete_flag": "N", "created_by": "u",
         "date_created": T0, "transfer_tracking_no": ""},
        # a null flag is not open
        {"transfer_no": 3, "from_location_id": 10001, "to_location_id": 10002, "delete_flag": None,
         "complete_flag": "N", "created_by": "u", "date_created": T0},
        {"transfer_no": 4, "from_location_id": 10001, "to_location_id": 10002, "delete_flag": "N",
         "complete_flag": "Y", "created_by": "u", "date_created": T0},
        # carrier with a null name gives ''
        {"transfer_no": 5, "from_location_id": 10001, "to_location_id": 10002, "carrier_id": 200002,
         "delete_flag": "N", "complete_flag": "N", "created_by": "u", "date_created": T0},
    ]
    link_rows = [
        {"po_no": 1, "order_number": "9", "line_number": 1},
        {"po_no": 1, "order_number": "10", "line_number": 2},
        {"po_no": 1, "order_number": None, "line_number": 3},
        {"po_no": 2, "order_number": None, "line_number": 1},
    ]
    out = {
        r.transfer_no: r
        for r in transfers.open_transfers(
            table(spark, "transfer_hdr", hdr_rows), table(spark, "transfer_order_link", link_rows),
            table(spark, "address", ADDRESS), WEEKLY,
        ).collect()
    }
    assert sorted(out) == [1, 2, 5]
    assert out[1].order_number == "9"          # greatest as text
    assert out[1].carrier_name == "FASTFREIGHT"
    assert out[1].transfer_tracking_no == "Not available (blank)"
    assert out[1].days_since_transfer == (dt.date(2025, 1, 8) - dt.date(2024, 12, 1)).days
    assert out[1].completed == "N"
    assert out[2].carrier_name == "" and out[2].from_name is None and out[2].order_number is None
    assert out[2].transfer_tracking_no == "" and out[2].days_since_transfer is None
    assert out[5].carrier_name == ""


def test_aged_transfers_drop_unknown_locations_but_detail_keeps_them(spark):
    hdr_rows = [
        {"transfer_no": n, "from_location_id": f, "to_location_id": 10002, "transfer_date": T0,
         "delete_flag": "N", "complete_flag": "N", "shipped_flag": "Y", "created_by": "u",
         "date_created": T0, "received_date": rec}
        for n, f, rec in [(1, 10001, None), (2, 10099, None), (3, 10001, T0)]
    ]
    open_rows = transfers.open_transfers_unsorted(
        table(spark, "transfer_hdr", hdr_rows), table(spark, "transfer_order_link", []),
        table(spark, "address", ADDRESS), WEEKLY,
    )
    assert sorted(r.transfer_no for r in transfers.aged_transfers(open_rows).collect()) == [1, 3]
    assert sorted(r.transfer_no for r in transfers.partial_transfers(open_rows).collect()) == [3]
    detail = {r.transfer_no: r.receipt_state for r in transfers.overdue_transfer_detail(open_rows).collect()}
    assert detail == {1: "in transit", 2: "in transit", 3: "partly received"}


def _stock(spark):
    inv_loc = [
        # item A: the excluded location 10021 carries the highest costs and still sets the peak
        {"item_id": "A", "inv_mast_uid": 1, "location_id": 10001, "qty_on_hand": D(5), "qty_allocated": D(1),
         "qty_backordered": D(0), "primary_supplier_id": 130500, "standard_cost": D(10), "moving_average_cost": D(8),
         "stockable": "N"},
        {"item_id": "A", "inv_mast_uid": 1, "location_id": 10021, "qty_on_hand": D(2), "qty_allocated": D(0),
         "qty_backordered": D(0), "primary_supplier_id": 130500, "standard_cost": D(50), "moving_average_cost": D(40),
         "stockable": "N"},
        # 10018 shares the name HARLOW with sellable 10008, so it is sellable too
        {"item_id": "A", "inv_mast_uid": 1, "location_id": 10018, "qty_on_hand": D(-1), "qty_allocated": D(0),
         "qty_backordered": D(0), "primary_supplier_id": 130500, "standard_cost": D(10), "moving_average_cost": D(8),
         "stockable": None},
        # zero on hand: not a stock row at all
        {"item_id": "A", "inv_mast_uid": 1, "location_id": 10002, "qty_on_hand": D(0), "qty_allocated": D(0),
         "qty_backordered": D(0), "primary_supplier_id": 130500, "standard_cost": D(99), "moving_average_cost": D(99),
         "stockable": "N"},
        # unlabelled location keeps the text 'NULL'; excluded label is dropped
        {"item_id": "B", "inv_mast_uid": 2, "location_id": 10020, "qty_on_hand": D(3), "qty_allocated": D(0),
         "qty_backordered": D(0), "primary_supplier_id": 130101, "standard_cost": D(5), "moving_average_cost": None,
         "stockable": "N"},
        {"item_id": "B", "inv_mast_uid": 2, "location_id": 10016, "qty_on_hand": D(3), "qty_allocated": D(0),
         "qty_backordered": D(0), "primary_supplier_id": 130101, "standard_cost": D(5), "moving_average_cost": D(4),
         "stockable": "N"},
    ]
    inv_mast = [{"inv_mast_uid": 1, "item_id": "A", "item_desc": "Valve ½"}, {"inv_mast_uid": 2, "item_id": "B", "item_desc": "Pipe Ø"}]
    item_supplier = [
        {"inventory_supplier_uid": 1, "supplier_id": 130500, "inv_mast_uid": 1, "supplier_part_no": "P-A"},
        {"inventory_supplier_uid": 2, "supplier_id": 130101, "inv_mast_uid": 2, "supplier_part_no": "RK-CM0808"},
    ]
    return (table(spark, "inv_loc", inv_loc), table(spark, "inv_mast", inv_mast),
            table(spark, "address", ADDRESS), table(spark, "item_supplier", item_supplier))


def test_stock_stages(spark):
    inv_loc, inv_mast, address, item_supplier = _stock(spark)
    base = pricing.stock_cost_base(inv_loc, inv_mast, address, item_supplier, WEEKLY).collect()
    assert [(r.item_id, r.location_id) for r in base] == [("A", 10001), ("A", 10018), ("B", 10016), ("B", 10020)]
    a = base[0]
    assert (a.highest_mac, a.highest_std_cost, a.highest_cost) == (D(40), D(50), D(50))
    assert a.qty_available == D(4)
    b = base[3]
    assert (b.highest_mac, b.highest_cost) == (D(4), D(5))  # MAC peak from 10016; the standard peak is higher
    audit = {(r.item_id, r.location_id): r for r in pricing.stock_price_audit(
        pricing.stock_cost_base_unsorted(inv_loc, inv_mast, address, item_supplier, WEEKLY), address, WEEKLY).collect()}
    assert sorted(audit) == [("A", 10001), ("A", 10018), ("B", 10020)]
    assert audit[("A", 10018)].location_for_stockable == "SELLABLE STOCK"
    assert audit[("A", 10018)].column3 == "SELLABLE STOCK-None"
    assert audit[("A", 10018)].concated is None and audit[("A", 10018)].cc == "N"
    assert audit[("A", 10001)].cc == "Y"
    assert audit[("A", 10001)].offer_price == 50 / 0.9
    assert audit[("B", 10020)].location_name == "NULL" and audit[("B", 10020)].cc == "N"
    assert audit[("B", 10020)].offer_price == 5 / 0.75  # supplier 130101 outranks the RK-CM0808 part rule
    assert audit[("B", 10020)].gm_margin is None


def test_open_returns_text_key_and_multiple_matches(spark):
    hdr = [{"inventory_return_hdr_uid": 1, "location_id": 10001, "return_number": 12345, "supplier_id": 130500,
            "row_status_flag": 702, "date_created": T0}]
    lines = [
        {"inventory_return_hdr_uid": 1, "line_number": 1, "inv_mast_uid": 1, "item_id": "A", "extended_price": D(0),
         "qty_returned": D(3), "qty_vouched": D(1), "unit_price": D("2.5"), "row_status_flag": 702},
        {"inventory_return_hdr_uid": 1, "line_number": 2, "inv_mast_uid": 1, "item_id": "A", "extended_price": None,
         "qty_returned": D(3), "qty_vouched": D(1), "unit_price": D("2.5"), "row_status_flag": 704},
        {"inventory_return_hdr_uid": 1, "line_number": 3, "inv_mast_uid": 1, "item_id": "A", "extended_price": None,
         "qty_returned": D(3), "qty_vouched": D(1), "unit_price": D("1"), "row_status_flag": 702},
        {"inventory_return_hdr_uid": 9, "line_number": 1, "inv_mast_uid": 1, "item_id": "A", "qty_returned": D(1),
         "row_status_flag": 702},
    ]
    stock = [{"item_id": "A", "inv_mast_uid": 1, "location_id": 10001, "moving_average_cost": D("1.005")}]
    unv = [
        {"unvouched_document_no": "12345", "line_number": 1, "extended_cost_home": D(7)},
        {"unvouched_document_no": "12345", "line_number": 1, "extended_cost_home": D(8)},
        {"unvouched_document_no": "0012345", "line_number": 3, "extended_cost_home": D(9)},
        {"unvouched_document_no": "12345 ", "line_number": 3, "extended_cost_home": D(9)},
    ]
    args = (table(spark, "return_hdr", hdr), table(spark, "return_line", lines), table(spark, "address", ADDRESS),
            table(spark, "inv_loc", stock))
    out = returns.open_returns(*args, table(spark, "unvouched", unv), WEEKLY).collect()
    assert sorted((r.line_number, r.unvouch_cost, r.calc_ext_price) for r in out) == [
        (1, D(7), D("2.01")), (1, D(8), D("2.01")), (3, None, D(0))]
    dropped = {r.reason: r.line_count for r in returns.returns_dropped_lines(*args, WEEKLY).collect()}
    assert dropped == {"unknown status": 1, "no header": 1}
    multi = returns.unvouched_multi_match(args[0], args[1], table(spark, "unvouched", unv)).collect()
    assert [(r.return_number, r.line_number, r.match_count, r.cost_total) for r in multi] == [(12345, 1, 2, D(15))]


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (20, 20), (4, 1), (30, 31), (31, 32), (32, 33), (33, 34)]
    vertices = sorted({v for e in edges for v in e})
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    expected = {v: min(g) for g in groups.values() for v in g}
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == expected


def test_branch_scope_and_coverage_include_empty_branches(spark):
    q = table(spark, "quote_lines", [
        {"location_id": 10001, "order_no": 1, "line_no": 1, "customer_id": 1, "customer_name": "c",
         "created_by": "u", "item_id": "i", "order_date": T0},
        {"location_id": 10099, "order_no": 2, "line_no": 1, "customer_id": 1, "customer_name": "c",
         "created_by": "u", "item_id": "i", "order_date": T0},
    ])
    o = table(spark, "order_lines", [])
    cov = {(r.report, r.location_id): (r.prefix, r.n_rows, r.is_empty) for r in sales.branch_coverage(q, o).collect()}
    assert len(cov) == 30
    assert cov[("quotes", 10001)] == ("B01", 1, False)
    assert cov[("quotes", 10015)] == ("B15", 0, True)
    assert cov[("orders", 10001)] == ("B01", 0, True)


def test_ages_at_runs_equals_brute_force_for_even_and_uneven_run_times(spark):
    from branchbook.operators.aging import ages_at_runs

    stamps = [dt.datetime(2024, 12, 1, 9, 0), dt.datetime(2024, 12, 1, 13, 0), dt.datetime(2025, 1, 8, 12, 30),
              dt.datetime(2024, 3, 10, 1, 30), None]
    df = spark.createDataFrame([("L", s, D(1)) for s in stamps], "k string, ts timestamp_ntz, v decimal(19,4)")
    base = dt.datetime(2024, 12, 25, 12)
    for runs in ([base, base + dt.timedelta(days=7), base + dt.timedelta(days=14)],
                 [base, base + dt.timedelta(days=7, hours=3)]):
        rows = ages_at_runs(df.where(F.col("ts").isNotNull()), "ts", runs, ["k"], "v")
        got = sorted(
            (r.as_of, r.age_days, r.v)
            for r in rows.groupBy("as_of", "age_days").agg(F.sum("v").alias("v")).collect()
        )
        expected = defaultdict(Decimal)
        for s in stamps:
            if s is None:
                continue
            for t in runs:
                expected[(t, (t - s) // dt.timedelta(days=1))] += D(1)
        assert got == sorted((t, a, v) for (t, a), v in expected.items())
