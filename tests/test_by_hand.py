"""Reports on a few rows made up for the tests, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchbook.plans import fulfilment, history, pricing, returns, sales
from branchbook.sources.loader import conform
from branchbook.sources.schemas import declared_schema

DAYS = {  # order date -> bucket against the run time 2025-01-08 12:00
    "2025-01-08 00:00:00": None, "2025-01-07 12:00:01": None, "2025-01-07 12:00:00": "0-30",
    "2024-12-09 12:00:00.000": "0-30", "2024-12-08 12:00:00": "30-60", "2024-12-08 12:00:00\n": None,
    "2024-02-30 00:00:00": None, "N/A": None, None: None, "1900-01-01 00:00:00.000": "180+",
}


def table(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    schema = declared_schema(name)
    full = [tuple(row.get(f.name) for f in schema) for row in rows]
    return spark.createDataFrame(full, schema)


def test_order_aging(spark):
    place = {"location_id": 10001, "sales_location": "A"}
    rows = [place | {"order_date": day, "open_value": Decimal("1.25")} for day in DAYS]
    rows += [rows[2], place | {"sales_location": None, "order_date": "2024-12-20 00:00:00", "open_value": Decimal(9)}]
    rows += [place | {"location_id": 10099, "order_date": "2024-12-20 00:00:00", "open_value": Decimal(9)}]
    rows += [place | {"sales_location": "B", "order_date": "2024-12-20 00:00:00", "open_value": Decimal(v)} for v in ("2.5", "1")]
    found = [tuple(r) for r in sales.order_aging(table(spark, "order_lines", rows)).collect()]
    # Three lines of 1.25 make 3.75; 3.5 is a half unit and goes to the even 4.
    assert found == [("A", "0-30", 1, 4), ("A", "30-60", 2, 1), ("A", "180+", 5, 1), ("B", "0-30", 1, 4)]


def test_quote_aging_and_summary(spark):
    line = {
        "location_id": 10002, "sales_location": "A", "customer_name": "C", "created_by": "T", "last_name": "L", "order_no": 1,
        "po_no": "P", "job_name": "J", "item_id": "I", "order_date": dt.datetime(2024, 12, 8), "open_value": Decimal("0.5"),
    }
    rows = [line, line, line | {"po_no": None}, line | {"open_value": None}, line | {"order_date": dt.datetime(2025, 1, 1)}]
    quotes = table(spark, "quote_lines", rows)
    assert [tuple(r) for r in sales.quote_aging(quotes).collect()] == [("A", "0-30", 1, 0), ("A", "30-60", 2, 2)]
    found = {(r.month, r.year): r.open_value for r in sales.quote_summary(quotes).collect()}
    assert found == {(12, 2024): Decimal("1.0"), (1, 2025): Decimal("0.5")}  # the line without a PO drops out


def test_orders_by_taker_and_customer(spark):
    line = {
        "location_id": 10003, "customer_name": "C", "created_by": "T", "order_no": 5, "salesrep": "S", "po_no": "P",
        "order_date": "2025-01-01 00:00:00", "open_value": Decimal("0.75"),
    }
    rows = [line, line, line | {"order_no": 6, "open_value": Decimal("1.00")}, line | {"order_date": "bad"}, line | {"created_by": None}]
    orders = table(spark, "order_lines", rows)
    takers = [(r.created_by, r.job_name, r.open_value) for r in sales.orders_by_taker(orders).collect()]
    assert len(takers) == 1 and takers[0][0] == "T" and takers[0][2] == 3  # 3.25
    customers = {r.order_no: r.open_value for r in sales.orders_by_customer(orders).collect()}
    assert customers == {5: 2, 6: 1}  # 1.50 goes to the even 2


def test_small_money_products_are_exact(spark):
    stock = {"item_id": "I", "inv_mast_uid": 1, "location_id": 10001, "qty_on_hand": Decimal("0.0001"), "moving_average_cost": Decimal("0.0001")}
    address = table(spark, "address", [{"id": 10001, "name": "A"}])
    value = pricing.stock_value_by_location(table(spark, "inv_loc", [stock]), address).first()
    assert value.on_hand_value == Decimal("0.00000001")
    header = {"inventory_return_hdr_uid": 1, "location_id": 10001, "return_number": 7, "row_status_flag": 702}
    line = {
        "inventory_return_hdr_uid": 1, "inv_mast_uid": 1, "line_number": 1, "extended_price": Decimal(0), "row_status_flag": 702,
        "qty_returned": Decimal("0.0005"), "qty_vouched": Decimal(0),
    }
    stock |= {"moving_average_cost": Decimal("9.9999")}
    found = returns.qualifying_return_lines(
        table(spark, "return_hdr", [header]), table(spark, "return_line", [line]), address, table(spark, "inv_loc", [stock])
    ).first()
    assert found.calc_ext_price == Decimal("0.00")


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_instants_become_the_same_clock_time_in_every_session(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    orders = table(spark, "quote_lines", [{"order_no": 1}])
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        instant = F.timestamp_micros(F.lit(1_735_696_800_123_456))
        read = conform(orders.withColumn("order_date", instant), "quote_lines").select("order_date").first()
        early = conform(orders.withColumn("order_date", F.timestamp_micros(F.lit(-1))), "quote_lines").select("order_date").first()
        berlin = conform(orders.withColumn("order_date", instant), "quote_lines", "Europe/Berlin").select("order_date").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert read.order_date == dt.datetime(2025, 1, 1, 2, 0, 0, 123_456)
    assert early.order_date == dt.datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert berlin.order_date == dt.datetime(2025, 1, 1, 3, 0, 0, 123_456)


def test_fill_plan_and_transfers(spark):
    want = [(1, "2025-01-02 00:00:00", 10, 5), (2, "2025-01-01 00:00:00", 10, 4), (3, "bad", 10, 2), (4, "2025-01-01 00:00:00", 20, 6)]
    lines = [{"order_no": o, "line_no": 1, "order_date": d, "location_id": p, "item_id": "I", "qty_open": Decimal(q)} for o, d, p, q in want]
    have = [(10, 7), (20, 0), (30, 5), (40, 9), (50, None)]
    stock = [
        {"item_id": "I", "location_id": p, "qty_on_hand": None if q is None else Decimal(q), "qty_allocated": Decimal(0), "qty_backordered": Decimal(0)}
        for p, q in have
    ]
    orders, stock = table(spark, "order_lines", [*lines, lines[0]]), table(spark, "inv_loc", stock)
    filled = {r.order_no: (int(r.qty_filled), int(r.qty_short)) for r in fulfilment.order_fill_plan(orders, stock).collect()}
    assert filled == {2: (4, 0), 1: (3, 2), 3: (0, 2), 4: (0, 6)}
    # 20 lacks 6 and 10 lacks 4; 40 spares 9 and 30 spares 5.
    moved = {(r.from_location_id, r.to_location_id): int(r.quantity) for r in fulfilment.transfer_proposal(orders, stock).collect()}
    assert moved == {(40, 20): 6, (40, 10): 3, (30, 10): 1}


def test_order_book_bridge(spark):
    runs = [dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 8, 12)]
    rows = [(0, 1, 10), (0, 2, 20), (0, 3, 5), (1, 1, 15), (1, 2, 12), (1, 4, 7)]
    book = table(spark, "order_history", [{"as_of": runs[r], "location_id": 1, "order_no": o, "open_value": v} for r, o, v in rows])
    assert [tuple(r) for r in history.order_book_bridge(book).collect()] == [(runs[1], 1, 35, 7, 5, -8, -5, 34, 1, 1)]
