"""Declared schemas of the twelve ERP extracts and of two tables that past runs published.

Each extract has a declared column list with Spark types, and a set of
required columns: those some report reads.  A source that lacks a required
column is rejected when the plan is built, naming the table and column;
extra source columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """Schema from ``name type, name type`` text, without needing a session."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


_D = "decimal(19,4)"
_TS = "timestamp_ntz"

DECLARED: dict[str, str] = {
    "address": (
        "id bigint, name string, kind string, mail_city string, mail_state string, "
        "phys_postal_code string, central_phone_number string, delete_flag string"
    ),
    "quote_lines": (
        f"location_id bigint, sales_location string, source_loc_id bigint, source_location string, "
        f"order_date {_TS}, date_booked {_TS}, requested_date {_TS}, customer_id bigint, "
        f"customer_name string, order_no bigint, po_no string, job_name string, will_call string, "
        f"front_counter string, carrier_name string, ship_to_id bigint, ship_to_name string, "
        f"ship2_add1 string, ship2_city string, ship2_state string, ship2_zip string, "
        f"ship2_country string, created_by string, line_no int, item_id string, part_number string, "
        f"item_desc string, extended_desc string, unit_cost {_D}, unit_price {_D}, "
        f"extended_price {_D}, unit_quantity {_D}, qty_ordered {_D}, approved string, "
        f"cancel_flag string, completed string, projected_order string, disposition string, "
        f"qty_allocated {_D}, supplier_id bigint, supplier_name string, salesrep_id string, "
        f"first_name string, last_name string, validation_status string, rma_flag string, "
        f"order_type string, order_source string, lot_bill string, num_lines int, "
        f"total_price {_D}, open_value {_D}, total_estimated_cost {_D}"
    ),
    "order_lines": (
        f"location_id bigint, sales_location string, order_no bigint, line_no int, "
        f"order_date string, requested_date {_TS}, customer_id bigint, customer_name string, "
        f"ship_to_name string, po_no string, job_name string, created_by string, salesrep string, "
        f"item_id string, item_desc string, qty_ordered {_D}, qty_open {_D}, unit_price {_D}, "
        f"open_value {_D}, disposition string, line_note string"
    ),
    "transfer_hdr": (
        f"transfer_no bigint, from_location_id bigint, to_location_id bigint, carrier_id bigint, "
        f"transfer_date {_TS}, shipping_date {_TS}, received_date {_TS}, date_created {_TS}, "
        f"shipped_flag string, created_by string, approved string, complete_flag string, "
        f"delete_flag string, transfer_tracking_no string"
    ),
    "transfer_order_link": (
        "po_no bigint, order_number string, line_number int, po_line_number int, cancel_flag string"
    ),
    "rma_lines": (
        f"order_no bigint, line_no int, item_id string, item_desc string, order_date {_TS}, "
        f"source_location_id bigint, location_id bigint, taker string, "
        f"order_salesrep_last_name string, customer_id bigint, customer_name string, "
        f"unit_size {_D}, unit_of_measure string, qty_ordered {_D}, qty_canceled {_D}, "
        f"unit_price {_D}, open_line_value {_D}, approved string, job_id string, qty_open {_D}, "
        f"location_name string, confirmed_receipt_type string"
    ),
    "return_hdr": (
        f"inventory_return_hdr_uid bigint, buyer_id string, date_created {_TS}, location_id bigint, "
        f"return_number bigint, rma_number string, ship2_name string, supplier_id bigint, "
        f"row_status_flag int"
    ),
    "return_line": (
        f"inventory_return_hdr_uid bigint, line_number int, inv_mast_uid bigint, item_id string, "
        f"extended_price {_D}, qty_picked {_D}, qty_returned {_D}, qty_to_return {_D}, "
        f"qty_vouched {_D}, supplier_part_number string, unit_price {_D}, unit_quantity {_D}, "
        f"row_status_flag int"
    ),
    "unvouched": (
        f"unvouched_document_no string, line_number int, extended_cost_home {_D}, "
        f"supplier_id bigint, currency_id string, vouch_due_date {_TS}"
    ),
    "inv_mast": (
        f"inv_mast_uid bigint, item_id string, item_desc string, extended_desc string, "
        f"default_selling_unit string, product_type string, class_id1 string, delete_flag string, "
        f"date_created {_TS}"
    ),
    "inv_loc": (
        f"item_id string, inv_mast_uid bigint, location_id bigint, qty_on_hand {_D}, "
        f"qty_allocated {_D}, qty_backordered {_D}, primary_supplier_id bigint, "
        f"standard_cost {_D}, moving_average_cost {_D}, stockable string"
    ),
    "item_supplier": (
        f"inventory_supplier_uid bigint, supplier_id bigint, inv_mast_uid bigint, "
        f"supplier_part_no string, cost {_D}, lead_time_days int, delete_flag string"
    ),
    "offer_history": (
        f"as_of {_TS}, item_id string, item_desc string, qty_available {_D}, supplier_name string, "
        f"offer_price double, location_name string"
    ),
    "order_history": (
        f"as_of {_TS}, location_id bigint, prefix string, customer_name string, created_by string, "
        f"order_no bigint, salesrep string, po_no string, job_name string, order_date {_TS}, open_value bigint"
    ),
}

# Columns that some report reads; a source lacking one of them is rejected.
REQUIRED: dict[str, tuple[str, ...]] = {
    "address": ("id", "name"),
    "quote_lines": (
        "location_id", "sales_location", "order_date", "customer_id", "customer_name", "order_no",
        "po_no", "job_name", "created_by", "line_no", "item_id", "qty_ordered", "last_name",
        "open_value",
    ),
    "order_lines": (
        "location_id", "sales_location", "order_no", "line_no", "order_date", "customer_id",
        "customer_name", "po_no", "job_name", "created_by", "salesrep", "open_value",
    ),
    "transfer_hdr": (
        "transfer_no", "from_location_id", "to_location_id", "carrier_id", "transfer_date",
        "shipping_date", "received_date", "date_created", "shipped_flag", "created_by",
        "approved", "complete_flag", "delete_flag", "transfer_tracking_no",
    ),
    "transfer_order_link": ("po_no", "order_number"),
    "rma_lines": tuple(c.split()[0] for c in DECLARED["rma_lines"].split(", ")),
    "return_hdr": tuple(c.split()[0] for c in DECLARED["return_hdr"].split(", ")),
    "return_line": tuple(c.split()[0] for c in DECLARED["return_line"].split(", ")),
    "unvouched": ("unvouched_document_no", "line_number", "extended_cost_home"),
    "inv_mast": ("inv_mast_uid", "item_id", "item_desc"),
    "inv_loc": tuple(c.split()[0] for c in DECLARED["inv_loc"].split(", ")),
    "item_supplier": ("supplier_id", "inv_mast_uid", "supplier_part_no"),
    "offer_history": ("as_of", "item_id", "offer_price"),
    "order_history": ("as_of", "location_id", "customer_name", "order_no", "order_date", "open_value"),
}

# Tables that past weekly runs published; all others come from the ERP database.
HISTORY: tuple[str, ...] = ("offer_history", "order_history")
TABLES: tuple[str, ...] = tuple(t for t in DECLARED if t not in HISTORY)


def declared_schema(table: str) -> T.StructType:
    return _schema(DECLARED[table])


class MissingColumnError(ValueError):
    """A source lacks a column that a report reads."""
