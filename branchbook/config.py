"""Settings of the weekly reports.

Everything that belongs to one company rather than to the logic lives here:
which locations are branches, the age buckets, the exclusion lists of the
stock offer job and its ordered price rules.  Each report takes a settings
object, so another company (or a test) can pass its own values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The run time used by the weekly job unless the caller names another one.
DEFAULT_AS_OF = dt.datetime(2025, 1, 8, 12, 0, 0)

# Text put in place of a missing tracking number or job name.
NOT_AVAILABLE = "Not available (blank)"


@dataclass(frozen=True)
class Branch:
    location_id: int
    prefix: str


def numbered_branches(first: int, last: int, letter: str = "B") -> tuple[Branch, ...]:
    """Branches ``first..last`` with prefix ``letter`` plus the last two digits of the id."""
    return tuple(Branch(i, f"{letter}{i % 100:02d}") for i in range(first, last + 1))


@dataclass(frozen=True)
class AgeBuckets:
    """Right-closed day buckets: (0, 30], (30, 60], ... and an open last bucket.

    An age of 0 or below, or a missing age, falls in no bucket.
    """

    edges: tuple[int, ...] = (0, 30, 60, 90, 180)
    labels: tuple[str, ...] = ("0-30", "30-60", "60-90", "90-180", "180+")
    # Put an age equal to the first edge (0 by default) in the first bucket.
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges):
            raise ValueError("one label per lower edge is needed")
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError("bucket edges must increase")


@dataclass(frozen=True)
class PriceRule:
    """One rule of the ordered price list.

    ``match_column`` equals one of ``match_values`` (exactly; a null never
    matches).  The price is ``constant`` when given, else
    ``base_column * multiplier / divisor`` in double arithmetic.
    """

    priority: int
    match_column: str | None
    match_values: tuple = ()
    base_column: str | None = "highest_cost"
    multiplier: float = 1.0
    divisor: float = 1.0
    constant: float | None = None


# Ordered price rules of the stock offer list.  Part rules match the supplier's
# part number, supplier rules the item's primary supplier; the two kinds
# interleave, and the first matching rule wins.  The last rule is the default.
DEFAULT_PRICE_RULES: tuple[PriceRule, ...] = (
    PriceRule(1, "supplier_part_number", ("QX-4410-7B",), "highest_mac", multiplier=1.1),
    PriceRule(2, "supplier_part_number", ("HV2290",), None, constant=240.0),
    PriceRule(3, "supplier_part_number", ("770451203",), None, constant=59.0),
    PriceRule(4, "primary_supplier_id", (130101,), divisor=0.75),
    PriceRule(5, "primary_supplier_id", (130102,), divisor=0.85),
    PriceRule(6, "primary_supplier_id", (130103,), divisor=0.87),
    PriceRule(7, "primary_supplier_id", (130104,), divisor=0.87),
    PriceRule(8, "primary_supplier_id", (130105,), divisor=0.87),
    PriceRule(9, "primary_supplier_id", (130106,), divisor=0.87),
    PriceRule(10, "primary_supplier_id", (130107,), divisor=0.87),
    PriceRule(11, "supplier_part_number", ("RK-CM0808",), divisor=0.87),
    PriceRule(12, "primary_supplier_id", (130108,), divisor=0.87),
    PriceRule(13, "primary_supplier_id", (130109,), divisor=0.84),
    PriceRule(14, None, (), divisor=0.9),
)


@dataclass(frozen=True)
class StockOfferSettings:
    # Suppliers, locations and items whose stock is never offered.
    excluded_suppliers: tuple[int, ...] = tuple(range(130001, 130030)) + (130109,)
    excluded_locations: tuple[int, ...] = (10021, 10022)
    excluded_items: tuple[str, ...] = ("XH-OBSOLETE-4009",)
    # Locations that get their address name as label; others get ``unlabelled``.
    labelled_locations: tuple[int, ...] = tuple(range(10001, 10020))
    unlabelled: str = "NULL"
    # Locations whose names make a row sellable stock.
    sellable_locations: tuple[int, ...] = tuple(range(10001, 10013))
    sellable_label: str = "SELLABLE STOCK"
    not_sellable_label: str = "NO"
    # Location label dropped from the audit stage.
    excluded_labels: tuple[str, ...] = ("PINEHURST LANDING",)
    margin_threshold: float = 10.0
    price_rules: tuple[PriceRule, ...] = DEFAULT_PRICE_RULES


@dataclass(frozen=True)
class ReportSettings:
    as_of: dt.datetime = DEFAULT_AS_OF
    branches: tuple[Branch, ...] = field(default_factory=lambda: numbered_branches(10001, 10015))
    buckets: AgeBuckets = AgeBuckets()
    # Transfers shipped at least this many days ago count as overdue.
    min_transfer_days: int = 7
    # Return line statuses that mean the line has left (shipped, vouched, cancelled).
    closed_return_statuses: tuple[int, ...] = (974, 975, 976)
    # Descriptions of the return status codes.
    return_status_names: tuple[tuple[int, str], ...] = (
        (702, "Open"),
        (974, "Shipped"),
        (975, "Vouched"),
        (976, "Canceled"),
    )
    crosstab_years: tuple[int, ...] = tuple(range(2019, 2026))
    stock: StockOfferSettings = StockOfferSettings()

    def with_as_of(self, as_of: dt.datetime) -> "ReportSettings":
        from dataclasses import replace

        return replace(self, as_of=as_of)


WEEKLY = ReportSettings()
