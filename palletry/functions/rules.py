"""Named code sets and location groups shared by the reports.

These are the site's business rules, kept as data so that another site can
replace them without touching a report.  Location rules are prefixes of the
(upper-case) location id unless said otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from palletry.functions.codes import col_of, contains_any, starts_any

# Order statuses after which an order needs no more floor work.
CLOSED = ("SHIPPED", "CANCELLED", "PACKED", "LOADED", "S", "PROCESSING", "SHIPPING")
# CLOSED plus orders stuck in error, for the backlog counts.
CLOSED_OR_ERROR = CLOSED + ("ERROR",)

# Stock types: 0 is sellable; a positive type is the pick_id a unit is committed to.
SELLING = 0
HELD_TYPES = (-1, -80, -85)

# Pick faces: the aisles orders are picked from.
PICK_FACE = ("AA", "AB", "AC", "AD")
# Bulk reserve: the SFS building, and the SEVILLE and RIM buildings.
BULK_SFS = ("BS-",)
BULK_OTHER = ("SC-", "SV-", "RB-")
BULK = BULK_SFS + BULK_OTHER
# Staging: stock on its way from bulk to the pick face.
STAGING = ("CP", "OS", "RCV", "RESTOCKER", "CART", "SFS", "REC", "TRANS", "INV", "RIM")

# Carriers treated as expedited.
EXPEDITED_CARRIERS = ("FDE1", "1DAY")

# Order types the replenishment jobs serve.
REPLEN_ORDER_TYPES = ("ECOM", "SM", "EO", "RT", "SALES ORDER", "TRANSFER ORDER")
# Conveyor states of released orders still on the floor.
RELEASED_WCS = ("A", "R", "M", "P", "S", "C")

# Unusable stock locations for shortage checks: prefixes and substrings.
UNUSABLE_PREFIXES = ("LOST", "OUT", "PACKRES", "RTV", "SEVDON", "SHIP", "PICK")
UNUSABLE_PARTS = ("DAM", "PRS")
# Locations whose selling stock cannot be promised to orders: prefixes and substrings.
UNPROMISED_PREFIXES = ("LOST", "OUT", "PACKRES", "RTV", "SEVDON", "SHIP", "PICKCONVEYOR")
UNPROMISED_PARTS = ("DAM", "PRS", "RMA", "PHOTOLAB", "RECSTAGE", "REC-HOLD", "PICKMODIC-STAGE")

# Locations whose held cartons are never shown in the inventory lookups.
BLOCKED_LOCATIONS = (
    "SevilleDamages", "QCSAMPLE-STAGE", "LOSTITMLOC", "FTL01", "INVALIDSTG", "PROBRESSTG", "PROMO1-STG",
)

# Consumer orders: numbers without the sales, vendor-return or transfer prefix.
NON_CONSUMER_PREFIXES = ("SO", "RTV", "TO")


def is_pick_face(loc: str | Column = "location_id") -> Column:
    return starts_any(loc, PICK_FACE)


def is_staging(loc: str | Column = "location_id", digits: bool = False) -> Column:
    """Staging prefixes; with ``digits`` also locations whose first character is 1 to 9 (cart badges)."""
    cond = starts_any(loc, STAGING)
    if digits:
        cond = cond | col_of(loc).rlike("^[1-9]")
    return cond


def is_unusable(loc: str | Column = "location_id") -> Column:
    return starts_any(loc, UNUSABLE_PREFIXES) | contains_any(loc, UNUSABLE_PARTS)


def is_live_line(qty: str = "qty", cancel: str = "cancel_qty", back_order: str = "bo_qty") -> Column:
    """A line still to ship: ordered more than cancelled plus back-ordered."""
    return F.col(qty) > F.coalesce(F.col(cancel), F.lit(0.0)) + F.coalesce(F.col(back_order), F.lit(0.0))


def is_consumer_order(order_number: str | Column = "order_number") -> Column:
    return ~starts_any(order_number, NON_CONSUMER_PREFIXES)
