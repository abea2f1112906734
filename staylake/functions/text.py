"""Charge-name cleaning rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import map_lookup

# Room-category codes that appear as charge names, and the room they stand for.
ROOM_CODE_NAMES = {
    "P2C": "Summit Suite",
    "J2C": "Junior Suite",
    "G2D": "Grand Deluxe Double Room",
    "S2C": "Loft Suite",
    "F4C": "Family Room Comfort",
    "E2D": "Double Room Deluxe",
    "C2D": "Double Room Comfort",
    "F3D": "Family Room Superior",
    "F4D": "Family Room Superior",
    "F4E": "Family Room Deluxe",
    "S4E": "Family Suite Sonnenalpe",
    "S4D": "Family Suite Superior",
    "S4C": "Family Suite Comfort",
}

# Words marking charges that are not revenue (tips, deposits), matched
# anywhere in the name ignoring case, so "Antipasti" is caught too.
NON_REVENUE_WORDS = ("tip", "deposit")

# Outlet markers in an owner id and the revenue account they force.
OUTLET_ACCOUNTS = (("-FB2", "102206"), ("-SP2", "106025"))

# Fixed labels for charge names containing these phrases (ignoring case).
KEYWORD_LABELS = (("local tax", "Local Tax"), ("voucher 0", "Voucher 0%"))


def strip_reference_tokens(name: Column) -> Column:
    """Remove every booking-engine token: blank, ``IB``, blank, digits."""
    return F.regexp_replace(name, r" IB [0-9]+", "")


def strip_numeric_suffix(name: Column) -> Column:
    """Drop a trailing six-digit article number (not all zeros) and its separator."""
    last6 = F.substring(name, -6, 6)
    has_suffix = (F.length(name) >= 6) & last6.rlike("^[0-9]{6}$") & (last6 != "000000")
    return F.when(has_suffix, F.trim(F.left(name, F.length(name) - 7))).otherwise(name)


def room_code_name(name: Column) -> Column:
    """Room name for a room-category code used as a charge name (ignoring case)."""
    return F.coalesce(map_lookup(ROOM_CODE_NAMES, F.upper(name)), name)


def is_non_revenue(name: Column) -> Column:
    """True for tip and deposit charges; NULL names are revenue."""
    lowered = F.lower(name)
    hit = F.lit(False)
    for word in NON_REVENUE_WORDS:
        hit = hit | lowered.contains(word)
    return F.coalesce(hit, F.lit(False))


def keyword_label(name: Column) -> Column:
    lowered = F.lower(name)
    out = None
    for phrase, label in KEYWORD_LABELS:
        cond = lowered.contains(phrase)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(name)


def outlet_account(owner_id: Column, account: Column) -> Column:
    """Outlet folios (``-FB2`` / ``-SP2`` in the owner id) get the outlet's account."""
    lowered = F.lower(owner_id)
    out = None
    for marker, acct in OUTLET_ACCOUNTS:
        cond = F.coalesce(lowered.contains(marker.lower()), F.lit(False))
        out = F.when(cond, F.lit(acct)) if out is None else out.when(cond, F.lit(acct))
    return out.otherwise(account)
