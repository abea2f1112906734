"""Code maps and classification rules as Column expressions.

All rules run inside the JVM (map lookups and ``when`` chains), so they stay in
whole-stage code generation.  Maps are looked up with ``try_element_at`` so an
unknown code gives NULL under ANSI mode instead of an error.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales channel, compared lower-cased, to the central system's channel number.
CHANNEL_CODES = {
    "direct": 145,
    "ibe": 2,
    "bookingcom": 144,
    "channelmanager": 141,
    "expedia": 143,
    "hrs": 142,
    "homelike": 8,
    "altovita": 8,
    "desvu": 8,
}

# Reservation status, compared lower-cased, to the status number of the
# history table.  The future table also counts ``confirmed`` as live (0).
HISTORY_STATUS_CODES = {"checkedout": 0, "inhouse": 0, "canceled": 2, "noshow": 3}
FUTURE_STATUS_CODES = {**HISTORY_STATUS_CODES, "confirmed": 0}

# Rate plan code, compared exactly, to the rate type: 1 complimentary,
# 2 zero rate, 4 house use; every other plan is 0 (paying).
RATE_TYPES = {
    "COMPLIMENTARY": 1,
    "COMP": 1,
    "COMP City": 1,
    "COMP HB": 1,
    "COMP_HB": 1,
    "ZERO": 2,
    "HOUSE": 4,
}

# Unit-group codes whose last letter is a variant marker and is dropped.
UNIT_GROUP_VARIANTS = ("PBL", "PGO", "PDI")

# Block status, compared lower-cased, to the status number of a per-night
# block stand-in: tentative blocks are optional (4), definite ones live (0).
BLOCK_STATUS_CODES = {"tentative": 4, "definite": 0}

# Properties whose reservations are not loaded (other systems or closed).
EXCLUDED_PROPERTIES = ("BER", "LND", "MUC", "PAR", "VIE", "FKP")

# Hotels kept out of the published history tables.
UNPUBLISHED_HOTELS = (49, 19)

# Hotels whose recent future rows from the legacy system are purged once the
# new feed has delivered an import.
LEGACY_FEED_HOTELS = (50, 26, 27, 13, 33, 28, 15, 10, 11, 52, 20, 19)

# Status numbers of reservations that do not occupy a room.
CANCELLED_CODE = 2
NO_SHOW_CODE = 3
OPTIONAL_CODE = 4


def map_lookup(mapping: dict, key: Column) -> Column:
    """Value of ``key`` in a literal map; NULL for unknown or NULL keys."""
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(literal, key)


def channel_code(channel: Column) -> Column:
    """Numeric sales channel; case of the input never matters, blanks do."""
    return map_lookup(CHANNEL_CODES, F.lower(channel)).cast("int")


def status_code(status: Column, future: bool = False) -> Column:
    """Numeric status; ``confirmed`` is NULL in history and 0 in the future table."""
    mapping = FUTURE_STATUS_CODES if future else HISTORY_STATUS_CODES
    return map_lookup(mapping, F.lower(status)).cast("int")


def rate_type(rate_plan: Column) -> Column:
    """Rate type from the exact rate plan code; unknown plans are paying (0)."""
    return F.coalesce(map_lookup(RATE_TYPES, rate_plan), F.lit(0)).cast("int")


def normalise_unit_group(code: Column) -> Column:
    """Drop the variant letter of the listed unit groups (case-sensitive)."""
    return F.when(code.isin(*UNIT_GROUP_VARIANTS), F.substring(code, 1, 2)).otherwise(code)


def market_segment(segment: Column, rate_plan: Column) -> Column:
    """Market segment with group and corporate-group plans recoded.

    Missing or empty segments are individual.  An individual segment becomes
    ``MICEGR`` for plans containing ``GR`` and ``LEISUREGR`` for plans
    containing ``CR`` (both ignoring case); other segments keep their text.
    """
    base = F.when(segment.isNull() | (segment == ""), F.lit("INDIVIDUAL")).otherwise(segment)
    individual = F.lower(base) == "individual"
    return (F.when(individual & F.coalesce(rate_plan.ilike("%gr%"), F.lit(False)), F.lit("MICEGR"))
            .when(individual & F.coalesce(rate_plan.ilike("%cr%"), F.lit(False)), F.lit("LEISUREGR"))
            .otherwise(base))


def block_status_code(status: Column) -> Column:
    return map_lookup(BLOCK_STATUS_CODES, F.lower(status)).cast("int")


def is_live(status: Column) -> Column:
    """In-house or checked out, ignoring case: the stay really happened."""
    return F.coalesce(F.lower(status).isin("inhouse", "checkedout"), F.lit(False))


def is_cancelled(status: Column) -> Column:
    """Cancelled or not shown up, ignoring case."""
    return F.coalesce(F.lower(status).isin("canceled", "noshow"), F.lit(False))


def pricing_route(status: Column) -> Column:
    """Where a reservation's revenue comes from: its time slices or its folios."""
    s = F.lower(status)
    return (F.when(s.isin("confirmed", "canceled", "noshow"), F.lit("slices"))
            .when(s.isin("inhouse", "checkedout"), F.lit("folios")))
