"""Declared schemas of the feeds and reference lists.

Feeds are read with these schemas rather than inferred ones, so a missing
optional field becomes NULL instead of changing the table's shape, and Parquet
scans read only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(18, 8)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AMOUNTS = _s(("netAmount", MONEY), ("grossAmount", MONEY))
CODE = _s(("code", StringType()))
ID = _s(("id", StringType()))

INCLUDED_SERVICE = _s(
    ("service", _s(("code", StringType()), ("name", StringType()))),
    ("amount", AMOUNTS),
)

RESERVATION_SLICE = _s(
    ("serviceDate", DateType()),
    ("unitGroup", CODE),
    ("baseAmount", AMOUNTS),
    ("includedServices", ArrayType(INCLUDED_SERVICE)),
)

RESERVATIONS = _s(
    ("id", StringType()),
    ("bookingId", StringType()),
    ("status", StringType()),
    ("channelCode", StringType()),
    ("externalCode", StringType()),
    ("arrival", StringType()),
    ("departure", StringType()),
    ("created", StringType()),
    ("modified", StringType()),
    ("cancellationTime", StringType()),
    ("adults", IntegerType()),
    ("childrenAges", ArrayType(IntegerType())),
    ("property", ID),
    ("ratePlan", CODE),
    ("unitGroup", _s(("code", StringType()), ("type", StringType()))),
    ("unit", _s(("name", StringType()))),
    ("marketSegment", CODE),
    ("company", ID),
    ("primaryGuest", _s(
        ("birthDate", DateType()),
        ("nationalityCountryCode", StringType()),
        ("address", _s(("postalCode", StringType()), ("city", StringType()))),
    )),
    ("timeSlices", ArrayType(RESERVATION_SLICE)),
    ("totalGrossAmount", _s(("amount", MONEY))),
)

CHARGE = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("serviceDate", StringType()),
    ("amount", AMOUNTS),
    ("movedReason", StringType()),
    ("routedTo", StringType()),
)

FOLIOS = _s(
    ("id", StringType()),
    ("kind", StringType()),
    ("created", StringType()),
    ("updated", StringType()),
    ("charges", ArrayType(CHARGE)),
)

BLOCK_SLICE = _s(
    ("from", StringType()),
    ("blockedUnits", IntegerType()),
    ("pickedUnits", IntegerType()),
    ("baseAmount", AMOUNTS),
    ("totalGrossAmount", _s(("amount", MONEY))),
)

GROUP_BLOCKS = _s(
    ("id", StringType()),
    ("status", StringType()),
    ("created", StringType()),
    ("modified", StringType()),
    ("from", StringType()),
    ("to", StringType()),
    ("property", ID),
    ("unitGroup", CODE),
    ("ratePlan", CODE),
    ("timeSlices", ArrayType(BLOCK_SLICE)),
)

POS_TRANSACTIONS = _s(
    ("transaction_id", LongType()),
    ("pos_id", StringType()),
    ("sold_at", TimestampNTZType()),
    ("net", MONEY),
    ("payment_type", IntegerType()),
)

RESERVATION_IDS = _s(
    ("reservation_no", LongType()),
    ("reservation_key", StringType()),
    ("external_ref", StringType()),
)

HOTELS = _s(
    ("hotel_id", IntegerType()),
    ("property_id", StringType()),
    ("code2", StringType()),
    ("name", StringType()),
    ("capacity", IntegerType()),
    ("currency", StringType()),
    ("pos_id", StringType()),
    ("pos_launch", DateType()),
)

FX_RATES = _s(
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("currency", StringType()),
    ("rate", MONEY),
)

UNIT_GROUPS = _s(
    ("unit_group", StringType()),
    ("unit_type", StringType()),
    ("category_no", IntegerType()),
    ("future_category_no", IntegerType()),
)

CHILD_BANDS = _s(
    ("age", IntegerType()),
    ("hotel_id", IntegerType()),
    ("history_band", StringType()),
    ("future_band", StringType()),
)

SERVICE_NAMES = _s(
    ("priority", IntegerType()),
    ("pattern", StringType()),
    ("account", StringType()),
)

REVENUE_ACCOUNTS = _s(
    ("account", StringType()),
    ("department", StringType()),
    ("short_form", BooleanType()),
)

MAINTENANCE_COUNTS = _s(
    ("property_id", StringType()),
    ("date", DateType()),
    ("kind", StringType()),
    ("count", IntegerType()),
    ("fetched_at", TimestampNTZType()),
)

EXTRA_SERVICES = _s(
    ("reservation_id", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("services", ArrayType(_s(
        ("service", _s(("code", StringType()), ("name", StringType()))),
        ("dates", ArrayType(_s(("serviceDate", DateType()), ("amount", AMOUNTS))))))),
)

PUBLISHED_FUTURE = _s(
    ("batch_tag", StringType()),
    ("import_date", DateType()),
    ("hotel_id", IntegerType()),
    ("reservation_no", LongType()),
    ("date", DateType()),
    ("room_nights", IntegerType()),
    ("room_net", MONEY),
)

SCHEMAS: dict[str, StructType] = {
    "reservations": RESERVATIONS,
    "folios": FOLIOS,
    "group_blocks": GROUP_BLOCKS,
    "pos_transactions": POS_TRANSACTIONS,
    "reservation_ids": RESERVATION_IDS,
    "hotels": HOTELS,
    "fx_rates": FX_RATES,
    "unit_groups": UNIT_GROUPS,
    "child_bands": CHILD_BANDS,
    "service_names": SERVICE_NAMES,
    "revenue_accounts": REVENUE_ACCOUNTS,
    "maintenance_counts": MAINTENANCE_COUNTS,
    "extra_services": EXTRA_SERVICES,
    "published_future": PUBLISHED_FUTURE,
}

# Feeds grow with the business; reference lists keep a fixed size.
FEEDS = ("reservations", "folios", "group_blocks", "pos_transactions", "reservation_ids", "extra_services",
         "published_future")
REFERENCE_LISTS = ("hotels", "fx_rates", "unit_groups", "child_bands", "service_names",
                   "revenue_accounts", "maintenance_counts")
