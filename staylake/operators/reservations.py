"""Reservation documents: newest versions, flat attributes, scopes and codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.dates import NOT_CANCELLED, as_date, instant, local_date, utc_midnight
from .lookups import min_per_key
from .versions import newest_by_instant

LATEST_COLUMNS = ["id", "booking_id", "property_id", "status", "arrival", "departure",
                  "booked_on", "cancelled_on", "modified", "adults", "children", "unit_group",
                  "rate_plan", "channel", "nights"]


def latest_versions(raw: DataFrame) -> DataFrame:
    """Newest version of every reservation id (latest ``modified`` instant)."""
    return newest_by_instant(raw, "id", "modified")


def with_flat_attributes(res: DataFrame, *carry: str) -> DataFrame:
    """Add the flat reservation attributes next to the nested document fields.

    Columns named in ``carry`` are kept as they are.

    Dates are the calendar dates written in the text (the hotel's own offset);
    ``modified`` becomes a UTC instant; ``nights`` may be negative for stays
    that depart before they arrive.
    """
    arrival = local_date(F.col("arrival"))
    departure = local_date(F.col("departure"))
    return res.select(
        F.col("id"),
        F.col("bookingId").alias("booking_id"),
        F.col("property.id").alias("property_id"),
        F.col("status"),
        arrival.alias("arrival"),
        departure.alias("departure"),
        local_date(F.col("created")).alias("booked_on"),
        local_date(F.col("cancellationTime")).alias("cancelled_on"),
        instant(F.col("modified")).alias("modified"),
        F.col("adults"),
        F.when(F.col("childrenAges").isNull(), F.lit(0))
        .otherwise(F.size(F.col("childrenAges"))).alias("children"),
        F.col("unitGroup.code").alias("unit_group"),
        F.col("ratePlan.code").alias("rate_plan"),
        F.col("channelCode").alias("channel"),
        F.datediff(departure, arrival).alias("nights"),
        # Nested fields and raw text kept for later steps.
        F.col("unitGroup.type").alias("unit_type"),
        F.col("marketSegment.code").alias("segment_code"),
        F.col("modified").alias("modified_text"),
        F.col("childrenAges").alias("children_ages"),
        F.col("primaryGuest").alias("guest"),
        F.col("timeSlices").alias("slices"),
        F.col("totalGrossAmount.amount").alias("total_gross"),
        F.col("unit.name").alias("unit_name"),
        F.col("company.id").alias("company_id"),
        F.col("externalCode").alias("external_code"),
        *carry,
    )


def latest_reservations(raw: DataFrame) -> DataFrame:
    """Newest version per id with flat attributes (nested fields kept)."""
    return with_flat_attributes(latest_versions(raw))


def business_dates(latest: DataFrame) -> DataFrame:
    """Business dates with the never-cancelled sentinel."""
    return latest.select(
        "id", "booked_on", "arrival", "departure",
        local_date(F.col("modified_text")).alias("modified_on"),
        F.coalesce(F.col("cancelled_on"), as_date(NOT_CANCELLED)).alias("cancelled_on"),
    )


def scopes(latest: DataFrame, as_of, go_live="2024-05-01", lookback_days: int | None = 3) -> DataFrame:
    """Which run a reservation belongs to and where its revenue comes from.

    ``recent``: modified at or after midnight UTC of ``as_of - lookback_days``.
    ``history``: arrived strictly between go-live and ``as_of``.
    ``future``: departs on or after ``as_of`` (an in-house stay is in both).
    """
    as_of_d = as_date(as_of)
    if lookback_days is None:
        recent = F.lit(True)
    else:
        cutoff = utc_midnight(F.date_sub(as_of_d, lookback_days))
        recent = F.coalesce(F.col("modified") >= cutoff, F.lit(False))
    return latest.select(
        "id",
        recent.alias("recent"),
        F.coalesce((F.col("arrival") > as_date(go_live)) & (F.col("arrival") < as_of_d),
                   F.lit(False)).alias("history"),
        F.coalesce(F.col("departure") >= as_of_d, F.lit(False)).alias("future"),
        codes.pricing_route(F.col("status")).alias("route"),
    )


def geo_key_columns() -> tuple[Column, Column]:
    """Nationality and residence keys; both use the nationality country."""
    cc = F.coalesce(F.col("guest.nationalityCountryCode"), F.lit("XX"))
    postcode = F.coalesce(F.col("guest.address.postalCode"), F.lit("XXX"))
    city = F.coalesce(F.col("guest.address.city"), F.lit("XXX"))
    return (F.concat(cc, F.lit("_XXX_XXX")).alias("nationality_key"),
            F.concat_ws("_", cc, postcode, city).alias("residence_key"))


def geo_keys(latest: DataFrame) -> DataFrame:
    return latest.select("id", *geo_key_columns())


def unit_group_codes(latest: DataFrame, unit_groups: DataFrame,
                     category_column: str = "category_no") -> DataFrame:
    """Normalised unit group, its category number and the bedroom flag."""
    dim = unit_groups.groupBy("unit_group").agg(
        F.min(category_column).alias("category_no"),
        F.max(F.when(F.lower("unit_type") == "bedroom", 1).otherwise(0)).alias("bedroom"),
    )
    norm = latest.withColumn("unit_group_norm", codes.normalise_unit_group(F.col("unit_group")))
    return (norm.join(dim, norm.unit_group_norm == dim.unit_group, "left")
            .select(norm["*"], dim.category_no, F.coalesce(dim.bedroom, F.lit(0)).alias("bedroom")))


def hotel_by_code2(hotels: DataFrame) -> DataFrame:
    return min_per_key(hotels, "code2", "hotel_id")


def identity_keys(latest: DataFrame, id_map: DataFrame, hotels: DataFrame) -> DataFrame:
    """Reservation key, lead key, hotel code, hotel id and mapped numeric ids."""
    keyed = latest.select(
        "id",
        F.concat(F.col("property_id"), F.lit("-"), F.col("id")).alias("reservation_key"),
        F.concat(F.col("property_id"), F.lit("-"), F.col("booking_id"), F.lit("-1")).alias("lead_key"),
        F.right(F.col("property_id"), F.lit(2)).alias("code2"),
    )
    by_code = hotel_by_code2(hotels)
    numbers = newest_number_per_key(id_map)
    lead = numbers.select(F.col("reservation_key").alias("lead_key"),
                          F.col("reservation_no").alias("lead_no"))
    return (keyed.join(by_code, "code2", "left")
            .join(numbers.select("reservation_key", "reservation_no"), "reservation_key", "left")
            .join(lead, "lead_key", "left")
            .select("id", "reservation_key", "lead_key", "code2", "hotel_id", "reservation_no",
                    "lead_no"))


def newest_number_per_key(id_map: DataFrame) -> DataFrame:
    """One numeric id per reservation key: the largest (newest) number wins."""
    return (id_map.groupBy("reservation_key")
            .agg(F.max_by(F.struct("reservation_no", "external_ref"), "reservation_no").alias("w"))
            .select("reservation_key", "w.reservation_no", "w.external_ref"))


def backfill_selection(latest: DataFrame, field: str = "arrival", start="2024-05-01",
                       end="2024-06-01") -> DataFrame:
    """Reservations whose arrival, departure or modification date is in [start, end)."""
    if field == "modified":
        day = local_date(F.col("modified_text"))
    elif field in ("arrival", "departure"):
        day = F.col(field)
    else:
        raise ValueError(f"unknown backfill field {field!r}")
    return (latest.select("id", day.alias("day"))
            .filter((F.col("day") >= as_date(start)) & (F.col("day") < as_date(end))))
