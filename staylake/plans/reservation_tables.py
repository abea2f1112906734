"""History and future reservation tables.

History: reservations that arrived between go-live and the run date, plus one
stand-in per outlet folio.  Future: reservations not yet departed plus one
stand-in per open group block, keyed by the run (import) date.  Both are coded
(channel, status, rate type, segment, geography) and joined to the hotel list
and the numeric id map.  The id map grows with the business, so it is joined by
a shuffle on the reservation key; the hotel and unit-group lists are
reference-sized and broadcast by the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.dates import NOT_CANCELLED, as_date, local_date, utc_midnight
from ..operators import blocks as blk
from ..operators import folios
from ..operators.reservations import geo_key_columns, hotel_by_code2, newest_number_per_key

GO_LIVE = "2024-05-01"

# Outlet and block stand-ins have no guest, so these are NULL for them.
GUEST_COLUMNS = ["birth_date", "company_id", "external_code", "unit_name", "modified_on"]

RESERVATION_COLUMNS = [
    "reservation_key", "source_id", "booking_id", "lead_key", "property_id", "code2", "hotel_id",
    "reservation_no", "lead_no", "arrival", "departure", "booked_on", "cancelled_on", "import_date",
    "status", "status_code", "channel_no", "rate_plan", "rate_type", "unit_group", "category_no",
    "bedroom", "unit_type", "segment", "nationality_key", "residence_key", "adults", "children_ages",
    "rooms", "batch_tag", *GUEST_COLUMNS,
]


def _recent(df: DataFrame, as_of, lookback_days: int | None) -> DataFrame:
    if lookback_days is None:
        return df
    cutoff = utc_midnight(F.date_sub(as_date(as_of), lookback_days))
    return df.filter(F.col("modified") >= cutoff)


def _coded(latest: DataFrame, future: bool) -> DataFrame:
    return latest.select(
        F.col("id").alias("source_id"), "booking_id", "property_id", "arrival", "departure",
        "booked_on", F.coalesce("cancelled_on", F.lit(NOT_CANCELLED)).alias("cancelled_on"),
        "status", codes.status_code(F.col("status"), future).alias("status_code"),
        codes.channel_code(F.col("channel")).alias("channel_no"),
        "rate_plan", codes.rate_type(F.col("rate_plan")).alias("rate_type"),
        codes.normalise_unit_group(F.col("unit_group")).alias("unit_group"),
        "unit_type",
        codes.market_segment(F.col("segment_code"), F.col("rate_plan")).alias("segment"),
        *geo_key_columns(), "adults", F.to_json(F.col("children_ages")).alias("children_ages"),
        F.lit(1).alias("rooms"), F.col("guest.birthDate").alias("birth_date"), "company_id", "external_code",
        "unit_name", local_date(F.col("modified_text")).alias("modified_on"),
        *(["import_date"] if "import_date" in latest.columns else []))


def _enrich(df: DataFrame, hotels: DataFrame, unit_groups: DataFrame, id_map: DataFrame,
            category_column: str, as_of, tag: str) -> DataFrame:
    keyed = (df.withColumn("reservation_key", F.concat_ws("-", "property_id", "source_id"))
             .withColumn("lead_key", F.when(F.col("booking_id").isNotNull(),
                                            F.concat_ws("-", "property_id", "booking_id", F.lit("1"))))
             .withColumn("code2", F.right(F.col("property_id"), F.lit(2))))
    groups = unit_groups.groupBy("unit_group").agg(
        F.min(category_column).alias("category_no"),
        F.max(F.when(F.lower("unit_type") == "bedroom", 1).otherwise(0)).alias("bedroom"))
    numbers = newest_number_per_key(id_map)
    lead = numbers.select(F.col("reservation_key").alias("lead_key"), F.col("reservation_no").alias("lead_no"))
    out = (keyed.join(hotel_by_code2(hotels), "code2", "left")
           .join(groups, "unit_group", "left")
           .join(numbers.select("reservation_key", "reservation_no"), "reservation_key", "left")
           .join(lead, "lead_key", "left")
           .withColumn("category_no", F.coalesce("category_no", F.lit(0)))
           .withColumn("bedroom", F.coalesce("bedroom", F.lit(0)))
           .withColumn("import_date", F.col("import_date") if "import_date" in df.columns
                       else as_date(as_of))
           .withColumn("batch_tag", F.concat(F.lit(tag + "_"), F.col("import_date").cast("string"))))
    return out.select(*RESERVATION_COLUMNS)


def history_reservations(latest: DataFrame, folio_feed: DataFrame, hotels: DataFrame,
                         unit_groups: DataFrame, id_map: DataFrame, as_of, go_live=GO_LIVE,
                         lookback_days: int | None = None) -> DataFrame:
    """Arrived reservations plus outlet stand-ins, coded and keyed."""
    as_of_d = as_date(as_of)
    real = (_recent(latest, as_of, lookback_days)
            .filter(~F.col("property_id").isin(*codes.EXCLUDED_PROPERTIES))
            .filter((F.col("arrival") > as_date(go_live)) & (F.col("arrival") < as_of_d)))
    stand_ins = (folios.external_stand_ins(folio_feed)
                 .filter((F.col("arrival") > as_date(go_live)) & (F.col("arrival") < as_of_d))
                 .select(F.col("reservation_id").alias("source_id"), F.lit(None).cast("string").alias("booking_id"),
                         "property_id", "arrival", "departure", "booked_on",
                         F.lit(NOT_CANCELLED).alias("cancelled_on"), "status",
                         codes.status_code(F.col("status")).alias("status_code"),
                         F.lit(None).cast("int").alias("channel_no"), "rate_plan",
                         codes.rate_type(F.col("rate_plan")).alias("rate_type"), "unit_group",
                         F.lit(None).cast("string").alias("unit_type"),
                         codes.market_segment(F.lit(None).cast("string"), F.col("rate_plan")).alias("segment"),
                         F.lit("XX_XXX_XXX").alias("nationality_key"),
                         F.lit("XX_XXX_XXX").alias("residence_key"), "adults",
                         F.lit(None).cast("string").alias("children_ages"), F.lit(1).alias("rooms")))
    rows = _coded(real, future=False).unionByName(stand_ins, allowMissingColumns=True)
    return _enrich(rows, hotels, unit_groups, id_map, "category_no", as_of, "feed_history_reservations")


def _block_segment(plan):
    return (F.when(F.coalesce(plan.ilike("%gr%"), F.lit(False)), F.lit("MICEGR"))
            .when(F.coalesce(plan.ilike("%cr%"), F.lit(False)), F.lit("LEISUREGR")))


def future_reservations(latest: DataFrame, block_feed: DataFrame, hotels: DataFrame,
                        unit_groups: DataFrame, id_map: DataFrame, as_of,
                        lookback_days: int | None = None, import_dates: list | None = None) -> DataFrame:
    """On-the-books snapshot for import date ``as_of``: stays not yet departed
    plus one optional stand-in per block not yet over whose first night has open rooms.

    With ``import_dates``, snapshots as they stood on each of those dates are
    rebuilt from the newest versions instead (reservations booked before the
    date and departing on or after it); blocks are only in today's snapshot.
    """
    live = (_recent(latest, as_of, lookback_days)
            .filter(~F.col("property_id").isin(*codes.EXCLUDED_PROPERTIES)))
    if import_dates is not None:
        arr = F.array(*[as_date(d) for d in import_dates])
        snap = (live.withColumn("import_date", F.explode(arr))
                .filter((F.col("booked_on") < F.col("import_date"))
                        & (F.col("departure") >= F.col("import_date"))))
        rows = _coded(snap, future=True)
        return _enrich(rows, hotels, unit_groups, id_map, "future_category_no", as_of,
                       "feed_future_reservations")
    real = live.filter(F.col("departure") >= as_date(as_of))
    stands = blk.block_stand_ins(block_feed).filter(F.col("departure") >= as_date(as_of)).select(
        F.col("reservation_id").alias("source_id"), F.lit(None).cast("string").alias("booking_id"),
        "property_id", "arrival", "departure", "booked_on", F.lit(NOT_CANCELLED).alias("cancelled_on"),
        F.lit("Optional").alias("status"), F.col("status_code"),
        F.lit(None).cast("int").alias("channel_no"), "rate_plan",
        codes.rate_type(F.col("rate_plan")).alias("rate_type"),
        codes.normalise_unit_group(F.col("unit_group")).alias("unit_group"),
        F.lit(None).cast("string").alias("unit_type"),
        _block_segment(F.col("rate_plan")).alias("segment"),
        F.lit("XX_XXX_XXX").alias("nationality_key"), F.lit("XX_XXX_XXX").alias("residence_key"),
        "adults", F.lit(None).cast("string").alias("children_ages"), "rooms")
    rows = _coded(real, future=True).unionByName(stands, allowMissingColumns=True)
    return _enrich(rows, hotels, unit_groups, id_map, "future_category_no", as_of,
                   "feed_future_reservations")
