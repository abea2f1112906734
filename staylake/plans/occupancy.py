"""Daily occupancy and availability per hotel.

Stay days are generated per reservation (no shuffle), then one aggregation
per property and day produces every measure at once with conditional sums.
Hotel and maintenance lists are reference-sized and joined to the small
per-day result, never to the stay days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import is_live, rate_type
from ..functions.dates import days_in_month, month_start
from ..operators.children import BANDS, with_child_flags
from ..operators.lookups import min_per_key
from ..operators.reservations import unit_group_codes
from ..operators.stays import expand_stay_days

MAINTENANCE_KINDS = {"OutOfService": "out_of_service", "OutOfOrder": "out_of_order",
                     "OutOfInventory": "out_of_inventory"}


def stay_days(latest: DataFrame, unit_groups: DataFrame) -> DataFrame:
    """One row per reservation and day from arrival through departure."""
    return expand_stay_days(unit_group_codes(latest, unit_groups))


def _live_stay_days(latest: DataFrame, unit_groups: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stay days of reservations never cancelled, with the flags the measures need."""
    days = stay_days(latest.filter(F.col("cancelled_on").isNull()), unit_groups)
    return days.select(
        "id", "property_id", "date", "day_role", "room_night", "adults", *carry,
        is_live(F.col("status")).alias("live"),
        (F.lower("status") == "noshow").alias("no_show"),
        rate_type(F.col("rate_plan")).alias("rate_type"),
        F.coalesce(F.lower("unit_type") == "bedroom", F.lit(False)).alias("api_bedroom"))


def _occupancy_measures(days: DataFrame, extra: list | None = None) -> DataFrame:
    live = F.col("live")
    in_house = live & F.col("day_role").isin(1, 2)

    def total(cond, value):
        return F.sum(F.when(cond, value).otherwise(0)).cast("long")

    measures = [
        total(live, F.col("room_night")).alias("rooms_occupied"),
        F.count_if(live & (F.col("day_role") == 1)).alias("arrivals"),
        F.count_if(live & (F.col("day_role") == 3)).alias("departures"),
        total(in_house & F.col("api_bedroom"), F.col("adults")).alias("persons"),
        total(live & (F.col("rate_type") == 1), F.col("room_night")).alias("complimentary_rooms"),
        total(live & (F.col("rate_type") == 4), F.col("room_night")).alias("house_use_rooms"),
        total(F.col("no_show") & (F.col("day_role") == 1), F.col("room_night")).alias("no_show_rooms"),
    ]
    return days.groupBy("property_id", "date").agg(*(measures + (extra or [])))


def daily_occupancy(latest: DataFrame, unit_groups: DataFrame) -> DataFrame:
    """Rooms occupied, arrivals, departures, persons, complimentary, house-use
    and no-show rooms per property and day."""
    return _occupancy_measures(_live_stay_days(latest, unit_groups))


def maintenance_daily(counts: DataFrame) -> DataFrame:
    """Maintenance counts per property and date, one column per kind.

    For each property, date and kind the latest run (``fetched_at``) wins; a
    kind without a run that day is 0.
    """
    # One aggregation: per kind, the count of the latest run of that kind
    # (rows of other kinds have no ordering value and are skipped).
    def latest(kind):
        of_kind = F.col("kind") == kind
        return F.max_by(F.when(of_kind, F.col("count")), F.when(of_kind, F.col("fetched_at")))

    return counts.groupBy("property_id", "date").agg(
        *[F.coalesce(latest(kind), F.lit(0)).cast("int").alias(col) for kind, col in MAINTENANCE_KINDS.items()])


def _capacity(hotels: DataFrame) -> DataFrame:
    return min_per_key(hotels, "property_id", "hotel_id", "capacity", "code2")


def rooms_available(occupancy: DataFrame, hotels: DataFrame, maintenance: DataFrame,
                    subtract_once: bool = False) -> DataFrame:
    """Rooms left to sell: capacity minus out-of-service, complimentary,
    house-use and occupied rooms.  Complimentary and house-use rooms are also
    part of the occupied rooms, so by default they are subtracted twice, as
    the established figures do; ``subtract_once`` counts them once."""
    oos = maintenance.select("property_id", "date", "out_of_service")
    joined = (occupancy.join(_capacity(hotels).select("property_id", "capacity"), "property_id", "left")
              .join(oos, ["property_id", "date"], "left")
              .withColumn("out_of_service", F.coalesce(F.col("out_of_service"), F.lit(0))))
    available = F.col("capacity").cast("long") - F.col("out_of_service") - F.col("rooms_occupied")
    if not subtract_once:
        available = available - F.col("complimentary_rooms") - F.col("house_use_rooms")
    return joined.withColumn("available", available.cast("long"))


def house_status(latest: DataFrame, unit_groups: DataFrame, hotels: DataFrame,
                 counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Full daily house status per hotel: occupancy, children in house, house
    use, maintenance and rooms available, ordered by hotel and date."""
    # Flags join the reservations before expansion, so stay days go straight
    # into the partial aggregation without crossing the network.
    flagged = with_child_flags(latest, groups)
    days = _live_stay_days(flagged, unit_groups, tuple(f"flag_{b}" for b in BANDS))
    in_house = F.col("live") & F.col("day_role").isin(1, 2)
    extra = [F.sum(F.when(in_house, F.coalesce(F.col(f"flag_{b}"), F.lit(0))).otherwise(0))
             .cast("long").alias(f"{b}_in_house") for b in BANDS]
    extra.append(F.lit(0).cast("long").alias("cots_in_house"))
    extra.append(F.sum(F.when(F.col("live") & (F.col("rate_type") == 4), F.col("adults")).otherwise(0))
                 .cast("long").alias("house_use_persons"))
    occ = _occupancy_measures(days, extra)
    status = rooms_available(occ, hotels, maintenance_daily(counts))
    dims = _capacity(hotels).select("property_id", "hotel_id", "code2")
    return (status.join(dims, "property_id", "left")
            .select("hotel_id", "property_id", "code2", "date", "capacity", "rooms_occupied",
                    "available", "arrivals", "departures", "persons",
                    *[f"{b}_in_house" for b in BANDS], "cots_in_house", "out_of_service",
                    "house_use_rooms", "house_use_persons", "complimentary_rooms", "no_show_rooms"))


def monthly_occupancy_rate(occupancy: DataFrame, hotels: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Occupancy rate per property and month: rooms sold over rooms that could be sold.

    Sellable room nights are the capacity on every day of the month minus the
    rooms out of service that month; occupied room nights and out-of-service
    rooms are summed per property and month on each side before the two
    monthly totals are joined, so no daily row crosses the join.  A month
    with no sellable room has a NULL rate.
    """
    sold = (occupancy.groupBy("property_id", month_start(F.col("date")).alias("month"))
            .agg(F.sum("rooms_occupied").cast("long").alias("rooms_occupied")))
    out = (maintenance.groupBy("property_id", month_start(F.col("date")).alias("month"))
           .agg(F.sum("out_of_service").cast("long").alias("out_of_service")))
    months = sold.join(out, ["property_id", "month"], "full")
    capacity = _capacity(hotels).select("property_id", "capacity")
    joined = months.join(capacity, "property_id", "left").select(
        "property_id", "month", "capacity",
        F.coalesce("rooms_occupied", F.lit(0)).cast("long").alias("rooms_occupied"),
        F.coalesce("out_of_service", F.lit(0)).cast("long").alias("out_of_service"))
    sellable = F.col("capacity").cast("long") * days_in_month(F.col("month")) - F.col("out_of_service")
    return joined.select("property_id", "month", "capacity", "rooms_occupied", "out_of_service",
                         sellable.cast("long").alias("sellable_nights"),
                         F.try_divide(F.col("rooms_occupied").cast("double"),
                                      F.when(sellable > 0, sellable)).alias("occupancy_rate"))
