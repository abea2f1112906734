"""Bookings as they were known on past dates, and what changed between two of them.

The feed keeps every polled version of a reservation.  Comparing today's books
with last year's needs last year's versions: a booking that has since been
cancelled, moved or shortened still counts as it stood then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import is_live
from ..functions.dates import as_date, local_date, month_start, to_pydate
from ..operators.reservations import geo_key_columns, with_flat_attributes
from ..operators.versions import versions_as_seen
from ..sources.schemas import MONEY


def seen_versions(raw: DataFrame, dates: list) -> DataFrame:
    """Flat reservation versions with ``seen_on``, the array of ``dates`` each one stood on."""
    seen = versions_as_seen(raw, "id", "modified", dates, local_date(F.col("created")))
    return with_flat_attributes(seen, "seen_on")


def is_live_on(day: Column) -> Column:
    """Whether a version still stood as a booking on ``day``: later cancellations don't count yet,
    and a no-show is expected until its arrival."""
    status = F.lower("status")
    gone = ((F.col("cancelled_on") <= day) | ((status == "canceled") & F.col("cancelled_on").isNull())
            | ((status == "noshow") & (F.col("arrival") <= day)))
    return ~F.coalesce(gone, F.lit(False))


def _on_the_books(raw: DataFrame, dates: list) -> DataFrame:
    """One row per date and booking that had not departed by then."""
    return (seen_versions(raw, dates).withColumn("seen_on", F.explode("seen_on"))
            .filter(F.col("departure") >= F.col("seen_on")).withColumn("live", is_live_on(F.col("seen_on"))))


def bookings_as_seen(raw: DataFrame, dates: list) -> DataFrame:
    """State of every booking on each of ``dates``, with the room revenue it then promised."""
    room_net = F.aggregate(
        F.coalesce("slices", F.array()), F.lit(0).cast("decimal(38,8)"),
        lambda total, s: (total + F.coalesce(s["baseAmount"]["netAmount"], F.lit(0))).cast("decimal(38,8)"))
    return _on_the_books(raw, dates).select(
        "seen_on", "id", "property_id", "status", "booked_on", "arrival", "departure", "live",
        room_net.cast(MONEY).alias("room_net"))


def booking_pickup(raw: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Room nights and revenue ahead of ``as_of`` won and lost over the last ``days`` days.

    Per property and stay month: the nights known before and now, those of bookings
    that were not live before (new) or are not live now (lost), and the change left
    over, from longer, shorter or moved stays.
    """
    now = to_pydate(as_of)
    before = now - dt.timedelta(days=days)
    live = _on_the_books(raw, [before, now]).filter("live")
    # A booking has one state per date; its states already lie in one partition.
    live = live.withColumn("both", F.count("*").over(Window.partitionBy("id")) == 2)
    nights = (live.select("property_id", "seen_on", "both", F.explode("slices").alias("s"))
              .filter(F.col("s.serviceDate") >= as_date(now)))
    is_now, net = F.col("seen_on") == as_date(now), F.col("s.baseAmount.netAmount")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, net)), F.lit(0)).cast(MONEY)

    counted = nights.groupBy("property_id", month_start(F.col("s.serviceDate")).alias("month")).agg(
        F.count_if(~is_now).alias("nights_before"), F.count_if(is_now).alias("nights_now"),
        F.count_if(is_now & ~F.col("both")).alias("nights_new"),
        F.count_if(~is_now & ~F.col("both")).alias("nights_lost"),
        total(~is_now).alias("net_before"), total(is_now).alias("net_now"))
    changed = F.col("nights_now") - F.col("nights_before") - F.col("nights_new") + F.col("nights_lost")
    return counted.select("property_id", "month", "nights_before", "nights_now", "nights_new", "nights_lost",
                          changed.alias("nights_changed"), "net_before", "net_now")


def guest_register(latest: DataFrame, as_of) -> DataFrame:
    """Who has stayed, in which room, from where, how old and for which company.

    ``latest`` are the newest reservation versions; what only an older version
    knew is not filled in."""
    born, arrival = F.col("guest.birthDate"), F.col("arrival")
    had_birthday = F.date_format(arrival, "MMdd") >= F.date_format(born, "MMdd")
    age = F.year(arrival) - F.year(born) - F.when(had_birthday, 0).otherwise(1)
    arrived = latest.filter(is_live(F.col("status")) & (arrival <= as_date(as_of)))
    return arrived.select(
        "id", "property_id", "unit_name", "arrival", "departure", born.alias("birth_date"),
        F.when(born.isNotNull(), age).alias("age"), *geo_key_columns(), "company_id", "external_code", "adults",
        "children", local_date(F.col("modified_text")).alias("modified_on"))


def billing_reconciliation(latest: DataFrame, posted: DataFrame) -> DataFrame:
    """What each departed guest should have paid against what was posted.

    ``posted`` are ledger lines of reservation and group folios without tips and
    deposits.  They are summed per owner before the join, so departed guests without a
    folio stay and busy owners cost no more than others."""
    paid = posted.groupBy(F.col("owner_id").alias("id")).agg(F.count("*").alias("lines"), F.sum("gross").alias("gross"))
    departed = latest.filter(F.lower("status") == "checkedout").join(paid, "id", "left")
    gross = F.coalesce("gross", F.lit(0)).cast(MONEY)
    return departed.select(
        "id", "property_id", "departure", F.col("total_gross").cast(MONEY).alias("expected_gross"),
        F.coalesce("lines", F.lit(0)).alias("posted_lines"), gross.alias("posted_gross"),
        (gross - F.col("total_gross")).cast(MONEY).alias("difference"))
