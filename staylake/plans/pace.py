"""Booking pace: past and on-the-books business as seen on comparison dates.

For each pace date ``d`` (the last four days, the same four a year earlier and
the same day two and three years earlier) the report gives, per hotel,
market, stay month and status:

* ``past``: stays dated on or before ``d`` (from four years back), with the revenue posted for them;
* ``otb``:  stays dated after ``d`` (up to two years ahead) of bookings still
  departing after ``d``, with the revenue they promised.

Every booking counts in the version that stood on ``d``, not in today's.  A
version carries the dates it stood on as an array, which is exploded only after
revenue is joined; the aggregation is partial per task before its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import CANCELLED_CODE, NO_SHOW_CODE, status_code
from ..functions.dates import NOT_CANCELLED
from ..operators.children import BANDS

BUCKETS = {"room": "room", "fnb": "fb", "other": "other"}
AMOUNTS = [*BUCKETS, *[f"booked_{b}" for b in BUCKETS]]
PAST_YEARS, FUTURE_YEARS = 4, 2
GROUP_KEYS = ["pace_date", "phase", "year", "month", "market", "hotel_id", "status_code"]


def _known_sum(amount: Column) -> Column:
    """Sum of ``amount``; NULL if any part of it is unknown."""
    return F.when(F.count_if(amount.isNull()) == 0, F.sum(amount))


def in_any_window(day: Column, dates: list) -> Column:
    """Whether ``day`` can count on any of ``dates``."""
    years = [d.year for d in dates]
    return F.year(day).between(min(years) - PAST_YEARS, max(years) + FUTURE_YEARS)


def with_day_revenue(days: DataFrame, pivot: DataFrame) -> DataFrame:
    """Add posted and promised revenue (``AMOUNTS``) to stay days of booking versions.

    ``days`` have the version in ``id`` and the booking in ``source_id``; ``pivot``
    has one row per day and owner, which is a version for promised revenue
    and a booking for posted revenue.  Both are gathered per booking and day, so the
    stay days are shuffled once.  Days without an amount have 0.
    """
    owner = F.col("owner_id")
    of_day = (pivot.groupBy(F.substring_index(owner, "@", 1).alias("source_id"), "date")
              .agg(F.collect_list(F.struct(owner, *[F.col(c).alias(b) for b, c in BUCKETS.items()])).alias("owners")))
    joined = days.join(of_day, ["source_id", "date"], "left")

    def amounts(of, prefix):
        found = F.try_element_at(F.filter("owners", lambda o: o["owner_id"] == F.col(of)), F.lit(1))
        return {f"{prefix}{b}": F.coalesce(found[b], F.lit(0)) for b in BUCKETS}

    return joined.withColumns({**amounts("source_id", ""), **amounts("id", "booked_")}).drop("owners")


def pace_measures(days: DataFrame, past_years: int = PAST_YEARS, future_years: int = FUTURE_YEARS) -> DataFrame:
    """Revenue (EUR) and volume per pace date, phase, stay month, market, hotel and status.

    ``days`` are stay days, one row per booking version and date, with: seen_on (the
    pace dates on which the version stood), hotel_id, date, segment, status_code,
    arrival, departure, cancelled_on, bedroom, day_role, room_nights, rate_type,
    adults, the four child flags and the EUR amounts posted (room_eur, fnb_eur,
    other_eur) and promised (the same with booked_ before).

    A booking counts while it was live on the pace date: later cancellations and
    no-shows still stand as confirmed.  Revenue counts every such stay day and
    is NULL where part of it has no EUR amount.  Volume (room nights, arriving
    reservations, guest nights) counts bedroom stays, excluding departure days
    and house use.  A NULL market has no volume,
    as in the established figures.
    """
    d = F.col("pace_date")
    past = (F.col("date") <= d) & (F.year("date") >= F.year(d) - past_years)
    otb = ((F.col("date") > d) & (F.col("departure") > d)
           & (F.year("date") <= F.year(d) + future_years))
    # As seen on the pace date: a later cancellation has not happened yet, and
    # a no-show is still expected until its arrival.
    dated = F.col("cancelled_on") != F.lit(NOT_CANCELLED)
    gone = F.col("status_code").isin(CANCELLED_CODE, NO_SHOW_CODE)
    live = (F.when(dated, F.col("cancelled_on") > d)
            .when(F.col("status_code") == CANCELLED_CODE, False)
            .when(F.col("status_code") == NO_SHOW_CODE, F.col("arrival") > d).otherwise(True))
    rows = (days.withColumn("pace_date", F.explode("seen_on"))
            .filter(live & (past | otb))
            .withColumn("status_code", F.when(gone, status_code(F.lit("Confirmed"), True)).otherwise(F.col("status_code")))
            .withColumn("phase", F.when(past, F.lit("past")).otherwise(F.lit("otb")))
            .withColumn("year", F.year("date")).withColumn("month", F.month("date"))
            .withColumnRenamed("segment", "market"))
    volume = ((F.col("bedroom") == 1)
              & ~F.col("day_role").isin(3, -1) & (F.col("rate_type") != 4))
    guests = F.coalesce(F.col("adults"), F.lit(0))
    for b in BANDS:
        guests = guests + F.coalesce(F.col(f"flag_{b}"), F.lit(0))
    earned = {b: F.when(F.col("phase") == "past", F.col(f"{b}_eur")).otherwise(F.col(f"booked_{b}_eur")) for b in BUCKETS}
    agg = rows.groupBy(*GROUP_KEYS).agg(
        *[_known_sum(amount).alias(f"rev_{b}") for b, amount in earned.items()],
        F.sum(F.when(volume, F.col("room_nights")).otherwise(0)).cast("long").alias("room_nights"),
        # A reservation has one arrival day among its stay days, so counting
        # arrival rows counts distinct arriving reservations; a distinct
        # aggregate would shuffle the exploded rows a second time.
        F.count_if(volume & (F.col("day_role") == 1)).alias("reservations"),
        F.sum(F.when(volume, guests).otherwise(0)).cast("long").alias("guest_nights"))
    no_market = F.col("market").isNull()
    for c in ("room_nights", "reservations", "guest_nights"):
        agg = agg.withColumn(c, F.when(no_market, F.lit(None)).otherwise(F.col(c)))
    return agg


def pace_report(measures: DataFrame) -> DataFrame:
    """Past plus on-the-books business per hotel, market, status and stay
    month at each pace date, next to the same point one year earlier.

    The comparison row is the measure seen one year before the pace date for
    the stay month one year earlier; both sides are small aggregates, so the
    self-join is cheap.
    """
    revenue = F.col("rev_room") + F.col("rev_fnb") + F.col("rev_other")
    totals = (measures.groupBy("pace_date", "year", "month", "market", "hotel_id", "status_code")
              .agg(_known_sum(revenue).alias("revenue"),
                   _known_sum(F.when(F.col("phase") == "otb", revenue).otherwise(0.0)).alias("revenue_otb"),
                   F.sum("room_nights").alias("room_nights"),
                   F.sum("reservations").alias("reservations"),
                   F.sum("guest_nights").alias("guest_nights")))
    last_year = totals.select(
        F.add_months("pace_date", 12).alias("pace_date"), (F.col("year") + 1).alias("year"), "month",
        "market", "hotel_id", "status_code",
        F.col("revenue").alias("ly_revenue"), F.col("room_nights").alias("ly_room_nights"),
        F.col("reservations").alias("ly_reservations"))
    keys = ["pace_date", "year", "month", "market", "hotel_id", "status_code"]
    return (totals.join(last_year, keys, "left")
            .withColumn("revenue_vs_ly", F.col("revenue") - F.col("ly_revenue")))


def ready_snapshots(future_days: DataFrame) -> DataFrame:
    """Import dates whose future-daily snapshot is fully converted to EUR.

    A snapshot is usable when none of its rows lacks room EUR; its figures
    describe the business as of the day before the import.
    """
    return (future_days.groupBy("import_date").agg(_known_sum(F.col("room_eur")).alias("room_eur_total"))
            .filter(F.col("room_eur_total").isNotNull())
            .select("import_date", F.date_sub("import_date", 1).alias("as_of_date"), "room_eur_total"))
