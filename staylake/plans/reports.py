"""Booking reports over the newest reservation versions.

Every report is a single aggregation keyed by property and a period: Spark
runs it as a partial aggregate in each task followed by one shuffle of the
partial results, so a property holding a large share of all reservations
costs only one partial row per task, not a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import channel_code
from ..functions.dates import days_in_month, local_date, month_start, to_pydate
from ..operators.lookups import min_per_key
from ..sources.schemas import MONEY


def _not_status(*statuses: str):
    return ~F.lower(F.col("status")).isin(*statuses)


def _share(count_col: str, *group: str):
    return (F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group))).cast("double")


def channel_mix(latest: DataFrame) -> DataFrame:
    """Reservations and room nights per property, arrival month and channel."""
    agg = (latest.filter(_not_status("canceled"))
           .groupBy("property_id", month_start(F.col("arrival")).alias("month"),
                    channel_code(F.col("channel")).alias("channel_no"))
           .agg(F.count("*").alias("reservations"),
                F.sum(F.greatest(F.col("nights"), F.lit(0))).cast("long").alias("room_nights")))
    return agg.withColumn("share", _share("reservations", "property_id", "month"))


def cancellation_rates(latest: DataFrame) -> DataFrame:
    status = F.lower(F.col("status"))
    agg = (latest.groupBy("property_id", month_start(F.col("arrival")).alias("month"))
           .agg(F.count("*").alias("bookings"),
                F.count_if(status == "canceled").alias("cancelled"),
                F.count_if(status == "noshow").alias("no_shows")))
    return agg.select("property_id", "month", "bookings", "cancelled", "no_shows",
                      (F.col("cancelled") / F.col("bookings")).cast("double").alias("cancel_rate"),
                      (F.col("no_shows") / F.col("bookings")).cast("double").alias("no_show_rate"))


def booking_lead_times(latest: DataFrame) -> DataFrame:
    """Lead time (arrival minus booking day) statistics per property and arrival month.

    The median is the lower median (``percentile_disc``), exact; Spark keeps
    one counter per distinct lead value, so memory stays small per group.
    """
    lead = F.datediff(F.col("arrival"), F.col("booked_on"))
    return (latest.filter(F.col("booked_on").isNotNull())
            .select("property_id", month_start(F.col("arrival")).alias("month"), lead.alias("lead"))
            .groupBy("property_id", "month")
            .agg(F.count("*").alias("reservations"),
                 F.avg("lead").cast("double").alias("mean_lead"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lead)").cast("int").alias("median_lead"),
                 F.min("lead").cast("int").alias("min_lead"),
                 F.max("lead").cast("int").alias("max_lead")))


def sold_nights(latest: DataFrame) -> DataFrame:
    """One row per time slice of reservations that were not cancelled or no-shows."""
    return (latest.filter(_not_status("canceled", "noshow"))
            .select("property_id", F.explode("slices").alias("s"))
            .select("property_id", F.col("s.serviceDate").alias("date"),
                    F.col("s.baseAmount.netAmount").alias("net")))


def adr_revpar(latest: DataFrame, hotels: DataFrame) -> DataFrame:
    """Average daily rate and revenue per available room per property and month."""
    capacity = min_per_key(hotels, "property_id", "hotel_id", "capacity").select("property_id", "capacity")
    agg = (sold_nights(latest)
           .groupBy("property_id", month_start(F.col("date")).alias("month"))
           .agg(F.count("*").alias("room_nights"), F.sum("net").cast(MONEY).alias("room_net")))
    joined = agg.join(capacity, "property_id", "left")
    available = F.col("capacity") * days_in_month(F.col("month"))
    return joined.select(
        "property_id", "month", "room_nights", "room_net",
        (F.col("room_net").cast("double") / F.col("room_nights")).alias("adr"),
        "capacity",
        F.try_divide(F.col("room_net").cast("double"), available.cast("double")).alias("revpar"))


def length_of_stay_mix(latest: DataFrame) -> DataFrame:
    nights = F.col("nights")
    bucket = F.when(nights > 14, F.lit("15+")).otherwise(nights.cast("string"))
    agg = (latest.filter(_not_status("canceled") & (nights >= 0))
           .groupBy("property_id", bucket.alias("bucket"))
           .agg(F.count("*").alias("reservations")))
    return agg.withColumn("share", _share("reservations", "property_id"))


def nationality_mix(latest: DataFrame) -> DataFrame:
    code = F.upper(F.trim(F.col("guest.nationalityCountryCode")))
    nationality = F.when(code.isNull() | (code == ""), F.lit("XX")).otherwise(code)
    return (latest.filter(_not_status("canceled"))
            .groupBy("property_id", F.year("arrival").alias("year"), nationality.alias("nationality"))
            .agg(F.count("*").alias("reservations"), F.sum("adults").cast("long").alias("adults")))


def approx_distinct_bookings(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bookings per property and arrival month."""
    return (raw.groupBy(F.col("property.id").alias("property_id"),
                        month_start(local_date(F.col("arrival"))).alias("month"))
            .agg(F.approx_count_distinct("bookingId", rsd).cast("double").alias("bookings_est")))


def approx_rate_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of nightly room rates per property."""
    rates = (latest.filter(_not_status("canceled"))
             .select("property_id", F.explode("slices.baseAmount.netAmount").alias("rate"))
             .filter(F.col("rate").isNotNull() & (F.col("rate") != 0))
             .select("property_id", F.col("rate").cast("double").alias("rate")))
    q = F.percentile_approx("rate", [0.1, 0.5, 0.9], accuracy)
    return (rates.groupBy("property_id").agg(F.count("*").alias("n"), q.alias("q"))
            .select("property_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def pace_dates(as_of) -> list[dt.date]:
    """Comparison dates: the last four days, the same four a year earlier, and
    the same day two and three years earlier (29 February falls back to the 28th).
    A date reached twice counts once."""
    day = to_pydate(as_of)

    def years_back(d: dt.date, n: int) -> dt.date:
        try:
            return d.replace(year=d.year - n)
        except ValueError:
            return d.replace(year=d.year - n, day=28)

    recent = [day - dt.timedelta(days=k) for k in range(3, -1, -1)]
    dates = recent + [years_back(d, 1) for d in recent] + [years_back(day, 2), years_back(day, 3)]
    return list(dict.fromkeys(dates))


def on_the_books(latest: DataFrame, as_of, months_ahead: int = 12) -> DataFrame:
    """Room nights and room revenue on the books at each pace date, per stay month.

    The ten pace dates are a literal array exploded next to each slice, so the
    "as seen on" dimension needs no join.
    """
    dates = F.array(*[F.lit(d) for d in pace_dates(as_of)])
    d = F.col("pace_date")
    window_start = F.trunc(d, "month")
    window_end = F.last_day(F.add_months(window_start, months_ahead - 1))
    booked = F.col("booked_on") <= d
    not_cancelled = F.col("cancelled_on").isNull() | (F.col("cancelled_on") > d)
    slices = (latest.filter(F.col("booked_on").isNotNull())
              .select("property_id", "booked_on", "cancelled_on", F.explode("slices").alias("s"))
              .select("property_id", "booked_on", "cancelled_on",
                      F.col("s.serviceDate").alias("date"), F.col("s.baseAmount.netAmount").alias("net")))
    return (slices.withColumn("pace_date", F.explode(dates))
            .filter(booked & not_cancelled & (F.col("date") >= window_start) & (F.col("date") <= window_end))
            .groupBy("pace_date", "property_id", month_start(F.col("date")).alias("stay_month"))
            .agg(F.count("*").alias("nights"), F.sum("net").cast(MONEY).alias("room_net")))
