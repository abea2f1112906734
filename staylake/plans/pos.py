"""Outlet (till) revenue and the stand-in ids that carry it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookups import min_per_key
from ..sources.schemas import MONEY

# Payment types that are not sales (e.g. internal transfers and vouchers).
EXCLUDED_PAYMENT_TYPES = (10, 11)

OUTLETS = ("F&B", "SPA")


def distinct_transactions(pos: DataFrame) -> DataFrame:
    """Each transaction once (rows equal in transaction id are copies)."""
    return pos.dropDuplicates(["transaction_id"])


def pos_daily_revenue(pos: DataFrame, hotels: DataFrame) -> DataFrame:
    """Till net per hotel and day, from each hotel's launch date."""
    tills = (min_per_key(hotels, "pos_id", "hotel_id", "pos_launch")
             .filter(F.col("pos_launch").isNotNull()))
    # Most rows that don't count go before the shuffle that drops repeated ones.
    sales = (pos
             .filter(F.col("payment_type").isNotNull()
                     & ~F.col("payment_type").isin(*EXCLUDED_PAYMENT_TYPES))
             .select("transaction_id", "pos_id", F.to_date("sold_at").alias("day"), "net"))
    return (distinct_transactions(sales.join(tills, "pos_id", "inner").filter(F.col("day") >= F.col("pos_launch")))
            .groupBy("hotel_id", "day").agg(F.sum("net").cast(MONEY).alias("net")))


def pos_stand_ins(daily: DataFrame, hotels: DataFrame, outlet: str = "F&B") -> DataFrame:
    """One same-day checked-out stand-in reservation per hotel and day with till revenue."""
    props = min_per_key(hotels, "hotel_id", "property_id")
    return (daily.join(props, "hotel_id", "left")
            .select("hotel_id", "day",
                    F.concat_ws("-", "property_id", F.lit(outlet.replace("&", "")),
                                F.date_format("day", "yyyyMMdd")).alias("reservation_id"),
                    F.col("day").alias("arrival"), F.col("day").alias("departure"),
                    F.col("day").alias("booked_on"), F.lit("CheckedOut").alias("status")))


def virtual_outlet_ids(hotels: DataFrame, year: int = 2025, outlets: tuple[str, ...] = ("F&B",),
                       existing: DataFrame | None = None) -> DataFrame:
    """New stand-in ids per property, outlet and day of ``year``.

    Days and outlets are generated per property row (``sequence`` and an
    inline array), so there is no join.  With ``existing`` ids, only missing
    combinations are returned, so appending them is safe to rerun.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    rows = (hotels.select("property_id").distinct()
            .withColumn("outlet", F.explode(F.array(*[F.lit(o) for o in outlets])))
            .withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .withColumn("outlet_id", F.concat_ws("-", "property_id",
                                                  F.regexp_replace("outlet", "&", ""),
                                                  F.date_format("date", "yyyyMMdd")))
            .withColumn("status", F.lit("CheckedOut")))
    if existing is not None:
        rows = rows.join(existing.select("property_id", "outlet", "date"),
                         ["property_id", "outlet", "date"], "left_anti")
    return rows
