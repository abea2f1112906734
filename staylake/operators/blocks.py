"""Group room blocks: nights, forecast lines and stand-in reservations.

A block reserves rooms for a group night by night; rooms not yet picked up by
named reservations ("open" rooms) are forecast revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import OPTIONAL_CODE, block_status_code
from ..functions.dates import local_date
from ..sources.schemas import MONEY

FORECAST_STATUS = "inhouse/confirmed"
ROOM_ACCOUNT = "101000"
BOARD_ACCOUNT = "102021"
BOARD_NET_SHARE = "0.9"


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks with exact repeats removed (rows equal in id are copies)."""
    return blocks.dropDuplicates(["id"])


def block_nights(blocks: DataFrame) -> DataFrame:
    """One row per night of every block with its open rooms (may be <= 0)."""
    s = F.col("s")
    return (distinct_blocks(blocks)
            .select(F.col("id").alias("block_id"), F.col("property.id").alias("property_id"),
                    "status", F.posexplode("timeSlices").alias("night_index", "s"))
            .select("block_id", "property_id", "status",
                    local_date(s["from"]).alias("night"),
                    F.col("night_index").cast("int").alias("night_index"),
                    s["blockedUnits"].alias("blocked"), s["pickedUnits"].alias("picked"),
                    (s["blockedUnits"] - s["pickedUnits"]).alias("open_units"),
                    s["baseAmount"]["netAmount"].alias("base_net"),
                    s["baseAmount"]["grossAmount"].alias("base_gross"),
                    s["totalGrossAmount"]["amount"].alias("total_gross")))


def _truncated_product(amount, units):
    """``amount * units`` in double precision, truncated toward zero."""
    return (amount.cast("double") * units).cast("long").cast(MONEY)


def block_forecast_lines(nights: DataFrame) -> DataFrame:
    """Room and board forecast lines of open block nights.

    Room: net and gross are the truncated products of the base amounts and
    the open rooms.  Board: where the night's total exceeds the room price
    (whole parts), gross is the whole total times open rooms minus the room
    gross, and net is 90 % of it.
    """
    open_nights = nights.filter(F.col("open_units") > 0)
    room_net = _truncated_product(F.col("base_net"), F.col("open_units"))
    room_gross = _truncated_product(F.col("base_gross"), F.col("open_units"))
    board_gross = ((F.col("total_gross").cast("long") * F.col("open_units")).cast(MONEY) - room_gross).cast(MONEY)
    has_board = F.col("total_gross").cast("long") > F.col("base_gross").cast("long")
    base = open_nights.select(
        F.col("block_id").alias("owner_id"), "property_id", "night_index", F.col("night").alias("date"),
        "open_units", room_net.alias("room_net"), room_gross.alias("room_gross"),
        F.when(has_board, board_gross).alias("board_gross"))
    room = base.select("owner_id", "night_index", "date", F.lit(ROOM_ACCOUNT).alias("account"),
                       F.lit(None).cast("string").alias("name"),
                       F.col("room_net").alias("net"), F.col("room_gross").alias("gross"),
                       F.lit(FORECAST_STATUS).alias("status"), F.lit("blocks_room").alias("source"),
                       "open_units", "property_id")
    board = (base.filter(F.col("board_gross").isNotNull())
             .select("owner_id", "night_index", "date", F.lit(BOARD_ACCOUNT).alias("account"),
                     F.lit(None).cast("string").alias("name"),
                     (F.col("board_gross") * F.lit(BOARD_NET_SHARE).cast("decimal(2,1)"))
                     .cast(MONEY).alias("net"),
                     F.col("board_gross").alias("gross"),
                     F.lit(FORECAST_STATUS).alias("status"), F.lit("blocks_F&B").alias("source"),
                     "open_units", "property_id"))
    return room.unionByName(board)


def block_room_lines(nights: DataFrame) -> DataFrame:
    return block_forecast_lines(nights).filter(F.col("source") == "blocks_room")


def block_board_lines(nights: DataFrame) -> DataFrame:
    return block_forecast_lines(nights).filter(F.col("source") == "blocks_F&B")


def block_stand_ins(blocks: DataFrame) -> DataFrame:
    """One optional stand-in reservation per block whose first night has open rooms."""
    first = F.get(F.col("timeSlices"), 0)
    open_units = first["blockedUnits"] - first["pickedUnits"]
    return (distinct_blocks(blocks)
            .filter(F.coalesce(open_units > 0, F.lit(False)))
            .select(F.col("id").alias("reservation_id"), F.col("property.id").alias("property_id"),
                    local_date(F.col("from")).alias("arrival"),
                    local_date(F.col("to")).alias("departure"),
                    local_date(F.col("created")).alias("booked_on"),
                    open_units.alias("rooms"), open_units.alias("adults"),
                    F.lit(OPTIONAL_CODE).alias("status_code"),
                    F.col("unitGroup.code").alias("unit_group"),
                    F.col("ratePlan.code").alias("rate_plan"),
                    F.lit(None).cast("string").alias("segment")))


def block_night_stand_ins(blocks: DataFrame) -> DataFrame:
    """One stand-in per open block night, carrying the block's real status."""
    s = F.col("s")
    open_units = s["blockedUnits"] - s["pickedUnits"]
    return (distinct_blocks(blocks)
            .select(F.col("id").alias("block_id"), local_date(F.col("from")).alias("arrival"),
                    local_date(F.col("to")).alias("departure"), "status", F.posexplode("timeSlices").alias("night_index", "s"))
            .filter(open_units > 0)
            .select("block_id", F.col("night_index").cast("int").alias("night_index"), local_date(s["from"]).alias("night"),
                    open_units.alias("rooms"), "arrival", "departure", block_status_code(F.col("status")).alias("status_code")))


def block_pickup(blocks: DataFrame) -> DataFrame:
    """Rooms blocked and picked per block, and the pickup rate."""
    s = F.col("timeSlices")
    blocked = F.aggregate(s, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["blockedUnits"], F.lit(0)))
    picked = F.aggregate(s, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["pickedUnits"], F.lit(0)))
    open_nights = F.size(F.filter(s, lambda x: (x["blockedUnits"] - x["pickedUnits"]) > 0))
    return (distinct_blocks(blocks)
            .select(F.col("id").alias("block_id"), F.col("property.id").alias("property_id"),
                    "status",
                    F.coalesce(F.size(s), F.lit(0)).alias("nights_raw"),
                    F.coalesce(blocked, F.lit(0).cast("long")).alias("blocked"),
                    F.coalesce(picked, F.lit(0).cast("long")).alias("picked"),
                    F.coalesce(open_nights, F.lit(0)).alias("open_nights"))
            .select("block_id", "property_id", "status",
                    F.greatest(F.col("nights_raw"), F.lit(0)).cast("int").alias("nights"),
                    "blocked", "picked", F.col("open_nights").cast("int").alias("open_nights"),
                    F.when(F.col("blocked") != 0, F.col("picked") / F.col("blocked"))
                    .cast("double").alias("pickup_rate")))
