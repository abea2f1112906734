"""Rooms sold per hotel and night, kept current while reservation changes stream in.

The stream remembers one small row per reservation: the newest version seen and the
nights it holds.  A newer version gives those nights back and takes its own, so
each batch yields changes (+1 and -1) that are summed per hotel and night and
appended to a log; an older or repeated version yields none.  Totals are the
sum of the log.  A batch that runs again after a failure starts from the same
state and writes the same rows, which readers count once.
"""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.codes import is_cancelled
from ..operators.lookups import min_per_key
from ..operators.reservations import unit_group_codes, with_flat_attributes
from ..sources.schemas import RESERVATIONS
from .ingest import read_feed_stream, run_available

NIGHTS = "property_id string, first int, nights int"
VERSION = ["id", "at", "version", "property_id", "first", "nights"]

# Reservations are remembered in this many groups, since Python takes milliseconds to
# enter a group, however small.  A stream's checkpoint depends on the number.
STATE_GROUPS = 1024


def held_nights(reservations: DataFrame, unit_groups: DataFrame) -> DataFrame:
    """Per reservation version: when it was made and the nights it takes, as ``first`` day number and count.

    Only bedrooms count; cancelled bookings, no-shows and reversed stays hold no night."""
    coded = unit_group_codes(with_flat_attributes(reservations), unit_groups)
    holds = (F.col("bedroom") == 1) & ~is_cancelled(F.col("status"))
    return coded.select(
        "id", F.coalesce(F.unix_micros("modified"), F.lit(-(1 << 62))).alias("at"), F.col("modified_text").alias("version"),
        "property_id", F.coalesce(F.unix_date("arrival"), F.lit(0)).alias("first"),
        F.coalesce(F.when(holds, F.greatest("nights", F.lit(0))), F.lit(0)).alias("nights"))


def change_of_nights(_key, batches, state):
    """Nights that each reservation's newest version takes (1) and that the one before it gives back (-1).

    The rows are versions of a group of reservations, told apart by ``id``; without
    ids they are versions of one.  Of equal versions the one known first stays."""
    before = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else pd.DataFrame(columns=VERSION)
    arrived = pd.concat([batch.reindex(columns=VERSION) for batch in batches])
    rows = arrived if before.empty else pd.concat([before, arrived])
    is_new = pd.Series(range(len(rows)), name="is_new") >= len(before)
    newest = (rows.reset_index(drop=True).assign(is_new=is_new)
              .sort_values(["at", "version"], ascending=False, kind="stable").drop_duplicates("id"))
    taken = newest[newest["is_new"]]
    if len(taken):
        buffer = io.BytesIO()
        newest[VERSION].reset_index(drop=True).to_feather(buffer)
        state.update((buffer.getvalue(),))
        given_back = before[before["id"].isin(taken["id"])]
        held = pd.concat([given_back.assign(change=-1), taken.assign(change=1)]) if len(given_back) else taken.assign(change=1)
        yield held.loc[held["nights"] > 0, ["property_id", "first", "nights", "change"]]


def night_changes(versions: DataFrame) -> DataFrame:
    """Stretches of nights taken or given back in each batch."""
    grouped = versions.withColumn("state_group", F.pmod(F.xxhash64("id"), F.lit(STATE_GROUPS)))
    return grouped.groupBy("state_group").applyInPandasWithState(
        change_of_nights, f"{NIGHTS}, change int", "newest binary", "update", GroupStateTimeout.NoTimeout)


def follow_availability(reservations: DataFrame, unit_groups: DataFrame, log_path: str, checkpoint: str) -> None:
    """Append the changes of all waiting input to the log at ``log_path``."""
    def append_changes(batch: DataFrame, batch_id: int) -> None:
        day = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("nights") - 1))
        (batch.select("property_id", "change", day.alias("day"))
         .groupBy("property_id", F.date_from_unix_date("day").alias("date")).agg(F.sum("change").alias("change"))
         .filter("change <> 0").withColumn("_batch_id", F.lit(batch_id))
         .write.mode("append").parquet(log_path))

    changes = night_changes(held_nights(reservations, unit_groups))
    run_available(changes.writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)


def rooms_free(changes: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rooms sold and free per hotel and night with a room sold; negative when overbooked."""
    sold = (changes.dropDuplicates(["property_id", "date", "_batch_id"])
            .groupBy("property_id", "date").agg(F.sum("change").alias("rooms_sold")).filter("rooms_sold <> 0"))
    free = (F.col("capacity") - F.col("rooms_sold")).alias("rooms_free")
    return (sold.join(min_per_key(hotels, "property_id", "hotel_id", "capacity"), "property_id", "left")
            .select("property_id", "date", "rooms_sold", "capacity", free))


def live_availability(spark: SparkSession, feed_path: str, unit_groups: DataFrame, hotels: DataFrame, log_path: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has landed in ``feed_path`` since the last call and return the availability."""
    stream = read_feed_stream(spark, feed_path, RESERVATIONS, max_files_per_trigger)
    follow_availability(stream, unit_groups, log_path, checkpoint)
    return rooms_free(spark.read.parquet(log_path), hotels)
