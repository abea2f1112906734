"""Checks of the feeds against each other and against the reference lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import is_live, normalise_unit_group
from ..operators.folios import charge_owner, folio_charges
from ..operators.lookups import min_per_key
from ..operators.reservations import identity_keys
from ..sources.schemas import MONEY
from .revenue import revenue_charge_lines


def outlet_reconciliation(till_days: DataFrame, outlet_lines: DataFrame, hotels: DataFrame) -> DataFrame:
    """Till sales and restaurant folios of each hotel day side by side.

    ``till_days`` is revenue per hotel and day, ``outlet_lines`` are posted lines of
    outlet folios.  Days from a hotel's till launch on count; a side without anything is
    NULL, one whose sales cancel out is 0.
    """
    with_till = (min_per_key(hotels, "property_id", "hotel_id", "pos_id", "pos_launch")
                 .filter("pos_id IS NOT NULL AND pos_launch IS NOT NULL"))
    restaurant = revenue_charge_lines(outlet_lines.filter(F.upper("owner_id").contains("-FB2")))
    folio_days = (restaurant.groupBy(F.substring_index("owner_id", "-", 1).alias("property_id"), F.col("date").alias("day"))
                  .agg(F.sum("net").cast(MONEY).alias("folio_net"))
                  .join(with_till, "property_id").filter(F.col("day") >= F.col("pos_launch"))
                  .groupBy("hotel_id", "day").agg(F.sum("folio_net").cast(MONEY).alias("folio_net")))
    both = till_days.withColumnRenamed("net", "till_net").join(folio_days, ["hotel_id", "day"], "full")
    finding = (F.when(F.col("folio_net").isNull(), "till only").when(F.col("till_net").isNull(), "folio only")
               .otherwise("both"))
    difference = F.coalesce("till_net", F.lit(0)) - F.coalesce("folio_net", F.lit(0))
    return both.select("hotel_id", "day", "till_net", "folio_net", difference.cast(MONEY).alias("difference"),
                       finding.alias("finding"))


def lost_records(latest: DataFrame, folios: DataFrame, hotels: DataFrame, unit_groups: DataFrame,
                 id_map: DataFrame) -> DataFrame:
    """Reservations and folios that the published tables lose or miscount, one row per reason.

    Reservations: an unknown hotel, no central number, an unknown unit group (its
    nights don't count) or a departure before the arrival (no stay days).  Folios: charges
    of a reservation that is missing or not in house or checked out (no ledger holds them).
    """
    keys = identity_keys(latest, id_map, hotels).select("id", "hotel_id", "reservation_no")
    units = unit_groups.select(F.col("unit_group").alias("known_unit")).distinct()
    checked = (latest.select("id", "property_id", "arrival", "departure", "total_gross",
                             normalise_unit_group(F.col("unit_group")).alias("unit"))
               .join(keys, "id").join(units, F.col("unit") == F.col("known_unit"), "left"))
    faults = {"unknown hotel": F.col("hotel_id").isNull(), "no number": F.col("reservation_no").isNull(),
              "unknown unit": F.col("known_unit").isNull(), "reversed stay": F.col("departure") < F.col("arrival")}
    reasons = F.array_compact(F.array(*[F.when(wrong, reason) for reason, wrong in faults.items()]))
    stays = checked.select(F.col("id").alias("record_id"), F.explode(reasons).alias("reason"), "property_id",
                           F.col("total_gross").cast(MONEY).alias("gross"))
    charged = (folio_charges(folios.filter(F.col("kind") == "reservation"))
               .groupBy("folio_id", charge_owner("kind", "folio_id", "folio_id").alias("id"))
               .agg(F.sum("gross").cast(MONEY).alias("gross")))
    lost = charged.join(latest.filter(is_live(F.col("status"))).select("id"), "id", "left_anti")
    bills = lost.select(F.col("folio_id").alias("record_id"), F.lit("no stay").alias("reason"),
                        F.lit(None).cast("string").alias("property_id"), "gross")
    return reduce(DataFrame.unionByName, [stays, bills])
