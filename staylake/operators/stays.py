"""Stay expansion: one row per reservation and calendar day.

A stay covers every day from arrival through departure, both included.  Rows
are generated with ``explode(sequence(...))`` inside the task that holds the
reservation, so the expansion needs no join to a numbers table and no shuffle,
and has no cap on the length of a stay.  Reversed stays give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_role(day: Column, arrival: Column, departure: Column) -> Column:
    """1 on arrival (a same-day stay is only an arrival), 3 on departure, else 2."""
    return F.when(day == arrival, 1).when(day == departure, 3).otherwise(2).cast("int")


def room_night(day: Column, departure: Column, bedroom: Column, units: Column | None = None) -> Column:
    """Rooms sold that night: 0 for non-bedrooms and on departure day."""
    sold = F.lit(1) if units is None else units
    return F.when((bedroom == 1) & (day != departure), sold).otherwise(0).cast("int")


def expand_stay_days(res: DataFrame, arrival: str = "arrival", departure: str = "departure",
                     bedroom: str | None = "bedroom", units: str | None = None,
                     day_col: str = "date") -> DataFrame:
    """Explode each stay into days with ``day_role`` and ``room_night``."""
    a, d = F.col(arrival), F.col(departure)
    days = (res.filter(a.isNotNull() & d.isNotNull() & (d >= a))
            .withColumn(day_col, F.explode(F.sequence(a, d))))
    day = F.col(day_col)
    bed = F.lit(1) if bedroom is None else F.col(bedroom)
    unit_col = None if units is None else F.col(units)
    return (days.withColumn("day_role", day_role(day, a, d))
            .withColumn("room_night", room_night(day, d, bed, unit_col)))
