"""Forecast of the room nights each hotel will finally sell.

What is on the books for a night says only part of what will be sold: guests still
book, and some cancel.  How much is still to come is learned from the past: the
books as they stood one, two, ... horizons ago are compared with what the same
nights sold in the end.  Only versions known at the cutoff date are used, for
the lessons as for the forecast.

The model is a least-squares fit for every two weeks of lead time, on the nights on
the books, those sold 52 weeks earlier and the hotel's sales of the year before the
cutoff.  Spark sums the products of these counts; the driver solves one small system
for each lead time.  The sums are exact, so reruns give equal results.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import is_cancelled
from ..functions.dates import as_date, local_date, to_pydate
from .bookings import seen_versions

YEAR = 364
LEAD_DAYS = 14
FEATURES = ["on_books", "last_year", "year_total", "one"]


def _nights(versions: DataFrame) -> DataFrame:
    """``property_id``, ``cutoff`` and ``date`` of every room night on the books of each cutoff."""
    return (versions.filter(~is_cancelled(F.col("status")))
            .select("property_id", F.explode("seen_on").alias("cutoff"), F.col("slices.serviceDate").alias("dates"))
            .select("property_id", "cutoff", F.explode("dates").alias("date")))


def _facts(reservations: DataFrame, as_of: dt.date, horizon: int, lessons: int) -> DataFrame:
    """One row per property, cutoff and night ahead of it, with the features and the nights ``sold`` by ``as_of``."""
    cutoffs = [as_of - dt.timedelta(days=horizon * k) for k in range(lessons + 1)]
    known = reservations.filter(local_date(F.col("modified")) <= as_date(as_of))
    books = _nights(seen_versions(known, cutoffs)).groupBy("property_id", "cutoff", "date").agg(F.count("*").alias("n"))
    sold = books.filter(F.col("cutoff") == as_date(as_of)).drop("cutoff")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    grid = (known.select(F.col("property.id").alias("property_id")).distinct()
            .withColumn("cutoff", F.explode(F.array(*[as_date(c) for c in cutoffs]))))
    year = (grid.join(sold, "property_id").filter((F.col("date") <= F.col("cutoff"))
                                                  & (F.col("date") > F.date_sub("cutoff", YEAR)))
            .groupBy("property_id", "cutoff").agg(F.sum("n").alias("year_total")))
    nights = (grid.join(year, ["property_id", "cutoff"], "left").withColumn("lead", ahead)
              .withColumn("date", F.date_add("cutoff", F.col("lead"))))
    last_year = sold.select("property_id", F.date_add("date", YEAR).alias("date"), F.col("n").alias("last_year"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("on_books", "last_year", "year_total", "sold")}
    return (nights.join(books.withColumnRenamed("n", "on_books"), ["property_id", "cutoff", "date"], "left")
            .join(sold.withColumnRenamed("n", "sold"), ["property_id", "date"], "left")
            .join(last_year, ["property_id", "date"], "left")
            .withColumns({**counts, "one": F.lit(1), "step": F.floor((F.col("lead") - 1) / LEAD_DAYS).cast("int")}))


def _fit(facts: DataFrame) -> list[tuple]:
    """Weights of the features for each step of lead time."""
    pairs = list(combinations_with_replacement(FEATURES, 2))
    sums = facts.groupBy("step").agg(
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs],
        *[F.sum(F.col(a) * F.col("sold")).alias(a) for a in FEATURES]).collect()
    fitted = []
    for row in sums:
        products = {frozenset((a, b)): float(row[f"{a}*{b}"]) for a, b in pairs}
        matrix = np.array([[products[frozenset((a, b))] for b in FEATURES] for a in FEATURES])
        # Features that are always 0 or repeat each other share their weight.
        weights = np.linalg.pinv(matrix, rcond=1e-12, hermitian=True) @ np.array([float(row[a]) for a in FEATURES])
        fitted.append((row["step"], *map(float, weights)))
    return fitted


def occupancy_forecast(reservations: DataFrame, as_of, horizon: int = 90, lessons: int = 4) -> DataFrame:
    """Nights on the books and expected final sales per property and each of the next ``horizon`` nights.

    ``lessons`` is the number of earlier horizons to learn from.
    """
    as_of = to_pydate(as_of)
    facts = _facts(reservations, as_of, horizon, lessons)
    is_now = F.col("cutoff") == as_date(as_of)
    weights = reservations.sparkSession.createDataFrame(
        _fit(facts.filter(~is_now)), "step int, " + ", ".join(f"w_{f} double" for f in FEATURES))
    expected = sum((F.coalesce(f"w_{f}", F.lit(float(f == "on_books"))) * F.col(f) for f in FEATURES), F.lit(0.0))
    # One row of weights for every two weeks of the horizon.
    return (facts.filter(is_now).join(F.broadcast(weights), "step", "left")
            .select("property_id", "date", "on_books", F.greatest(expected, F.lit(0.0)).alias("forecast")))
