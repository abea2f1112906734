"""Children of reservations and their age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookups import min_per_key

BANDS = ("child1", "child2", "child3", "child4")


def band_table(child_bands: DataFrame) -> DataFrame:
    """Hotel-specific bands, one row per hotel and age (repeats are copies)."""
    return (child_bands.filter(F.col("hotel_id").isNotNull())
            .groupBy("hotel_id", "age")
            .agg(F.min("history_band").alias("history_band"), F.min("future_band").alias("future_band")))


def default_band_table(child_bands: DataFrame) -> DataFrame:
    """Bands that apply to hotels without their own (NULL hotel)."""
    return (child_bands.filter(F.col("hotel_id").isNull()).groupBy("age")
            .agg(F.min("history_band").alias("default_history_band"),
                 F.min("future_band").alias("default_future_band")))


def child_groups(latest: DataFrame, hotels: DataFrame, child_bands: DataFrame,
                 use_default_bands: bool = False) -> DataFrame:
    """One row per child (repeats kept) with its hotel's age band.

    Children of hotels without a band for their age get NULL bands; with
    ``use_default_bands`` the hotel-independent bands fill those gaps.
    """
    by_property = min_per_key(hotels, "property_id", "hotel_id")
    kids = (latest.select(F.col("id").alias("reservation_id"), "property_id",
                          F.explode("children_ages").alias("age"))
            .join(by_property, "property_id", "left"))
    out = kids.join(band_table(child_bands), ["hotel_id", "age"], "left")
    if use_default_bands:
        out = (out.join(default_band_table(child_bands), "age", "left")
               .withColumn("history_band", F.coalesce("history_band", "default_history_band"))
               .withColumn("future_band", F.coalesce("future_band", "default_future_band")))
    return out.select("reservation_id", "hotel_id", "age", "history_band", "future_band")


def band_flags(groups: DataFrame, band_col: str = "history_band", id_col: str = "id") -> DataFrame:
    """Presence flags of the four bands, one row per reservation that has children."""
    return groups.groupBy(F.col("reservation_id").alias(id_col)).agg(
        *[F.max(F.when(F.col(band_col) == b, 1).otherwise(0)).alias(f"flag_{b}") for b in BANDS])


def _filled(df: DataFrame) -> DataFrame:
    return df.withColumns({f"flag_{b}": F.coalesce(F.col(f"flag_{b}"), F.lit(0)).cast("int") for b in BANDS})


def child_flags(ids: DataFrame, groups: DataFrame, band_col: str = "history_band",
                id_col: str = "id") -> DataFrame:
    """Presence flags of the four bands per reservation (two children in a band give 1)."""
    out = ids.select(id_col).join(band_flags(groups, band_col, id_col), id_col, "left")
    return _filled(out).select(id_col, *[f"flag_{b}" for b in BANDS])


def with_child_flags(df: DataFrame, groups: DataFrame, band_col: str = "history_band",
                     id_col: str = "id") -> DataFrame:
    """Add the four flags to rows keyed by ``id_col``; 0 where there are no children.

    Join at reservation grain, before stays are expanded into days: one row
    per reservation meets the flags, instead of one row per stay day.
    """
    return _filled(df.join(band_flags(groups, band_col, id_col), id_col, "left"))
