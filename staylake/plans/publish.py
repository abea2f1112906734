"""Publishing staged tables to the reporting layer.

Each publisher selects the recent, numerically keyed rows of a staged table
and merges them into the published table by its key (anti-join + union), so
re-publishing the same batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import LEGACY_FEED_HOTELS, UNPUBLISHED_HOTELS
from ..functions.dates import as_date
from ..operators.merge import replace_groups, upsert_by_key
from .reservation_tables import GUEST_COLUMNS

HISTORY_RESERVATION_COLUMNS = [
    "reservation_no", "lead_no", "hotel_id", "reservation_key", "source_id", "booking_id", "arrival",
    "departure", "booked_on", "cancelled_on", "import_date", "status_code", "channel_no", "rate_plan",
    "rate_type", "unit_group", "category_no", "bedroom", "segment", "nationality_key", "residence_key",
    "adults", "children_ages", "rooms", "batch_tag", *GUEST_COLUMNS,
]


def _recent(df: DataFrame, as_of, days: int, col: str = "import_date") -> DataFrame:
    return df.filter(F.col(col) >= F.date_sub(as_date(as_of), days))


def publishable(df: DataFrame, excluded_hotels=UNPUBLISHED_HOTELS) -> DataFrame:
    """Rows with a numeric id, outside the excluded hotels (a NULL hotel fails)."""
    out = df.filter(F.col("reservation_no").isNotNull())
    if excluded_hotels:
        out = out.filter(F.coalesce(~F.col("hotel_id").isin(*excluded_hotels), F.lit(False)))
    return out


def publish_history_reservations(target: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    batch = publishable(_recent(staged, as_of, 3)).select(*HISTORY_RESERVATION_COLUMNS)
    return upsert_by_key(target.select(*HISTORY_RESERVATION_COLUMNS), batch, ["reservation_no"],
                         [F.col("import_date").desc()])


def recent_import_dates(staged: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Import dates of the last ``days`` days that hold a mapped row."""
    return (_recent(staged, as_of, days).filter(F.col("reservation_no").isNotNull())
            .select("import_date").distinct())


def purge_legacy_feed(target: DataFrame, recent_imports: DataFrame, as_of,
                      hotels=LEGACY_FEED_HOTELS, legacy_tag: str = "%guestfuturereservation_2%") -> DataFrame:
    """Drop the legacy system's recent rows for the listed hotels, once the new
    feed has delivered an import (``recent_imports`` is not empty)."""
    if recent_imports.limit(1).count() == 0:
        return target
    legacy = (F.col("hotel_id").isin(*hotels) & F.col("batch_tag").like(legacy_tag)
              & (F.col("import_date") >= F.date_sub(as_date(as_of), 3)))
    return target.filter(~F.coalesce(legacy, F.lit(False)))


def publish_future_reservations(target: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    """Upsert snapshot rows tagged in the last ten days, then purge legacy rows."""
    cols = [c for c in HISTORY_RESERVATION_COLUMNS]
    batch = publishable(_recent(staged, as_of, 10), excluded_hotels=()).select(*cols)
    merged = upsert_by_key(target.select(*cols), batch, ["reservation_no", "batch_tag"])
    return purge_legacy_feed(merged, recent_import_dates(staged, as_of), as_of)


def publish_history_daily(target: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    """Replace every published row of each recently staged reservation number."""
    batch = publishable(_recent(staged, as_of, 3)).select(*target.columns)
    parents = batch.select("reservation_no").distinct()
    return replace_groups(target, batch, parents, ["reservation_no"])


def publish_future_daily(target: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    """Upsert recent future daily rows, then purge the legacy feed's rows."""
    batch = publishable(_recent(staged, as_of, 3), excluded_hotels=()).select(*target.columns)
    merged = upsert_by_key(target, batch, ["reservation_no", "date", "import_date"])
    return purge_legacy_feed(merged, recent_import_dates(staged, as_of), as_of, legacy_tag="%guestfuturedaily_2%")


def publish_daily_detail(target: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    batch = publishable(_recent(staged, as_of, 3), excluded_hotels=()).select(*target.columns)
    return upsert_by_key(target, batch, ["reservation_no", "date", "account"])


def publish_house_status(target: DataFrame, staged: DataFrame) -> DataFrame:
    return upsert_by_key(target, staged.select(*target.columns), ["property_id", "date"])
