"""Entry points: one ``(spark, base_dir) -> DataFrame`` job per table or report.

Every job reads the feeds and reference lists from ``<base_dir>/<table>.parquet``
and returns its result lazily, except where the job's purpose is to write a
table: those write below the session's checkpoint folder and return the
written table read back.  ``as_of`` is the run date; by default the date the
feeds were polled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import codes, text
from .functions.dates import as_date, local_date, utc_midnight
from .operators import blocks as blk
from .operators import classify, folios, ledger
from .operators import reservations as res
from .operators.children import child_flags as flags_of
from .operators.children import child_groups as groups_of
from .operators.children import with_child_flags
from .operators.merge import (PartitionedTable, changed_groups, replace_groups, rows_above_high_water,
                              upsert_by_key, upsert_snapshot)
from .operators.stays import expand_stay_days
from .operators.versions import newest_per_key
from .plans import bookings, checks, daily, forecast, ledger_updates, occupancy, pace, pos, publish, reports, revenue
from .plans import reservation_tables as tables
from .session import new_table_path, replace_table, write_table
from .sources import landing
from .sources.tables import Tables, table_path
from .streaming import availability, ingest

AS_OF = "2025-06-30"


def _latest(t: Tables) -> DataFrame:
    return res.latest_reservations(t.reservations)


def _shared_latest(t: Tables, nested: bool = True) -> DataFrame:
    """Newest reservation versions for jobs that read them in several branches.

    Written once as Parquet below the checkpoint folder, so the feed is
    deduplicated once per job instead of once per branch, and later stages
    restart from files rather than from the feed.  Without ``nested``, guests and
    time slices, which make up most of a document, are left out.
    """
    latest = _latest(t)
    return write_table(latest if nested else latest.drop("guest", "slices"), "newest_reservations")


def _all_charge_names(t: Tables) -> DataFrame:
    """Every charge name found in any folio row (all polls), each once."""
    return t.folios.select(F.explode("charges.name").alias("name")).distinct()


def _posted(t: Tables, latest: DataFrame, as_of) -> DataFrame:
    return revenue.posted_lines(latest, t.folios, as_of)


def _ledger(t: Tables, latest: DataFrame, as_of) -> DataFrame:
    return revenue.revenue_ledger(latest, t.folios, t.group_blocks, t.service_names,
                                  t.revenue_accounts, as_of)


# ---------------------------------------------------------------- feeds

def latest_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of every reservation as a flat table.

    Ids whose kept version departs before it arrives are also written to a
    quarantine table next to it."""
    latest = _latest(Tables(spark, base_dir))
    flat = latest.select(*res.LATEST_COLUMNS)
    written = write_table(flat, "latest_reservations")
    write_table(written.filter(F.col("departure") < F.col("arrival")).select("id", "arrival", "departure"),
                "latest_reservations_quarantine")
    return written


def folio_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective charges of each folio's newest poll, written as a table."""
    return write_table(folios.folio_charges(Tables(spark, base_dir).folios), "folio_charges")


def block_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every night of every distinct group block with its open rooms, written as a table."""
    return write_table(blk.block_nights(Tables(spark, base_dir).group_blocks), "block_nights")


def maintenance_daily(spark: SparkSession, base_dir: str, split_date="2025-01-01") -> DataFrame:
    """Maintenance counts per property and date, loaded in two batches: runs fetched
    before ``split_date``, then later runs on top of them."""
    runs = Tables(spark, base_dir).maintenance_counts
    keys, newest = ["property_id", "date", "kind"], [F.col("fetched_at").desc()]
    # Counts are kept by kind, so a later load replaces only the kinds it holds.
    later = F.col("fetched_at") >= F.lit(split_date).cast("timestamp")
    stored = write_table(newest_per_key(runs.filter(~later), keys, newest), "maintenance_counts")
    merged = upsert_by_key(stored, runs.filter(later), keys, newest)
    return write_table(occupancy.maintenance_daily(merged), "maintenance_daily")


def service_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.service_dictionary(Tables(spark, base_dir).service_names)


def reservation_id_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the key -> numeric id map incrementally from the central system.

    Each run loads only numbers above the stored high-water mark and upserts
    them by reservation key (the largest number wins).  The job runs the load
    twice to show that a rerun with nothing new leaves the map unchanged."""
    remote = Tables(spark, base_dir).reservation_ids
    stored = remote.limit(0)
    for _ in range(2):
        batch = rows_above_high_water(remote, stored, "reservation_no")
        merged = upsert_by_key(stored, batch, ["reservation_key"], [F.col("reservation_no").desc()])
        stored = write_table(merged, "reservation_id_map")
    return stored


def land_raw_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the feeds as JSON lines and read them back with their schemas."""
    t = Tables(spark, base_dir)
    root = new_table_path(spark, "landing")
    out = None
    for feed in ("reservations", "folios", "group_blocks"):
        landing.land_json(getattr(t, feed), root, feed)
        docs = landing.as_documents(landing.read_landed(spark, root, feed), feed)
        out = docs if out is None else out.unionByName(docs)
    return out


def incremental_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_table_path(spark, "incremental_reservations")
    return ingest.incremental_reservations(spark, table_path(base_dir, "reservations"),
                                           f"{root}/log", f"{root}/checkpoint")


def incremental_folios(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_table_path(spark, "incremental_folios")
    return ingest.incremental_folios(spark, table_path(base_dir, "folios"), f"{root}/log",
                                     f"{root}/checkpoint")


def pos_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_table_path(spark, "pos_hourly")
    return ingest.pos_hourly_stream(spark, table_path(base_dir, "pos_transactions"), f"{root}/log",
                                    f"{root}/checkpoint")


def live_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rooms sold and free per hotel and night, from the reservation feed read as a stream."""
    t, root = Tables(spark, base_dir), new_table_path(spark, "live_availability")
    return availability.live_availability(spark, table_path(base_dir, "reservations"), t.unit_groups, t.hotels,
                                          f"{root}/log", f"{root}/checkpoint")


def backfill_selection(spark: SparkSession, base_dir: str, field: str = "arrival",
                       start="2024-05-01", end="2024-06-01") -> DataFrame:
    return res.backfill_selection(_latest(Tables(spark, base_dir)), field, start, end)


# ---------------------------------------------------------------- codes and keys

def channel_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(Tables(spark, base_dir)).select("id", codes.channel_code(F.col("channel")).alias("channel_no"))


def status_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(Tables(spark, base_dir)).select(
        "id", codes.status_code(F.col("status")).alias("history_code"),
        codes.status_code(F.col("status"), future=True).alias("future_code"))


def rate_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(Tables(spark, base_dir)).select("id", codes.rate_type(F.col("rate_plan")).alias("rate_type"))


def unit_group_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return (res.unit_group_codes(_latest(t), t.unit_groups)
            .select("id", F.col("unit_group_norm").alias("unit_group"), "category_no", "bedroom"))


def market_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(Tables(spark, base_dir)).select(
        "id", codes.market_segment(F.col("segment_code"), F.col("rate_plan")).alias("segment"))


def geo_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return res.geo_keys(_latest(Tables(spark, base_dir)))


def identity_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return res.identity_keys(_latest(t), t.reservation_ids, t.hotels)


def business_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return res.business_dates(_latest(Tables(spark, base_dir)))


def reservation_scopes(spark: SparkSession, base_dir: str, as_of=AS_OF, go_live="2024-05-01",
                       lookback_days: int = 3) -> DataFrame:
    return res.scopes(_latest(Tables(spark, base_dir)), as_of, go_live, lookback_days)


def changed_reservation_folios(spark: SparkSession, base_dir: str, as_of=AS_OF,
                               lookback_days: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    scope = res.scopes(_latest(t), as_of, lookback_days=lookback_days)
    changed = scope.filter(F.col("recent") & (F.col("route") == "folios")).select("id")
    return folios.changed_reservation_folios(t.folios, changed)


# ---------------------------------------------------------------- stays and children

def stay_days(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return occupancy.stay_days(_latest(t), t.unit_groups).select("id", "date", "day_role", "room_night")


def child_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every child with its hotel's age band; the whole table is replaced each run."""
    t = Tables(spark, base_dir)
    return replace_table(groups_of(_latest(t), t.hotels, t.child_bands), "child_groups")


def child_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    latest = _shared_latest(t, nested=False)
    return flags_of(latest.select("id"), groups_of(latest, t.hotels, t.child_bands))


# ---------------------------------------------------------------- reports

def channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.channel_mix(_latest(Tables(spark, base_dir)))


def cancellation_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cancellation_rates(_latest(Tables(spark, base_dir)))


def booking_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.booking_lead_times(_latest(Tables(spark, base_dir)))


def adr_revpar(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.adr_revpar(_latest(t), t.hotels)


def length_of_stay_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.length_of_stay_mix(_latest(Tables(spark, base_dir)))


def nationality_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.nationality_mix(_latest(Tables(spark, base_dir)))


def approx_distinct_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_bookings(Tables(spark, base_dir).reservations)


def approx_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_rate_quantiles(_latest(Tables(spark, base_dir)))


def on_the_books(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return reports.on_the_books(_latest(Tables(spark, base_dir)), as_of)


def block_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    return blk.block_pickup(Tables(spark, base_dir).group_blocks)


# ---------------------------------------------------------------- occupancy

def daily_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupancy per property and day, written ordered by property, then date."""
    t = Tables(spark, base_dir)
    occ = occupancy.daily_occupancy(_latest(t), t.unit_groups).orderBy("property_id", "date")
    return write_table(occ, "daily_occupancy").orderBy("property_id", "date")


def rooms_available(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    occ = occupancy.daily_occupancy(_latest(t), t.unit_groups)
    out = occupancy.rooms_available(occ, t.hotels, occupancy.maintenance_daily(t.maintenance_counts))
    return out.select("property_id", "date", "capacity", "out_of_service", "available")


def monthly_occupancy_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rooms sold over sellable room nights per property and month."""
    t = Tables(spark, base_dir)
    occ = occupancy.daily_occupancy(_latest(t), t.unit_groups)
    return occupancy.monthly_occupancy_rate(occ, t.hotels, occupancy.maintenance_daily(t.maintenance_counts))


def house_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    latest = _shared_latest(t, nested=False)
    groups = groups_of(latest, t.hotels, t.child_bands)
    return (occupancy.house_status(latest, t.unit_groups, t.hotels, t.maintenance_counts, groups)
            .orderBy("hotel_id", "date"))


def occupancy_forecast(spark: SparkSession, base_dir: str, as_of="2025-03-31", horizon: int = 90) -> DataFrame:
    """Room nights each hotel will finally sell on each of the next nights.

    The run date is one horizon back by default, so that the outcome is in the feed."""
    return forecast.occupancy_forecast(Tables(spark, base_dir).reservations, as_of, horizon)


# ---------------------------------------------------------------- ledger lines

def room_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.room_lines(_latest(Tables(spark, base_dir)))


def included_service_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.included_service_lines(_latest(Tables(spark, base_dir)))


def prorated_stay_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.prorated_stay_lines(_latest(Tables(spark, base_dir)))


def extra_service_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the extra services booked on top of the rate."""
    return ledger.extra_service_lines(Tables(spark, base_dir).extra_services)


def expire_forecast_lines(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    latest = _latest(Tables(spark, base_dir))
    forecast = ledger.room_lines(latest).unionByName(ledger.included_service_lines(latest))
    return ledger.expire_forecast_lines(forecast, as_of).select("owner_id", "date", "account", "net", "status")


def folio_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return folios.folio_lines(folios.folio_charges(t.folios), _latest(t))


def group_folio_lines(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return folios.group_folio_lines(folios.folio_charges(Tables(spark, base_dir).folios), as_of)


def external_folio_lines(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return folios.external_folio_lines(folios.folio_charges(Tables(spark, base_dir).folios), as_of)


def block_room_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    nights = blk.block_nights(Tables(spark, base_dir).group_blocks)
    return blk.block_room_lines(nights).drop("open_units", "property_id")


def block_board_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    nights = blk.block_nights(Tables(spark, base_dir).group_blocks)
    return blk.block_board_lines(nights).drop("open_units", "name", "property_id")


def external_stand_ins(spark: SparkSession, base_dir: str) -> DataFrame:
    return folios.external_stand_ins(Tables(spark, base_dir).folios)


def block_stand_ins(spark: SparkSession, base_dir: str) -> DataFrame:
    return blk.block_stand_ins(Tables(spark, base_dir).group_blocks)


def block_night_stand_ins(spark: SparkSession, base_dir: str) -> DataFrame:
    return blk.block_night_stand_ins(Tables(spark, base_dir).group_blocks)


# ---------------------------------------------------------------- names and accounts

def stripped_reference_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    names = _all_charge_names(Tables(spark, base_dir))
    return names.select("name", text.strip_reference_tokens(F.col("name")).alias("cleaned"))


def stripped_numeric_suffixes(spark: SparkSession, base_dir: str) -> DataFrame:
    names = _all_charge_names(Tables(spark, base_dir))
    return names.select("name", text.strip_numeric_suffix(F.col("name")).alias("cleaned"))


def room_code_names(spark: SparkSession, base_dir: str) -> DataFrame:
    names = _all_charge_names(Tables(spark, base_dir))
    return names.select("name", text.room_code_name(F.col("name")).alias("cleaned"))


def keyword_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    names = _all_charge_names(Tables(spark, base_dir))
    return names.select("name", text.keyword_label(F.col("name")).alias("label"))


def canonical_service_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return classify.canonical_names(_all_charge_names(t), classify.service_dictionary(t.service_names))


def charge_accounts(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = _posted(t, _latest(t), as_of)
    out = revenue.charge_accounts(lines, t.service_names, t.revenue_accounts)
    return out.select("folio_id", "charge_id", "owner_id", "canonical", "account")


def accounts_with_fallback(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = (folios.external_folio_lines(folios.folio_charges(t.folios), as_of)
             .withColumn("property_id", F.substring_index("owner_id", "-", 1)))
    out = classify.accounts_with_fallback(lines, classify.service_dictionary(t.service_names))
    return out.select("folio_id", "charge_id", "account")


def revenue_charge_lines(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.revenue_charge_lines(_posted(t, _latest(t), as_of)).select("folio_id", "charge_id", "name", "net")


def _classified_revenue_lines(t: Tables, as_of) -> DataFrame:
    lines = revenue.revenue_charge_lines(_posted(t, _latest(t), as_of))
    return revenue.charge_accounts(lines, t.service_names, t.revenue_accounts)


def revenue_by_account(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return revenue.revenue_by_account(_classified_revenue_lines(Tables(spark, base_dir), as_of))


def distinct_charge_lines(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.distinct_charge_lines(_posted(t, _latest(t), as_of))


def revenue_in_eur(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = revenue.revenue_charge_lines(_posted(t, _latest(t), as_of))
    return revenue.revenue_in_eur(lines, t.hotels, t.fx_rates)


def latest_rate_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.latest_rate_conversion(t.hotels, t.fx_rates)


# ---------------------------------------------------------------- ledger and daily tables

def revenue_ledger(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return _ledger(t, _shared_latest(t), as_of)


def ledger_changes(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 3) -> DataFrame:
    """Store the ledger of ``days`` ago, carry it forward to ``as_of`` and list the owners whose lines changed."""
    t, since = Tables(spark, base_dir), dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    known = [feed.filter(local_date(F.col(stamp)) <= as_date(since)) for feed, stamp in
             ((t.reservations, "modified"), (t.folios, "updated"), (t.group_blocks, "modified"))]
    stored = write_table(revenue.revenue_ledger(res.latest_reservations(known[0]), *known[1:], t.service_names,
                                                t.revenue_accounts, since), "revenue_ledger")
    feeds = t.reservations, t.folios, t.group_blocks
    touched = write_table(ledger_updates.touched_owners(*feeds, since, as_of), "touched_owners")
    ledger_now = write_table(ledger_updates.carry_forward(stored, touched, *feeds, t.service_names, t.revenue_accounts, as_of),
                             "revenue_ledger")
    return ledger_updates.changed_lines(stored, touched, ledger_now, as_of)


def history_revenue_pivot(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.history_revenue_pivot(_ledger(t, _shared_latest(t), as_of), t.revenue_accounts)


def future_revenue_pivot(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.future_revenue_pivot(_ledger(t, _shared_latest(t), as_of), t.revenue_accounts)


def dedupe_prefer_source(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.dedupe_prefer_source(_ledger(t, _shared_latest(t), as_of))


def block_daily(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    nights = blk.block_nights(t.group_blocks)
    lines = blk.block_forecast_lines(nights).withColumnRenamed("open_units", "units")
    return daily.block_daily(lines, t.revenue_accounts, as_of)


def _history_table(t: Tables, latest: DataFrame, as_of) -> DataFrame:
    return tables.history_reservations(latest, t.folios, t.hotels, t.unit_groups, t.reservation_ids, as_of)


def _future_table(t: Tables, latest: DataFrame, as_of, import_dates=None) -> DataFrame:
    return tables.future_reservations(latest, t.group_blocks, t.hotels, t.unit_groups, t.reservation_ids,
                                      as_of, import_dates=import_dates)


def history_reservations(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return _history_table(t, _latest(t), as_of)


def future_reservations(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return _future_table(t, _latest(t), as_of)


def _history_daily(t: Tables, latest: DataFrame, ledger_lines: DataFrame, as_of) -> DataFrame:
    groups = groups_of(latest, t.hotels, t.child_bands)
    return daily.history_daily(_history_table(t, latest, as_of), groups, ledger_lines,
                               t.revenue_accounts, t.hotels, t.fx_rates)


def _future_daily(t: Tables, latest: DataFrame, ledger_lines: DataFrame, as_of, import_dates=None,
                  latest_rate=True) -> DataFrame:
    groups = groups_of(latest, t.hotels, t.child_bands)
    # Snapshots hold days from their import date on, so earlier revenue has no day to go to.
    ledger_lines = ledger_lines.filter(F.col("date") >= as_date(min(import_dates or [as_of])))
    return daily.future_daily(_future_table(t, latest, as_of, import_dates), groups,
                              ledger_lines, t.revenue_accounts, t.hotels, t.fx_rates, latest_rate)


def _daily_detail(t: Tables, latest: DataFrame, ledger_lines: DataFrame, as_of) -> DataFrame:
    groups = groups_of(latest, t.hotels, t.child_bands)
    return daily.daily_detail(_history_table(t, latest, as_of), groups, ledger_lines)


def _one_run(t: Tables, build, as_of, **options) -> DataFrame:
    """A daily table (``build``) as run on ``as_of``."""
    latest = _shared_latest(t)
    return build(t, latest, _ledger(t, latest, as_of), as_of, **options)


def _two_runs(t: Tables, build, before, as_of) -> tuple[DataFrame, DataFrame]:
    """A daily table (``build``) as run on two dates, from one reading of the feeds and one pricing."""
    latest = _shared_latest(t)
    priced = revenue.revenue_ledger(latest, t.folios, t.group_blocks, t.service_names, t.revenue_accounts, as_of,
                                    expire_confirmed=False)
    earlier, current = (build(t, latest, revenue.ledger_on(priced, day), day) for day in (before, as_of))
    return earlier, current


def history_daily(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return _one_run(Tables(spark, base_dir), _history_daily, as_of)


def future_daily(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return _one_run(Tables(spark, base_dir), _future_daily, as_of)


def daily_detail(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return _one_run(Tables(spark, base_dir), _daily_detail, as_of)


def out_of_stay_revenue(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Posted revenue that history daily drops because it falls outside the stays."""
    t = Tables(spark, base_dir)
    latest = _shared_latest(t)
    return daily.out_of_stay_revenue(_ledger(t, latest, as_of), _history_table(t, latest, as_of))


def future_snapshot_export(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Export the newest future-daily snapshot as CSV for downstream tools and
    return the exported rows read back with their schema."""
    # Stage the snapshots once, partitioned by import date: finding the newest
    # date and exporting it then read the written files (the export prunes to
    # one partition) instead of recomputing the ledger and stay days twice.
    days = write_table(future_daily(spark, base_dir, as_of), "future_daily_staged",
                       partition_by=["import_date"])
    newest = days.agg(F.max("import_date")).first()[0]
    snapshot = days.filter(F.col("import_date") == F.lit(newest))
    path = new_table_path(spark, "future_snapshot_export")
    snapshot.write.mode("errorifexists").option("header", True).csv(path)
    return spark.read.schema(snapshot.schema).option("header", True).csv(path)


# ---------------------------------------------------------------- bookings over time and pace

def bookings_as_seen(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Every booking as it stood on each comparison date."""
    return bookings.bookings_as_seen(Tables(spark, base_dir).reservations, reports.pace_dates(as_of))


def booking_pickup(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Room nights and revenue won and lost over the last week, per property and stay month."""
    return bookings.booking_pickup(Tables(spark, base_dir).reservations, as_of, days)


def _pace_days(t: Tables, as_of) -> DataFrame:
    """Stay days of every booking version that stood on a pace date, with EUR revenue.

    Each day carries what has been posted for it (``room_eur`` and so on) and
    what that version promised (``booked_room_eur`` and so on)."""
    dates = reports.pace_dates(as_of)
    # A booking may have stood in several versions; each gets an id of its own.
    versions = write_table(
        bookings.seen_versions(t.reservations, dates).withColumn("source_id", F.col("id"))
        .withColumn("id", F.concat_ws("@", "id", F.element_at("seen_on", 1)))
        .select("id", "source_id", "seen_on", "property_id", "status", "arrival", "departure", "cancelled_on", "adults",
                "children_ages", "unit_group", "segment_code", "rate_plan", "slices"), "seen_bookings")
    stays = (res.unit_group_codes(versions, t.unit_groups)
             .join(res.hotel_by_code2(t.hotels), F.right(F.col("property_id"), F.lit(2)) == F.col("code2"), "left")
             .select("id", "source_id", "seen_on", "hotel_id", "arrival", "departure",
                     F.coalesce("cancelled_on", F.lit(dt.date(1900, 1, 1))).alias("cancelled_on"),
                     codes.status_code(F.col("status"), future=True).alias("status_code"),
                     codes.market_segment(F.col("segment_code"), F.col("rate_plan")).alias("segment"),
                     codes.rate_type(F.col("rate_plan")).alias("rate_type"), "bedroom", "adults"))
    groups = groups_of(versions, t.hotels, t.child_bands)
    days = expand_stay_days(with_child_flags(stays, groups, id_col="id")).withColumnRenamed("room_night", "room_nights")
    days = days.filter(pace.in_any_window(F.col("date"), dates))

    promised = revenue.forecast_lines(versions.withColumn("status", F.lit("Confirmed")))
    posted = folios.posted_lines(folios.folio_charges(t.folios), _latest(t), as_of, with_property=True)
    lines = revenue.classified(promised.unionByName(posted, allowMissingColumns=True).withColumn("units", F.lit(1)),
                               t.service_names, t.revenue_accounts)
    facts = pace.with_day_revenue(days, revenue.future_revenue_pivot(lines, t.revenue_accounts))
    facts = revenue.convert_currency(facts, t.hotels, t.fx_rates, pace.AMOUNTS)
    return revenue.convert_at_latest_rate(facts, t.hotels, t.fx_rates, pace.AMOUNTS, per_currency=True)


def pace_measures(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return pace.pace_measures(_pace_days(Tables(spark, base_dir), as_of))


def pace_report(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return pace.pace_report(pace.pace_measures(_pace_days(Tables(spark, base_dir), as_of)))


def ready_snapshots(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    imports = [d + dt.timedelta(days=1) for d in reports.pace_dates(as_of)]
    return pace.ready_snapshots(_one_run(Tables(spark, base_dir), _future_daily, as_of, import_dates=imports,
                                         latest_rate=False))


# ---------------------------------------------------------------- guests and their bills

def guest_register(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Guest register of all arrived stays."""
    return bookings.guest_register(_latest(Tables(spark, base_dir)), as_of)


def billing_reconciliation(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Expected against posted revenue of every departed guest."""
    t = Tables(spark, base_dir)
    latest = _latest(t)
    owned = _posted(t, latest, as_of).filter(F.col("source") != "folios_external")
    return bookings.billing_reconciliation(latest, revenue.revenue_charge_lines(owned))


def unclassified_charges(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Posted charge names missing from the service dictionary, with the closest known name."""
    t = Tables(spark, base_dir)
    return revenue.unclassified_charges(_ledger(t, _shared_latest(t), as_of), t.service_names)


def outlet_reconciliation(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Till sales against posted restaurant folios, per hotel and day."""
    t = Tables(spark, base_dir)
    return checks.outlet_reconciliation(pos.pos_daily_revenue(t.pos_transactions, t.hotels),
                                        folios.external_folio_lines(folios.folio_charges(t.folios), as_of), t.hotels)


def lost_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations and folios that the published tables lose, written to a quarantine table."""
    t = Tables(spark, base_dir)
    return write_table(checks.lost_records(_shared_latest(t, nested=False), t.folios, t.hotels, t.unit_groups,
                                           t.reservation_ids), "lost_records")


# ---------------------------------------------------------------- merges and publishing

def replace_folio_ledger(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = 3) -> DataFrame:
    """Replace the stored lines of every re-polled folio with its newest lines.

    The stored ledger is built from each folio's oldest poll; the batch is
    every folio polled since ``as_of - lookback_days`` with the effective
    charges of its newest poll, possibly none."""
    feed = Tables(spark, base_dir).folios
    stamp = F.try_to_timestamp(F.col("updated"))
    oldest = newest_per_key(feed, ["id"], [stamp.asc_nulls_last(), F.col("updated").asc()])
    target = write_table(folios.effective_charges(oldest), "folio_ledger")
    newest = folios.newest_polls(feed)
    changed = newest.filter(stamp >= utc_midnight(F.date_sub(as_date(as_of), lookback_days)))
    batch = folios.effective_charges(changed)
    parents = changed.select(F.col("id").alias("folio_id"))
    state = replace_groups(target, batch, parents, ["folio_id"])
    return write_table(state, "folio_ledger").select("folio_id", "charge_id", "net", "gross")


def snapshot_upsert(spark: SparkSession, base_dir: str, split_date="2025-01-01") -> DataFrame:
    """Keep one row per reservation and import date, loading versions in two
    batches (before and after ``split_date``) into a table partitioned by
    import date; the second load rewrites only its own import dates."""
    raw = Tables(spark, base_dir).reservations
    versions = raw.select("id", "status", local_date(F.col("departure")).alias("departure"),
                          local_date(F.col("modified")).alias("import_date"),
                          F.try_to_timestamp(F.col("modified")).alias("modified"))
    newest_first = [F.col("modified").desc_nulls_last()]
    early = versions.filter(F.col("import_date") < as_date(split_date))
    late = versions.filter(~(F.col("import_date") < as_date(split_date)) | F.col("import_date").isNull())
    table = PartitionedTable.create(newest_per_key(early, ["id", "import_date"], newest_first),
                                    "snapshot_upsert", "import_date")
    stored = table.read(spark)
    touched = stored.join(late.select("import_date").distinct(), "import_date", "left_semi")
    merged = upsert_snapshot(touched, late.select(*stored.columns), ["id"], order=newest_first)
    table.rewrite(merged.checkpoint())
    return table.read(spark).select("id", "import_date", "status", "departure")


def _a_week_before(as_of) -> str:
    return (dt.date.fromisoformat(as_of) - dt.timedelta(days=7)).isoformat()


def _changed(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows of reservations and outlets that are new or changed since the earlier run."""
    return changed_groups(current, earlier, "source_id", ignore=("import_date", "batch_tag"))


def publish_history_reservations(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Publish the run of a week before, then what has changed since."""
    t = Tables(spark, base_dir)
    latest = _shared_latest(t)
    before = _a_week_before(as_of)
    earlier = write_table(_history_table(t, latest, before), "staged_history_reservations")
    empty = earlier.select(*publish.HISTORY_RESERVATION_COLUMNS).limit(0)
    first = write_table(publish.publish_history_reservations(empty, earlier, before),
                        "published_history_reservations")
    return publish.publish_history_reservations(first, _changed(_history_table(t, latest, as_of), earlier), as_of)


def _day_before(as_of) -> str:
    return (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()


def publish_future_reservations(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Publish yesterday's snapshot, then today's next to it."""
    t = Tables(spark, base_dir)
    latest, before = _shared_latest(t), _day_before(as_of)
    earlier = _future_table(t, latest, before)
    empty = earlier.select(*publish.HISTORY_RESERVATION_COLUMNS).limit(0)
    first = write_table(publish.publish_future_reservations(empty, earlier, before), "published_future_reservations")
    return publish.publish_future_reservations(first, _future_table(t, latest, as_of), as_of)


def publish_history_daily(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Publish the run of a week before, then the stays that have changed since."""
    before = _a_week_before(as_of)
    earlier, current = _two_runs(Tables(spark, base_dir), _history_daily, before, as_of)
    earlier = write_table(earlier, "staged_history_daily")
    first = write_table(publish.publish_history_daily(earlier.limit(0), earlier, before), "published_history_daily")
    current = write_table(current, "staged_history_daily")
    return publish.publish_history_daily(first, _changed(current, earlier), as_of)


def publish_future_daily(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Publish yesterday's snapshot days, then today's next to them."""
    before = _day_before(as_of)
    earlier, current = _two_runs(Tables(spark, base_dir), _future_daily, before, as_of)
    first = write_table(publish.publish_future_daily(earlier.limit(0), earlier, before), "published_future_daily")
    return publish.publish_future_daily(first, current, as_of)


def publish_daily_detail(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Publish the run of a week before, then the stays that have changed since."""
    before = _a_week_before(as_of)
    earlier, current = _two_runs(Tables(spark, base_dir), _daily_detail, before, as_of)
    earlier = write_table(earlier, "staged_daily_detail")
    first = write_table(publish.publish_daily_detail(earlier.limit(0), earlier, before), "published_daily_detail")
    current = write_table(current, "staged_daily_detail")
    return publish.publish_daily_detail(first, _changed(current, earlier), as_of)


def publish_house_status(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = house_status(spark, base_dir)
    return publish.publish_house_status(staged.limit(0), staged)


def purge_legacy_feed(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """The published future days without the legacy system's recent rows, once the new feed has delivered."""
    published = Tables(spark, base_dir).published_future
    delivered = publish.recent_import_dates(published.filter(F.col("batch_tag").contains("_new_")), as_of)
    return publish.purge_legacy_feed(published, delivered, as_of, legacy_tag="%guestfuturedaily_2%")


def recent_import_dates(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    latest = _latest(t)
    dates = [dt.date.fromisoformat(as_of) - dt.timedelta(days=k) for k in range(5)]
    staged = _future_table(t, latest, as_of, import_dates=dates)
    return publish.recent_import_dates(staged, as_of)


# ---------------------------------------------------------------- till revenue

def pos_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pos.pos_daily_revenue(t.pos_transactions, t.hotels)


def pos_stand_ins(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pos.pos_stand_ins(pos.pos_daily_revenue(t.pos_transactions, t.hotels), t.hotels)


def virtual_outlet_ids(spark: SparkSession, base_dir: str, year: int = 2025,
                       outlets: tuple[str, ...] = ("F&B",)) -> DataFrame:
    """Append stand-in outlet ids for ``year``; a second run appends nothing."""
    hotels = Tables(spark, base_dir).hotels
    stored = write_table(pos.virtual_outlet_ids(hotels, year, outlets), "virtual_outlet_ids")
    again = pos.virtual_outlet_ids(hotels, year, outlets, existing=stored)
    return stored.unionByName(again)
