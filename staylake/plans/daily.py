"""Per-day stay facts with revenue: history daily, future daily and daily detail.

Stay days are generated next to each reservation; the ledger is summed per
owner and day first and only then joined to the days (on owner and date), so
the join sees one revenue row per stay day instead of every charge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators.children import BANDS, child_flags, with_child_flags
from ..operators.stays import expand_stay_days
from ..sources.schemas import MONEY
from .revenue import (DETAIL_SOURCES, HISTORY_SOURCES, convert_at_latest_rate, convert_currency,
                      future_revenue_pivot, history_revenue_pivot, ledger_scope, revenue_by_account, revenue_pivot)

HISTORY_REVENUE = ["room", "fb", "spa", "ski", "other"]
FUTURE_REVENUE = ["room", "fb", "other"]


def _attach_revenue(days: DataFrame, pivot: DataFrame, buckets: list[str]) -> DataFrame:
    rev = pivot.select(F.col("owner_id").alias("source_id"), "date", *buckets)
    joined = days.join(rev, ["source_id", "date"], "left")
    for b in buckets:
        joined = joined.withColumn(b, F.coalesce(F.col(b), F.lit(0).cast(MONEY)))
    return joined


def history_daily(history: DataFrame, groups: DataFrame, ledger_lines: DataFrame,
                  revenue_accounts: DataFrame, hotels: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Stay days of the history table with room nights, child flags and revenue
    in five department buckets (plus EUR amounts at the stay month's rate)."""
    days = expand_stay_days(with_child_flags(history, groups, id_col="source_id"), bedroom="bedroom")
    facts = _attach_revenue(days, history_revenue_pivot(ledger_lines, revenue_accounts), HISTORY_REVENUE)
    facts = facts.withColumn("banquet", F.lit(0).cast(MONEY)).withColumn("cots", F.lit(0))
    facts = convert_currency(facts, hotels, fx_rates, HISTORY_REVENUE + ["banquet"])
    return facts.select(
        "reservation_key", "source_id", "reservation_no", "hotel_id", "property_id", "import_date", "date",
        F.col("room_night").alias("room_nights"), "day_role", "rate_type", "status_code", "segment",
        "bedroom", "adults", "booked_on", "cancelled_on",
        *[F.coalesce(F.col(f"flag_{b}"), F.lit(0)).alias(f"flag_{b}") for b in BANDS], "cots",
        *HISTORY_REVENUE, "banquet", *[f"{c}_eur" for c in HISTORY_REVENUE + ["banquet"]],
        F.concat(F.lit("feed_history_daily_"), F.col("import_date").cast("string")).alias("batch_tag"))


def future_daily(future: DataFrame, groups: DataFrame, ledger_lines: DataFrame,
                 revenue_accounts: DataFrame, hotels: DataFrame, fx_rates: DataFrame,
                 latest_rate: bool = True) -> DataFrame:
    """Remaining stay days of each future snapshot (stay date on or after the
    import date) with room counts and revenue in three buckets.

    Months without a loaded rate are converted at each currency's latest rate,
    or left without EUR amounts if ``latest_rate`` is off."""
    flagged = with_child_flags(future, groups, band_col="future_band", id_col="source_id")
    days = (expand_stay_days(flagged, bedroom="bedroom", units="rooms")
            .filter(F.col("date") >= F.col("import_date")))
    facts = _attach_revenue(days, future_revenue_pivot(ledger_lines, revenue_accounts), FUTURE_REVENUE)
    facts = convert_currency(facts, hotels, fx_rates, FUTURE_REVENUE)
    if latest_rate:
        facts = convert_at_latest_rate(facts, hotels, fx_rates, FUTURE_REVENUE, per_currency=True)
    return facts.select(
        "reservation_key", "source_id", "reservation_no", "hotel_id", "property_id", "import_date", "date",
        F.col("room_night").alias("room_nights"), "day_role", F.lit(0).alias("rate_type"), "status_code",
        "segment", "bedroom", "adults", "rooms", "booked_on", "cancelled_on",
        *[F.coalesce(F.col(f"flag_{b}"), F.lit(0)).alias(f"flag_{b}") for b in BANDS],
        *FUTURE_REVENUE, *[f"{c}_eur" for c in FUTURE_REVENUE],
        F.concat(F.lit("feed_future_daily_"), F.col("import_date").cast("string")).alias("batch_tag"))


def daily_detail(history: DataFrame, groups: DataFrame, ledger_lines: DataFrame,
                 match_children: bool = False) -> DataFrame:
    """Net and gross per reservation, day and account for stays priced from folios.

    Room nights repeat on every account row of a day, so they must not be
    summed over accounts; lines of reservations outside the history table have
    neither day role nor room night.  Child flags are looked up by the prefixed
    reservation key, which the child table does not use, so they stay 0 as in
    the established figures; ``match_children`` looks them up by the bare id.
    """
    totals = revenue_by_account(ledger_scope(ledger_lines, DETAIL_SOURCES)).withColumnRenamed(
        "owner_id", "source_id")
    attrs = history.select("source_id", "reservation_key", "reservation_no", "hotel_id", "import_date",
                           "arrival", "departure", "rate_type", "adults", "cancelled_on")
    facts = totals.join(attrs, "source_id", "left")
    known = F.col("arrival").isNotNull()
    facts = (facts.withColumn("day_role", F.when(known, F.when(F.col("date") == F.col("arrival"), 1)
                                                 .when(F.col("date") == F.col("departure"), 3).otherwise(2)))
             .withColumn("room_nights", F.when(known, F.when(F.col("date") == F.col("departure"), 0).otherwise(1))))
    if match_children:
        flags = child_flags(history.select(F.col("source_id").alias("id")), groups)
        facts = facts.join(flags.withColumnRenamed("id", "source_id"), "source_id", "left")
    else:
        facts = facts.withColumns({f"flag_{b}": F.lit(0) for b in BANDS})
    return facts.select(
        "reservation_key", "source_id", "reservation_no", "hotel_id", "import_date", "date", "account",
        "net", "gross", "room_nights", "day_role", "rate_type", "adults", "cancelled_on",
        *[F.coalesce(F.col(f"flag_{b}"), F.lit(0)).alias(f"flag_{b}") for b in BANDS],
        F.concat(F.lit("feed_daily_detail_"), F.col("import_date").cast("string")).alias("batch_tag"))


def block_daily(ledger_lines: DataFrame, revenue_accounts: DataFrame, as_of) -> DataFrame:
    """Future daily rows straight from block lines from ``as_of`` on: per block, night, import
    date and open rooms, revenue in room, F&B and other; room count varies by night."""
    blocks = ledger_lines.filter(F.lower("source").isin("blocks_room", "blocks_f&b")
                                 & (F.col("date") >= as_date(as_of)))
    totals = (blocks.groupBy("owner_id", "account", "date", "units")
              .agg(F.sum("net").cast(MONEY).alias("net"), F.sum("gross").cast(MONEY).alias("gross")))
    piv = revenue_pivot(totals, revenue_accounts, {"room": ("Logis",), "fb": ("F&B",)},
                        keys=("owner_id", "date", "units"))
    return piv.select(F.col("owner_id").alias("block_id"), F.col("units").alias("rooms"), "date",
                      as_date(as_of).alias("import_date"), F.col("units").alias("room_nights"),
                      "room", "fb", "other")


def out_of_stay_revenue(ledger_lines: DataFrame, history: DataFrame,
                        sources: tuple[str, ...] = HISTORY_SOURCES) -> DataFrame:
    """Posted revenue the history daily table cannot show, per property, month and source.

    History daily attaches revenue to stay days only, so a line dated outside
    its owner's stay, or owned by a reservation outside the history table,
    drops out.  Together with the daily buckets these lines add up to the
    posted ledger, which makes the gap visible and reconcilable.  Stay days
    come from one explode per reservation and meet the lines in a single
    anti join on owner and date.
    """
    days = (expand_stay_days(history.select("source_id", "arrival", "departure"), bedroom=None)
            .select(F.col("source_id").alias("owner_id"), "date"))
    missing = ledger_scope(ledger_lines, sources).join(days, ["owner_id", "date"], "left_anti")
    month = [F.year("date").alias("year"), F.month("date").alias("month")]
    return (missing.groupBy("property_id", *month, "source")
            .agg(F.count("*").alias("lines"), F.sum("net").cast(MONEY).alias("net"),
                 F.sum("gross").cast(MONEY).alias("gross")))
