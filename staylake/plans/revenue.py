"""Revenue ledger, account classification, department pivots and currency.

The ledger is the union of forecast lines (time slices, blocks) and posted
lines (folios), classified once per distinct charge name.  Totals are summed
per owner, account and day before any join to reference lists, so joins see
the aggregated rows, not the raw charges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.text import is_non_revenue, room_code_name
from ..operators import blocks as blk
from ..operators import classify, folios, ledger
from ..operators.lookups import min_per_key
from ..operators.merge import update_where
from ..session import write_table
from ..sources.schemas import MONEY

LEDGER_COLUMNS = ["owner_id", "property_id", "date", "folio_id", "charge_id", "name", "canonical",
                  "account", "net", "gross", "status", "source", "units"]

HISTORY_SOURCES = ("folios", "folios_booking", "folios_external")
DETAIL_SOURCES = ("folios",)

HISTORY_BUCKETS = {"room": ("Logis",), "fb": ("F&B",), "spa": ("Spa",), "ski": ("Ski",)}
FUTURE_BUCKETS = {"room": ("Logis",), "fb": ("F&B",)}


def posted_lines(latest: DataFrame, folio_feed: DataFrame, as_of) -> DataFrame:
    """Posted lines of reservation, group and outlet folios."""
    return folios.posted_lines(folios.folio_charges(folio_feed), latest, as_of)


def revenue_charge_lines(lines: DataFrame) -> DataFrame:
    """Posted lines without tips and deposits; NULL names stay."""
    return lines.filter(~is_non_revenue(F.col("name")))


def charge_accounts(lines: DataFrame, service_names: DataFrame, revenue_accounts: DataFrame) -> DataFrame:
    """Account of each posted line from its canonical name, prefix list and outlet."""
    rules = classify.service_dictionary(service_names)
    return classify.classify_accounts(lines, rules, revenue_accounts)


def revenue_ledger(latest: DataFrame, folio_feed: DataFrame, block_feed: DataFrame,
                   service_names: DataFrame, revenue_accounts: DataFrame, as_of,
                   expire_confirmed: bool = True) -> DataFrame:
    """Forecast and posted revenue lines, classified by canonical name and account.

    Forecast: room and included-service lines of slice-priced reservations,
    room and board lines of open block nights.  Posted: effective folio
    charges.  Tips and deposits are dropped.  Canonical names start from the
    room-code names and are replaced by the last dictionary entry contained
    in the raw name.  With ``expire_confirmed``, confirmed forecast lines dated
    before ``as_of`` are removed.
    """
    lines = ledger_lines(latest, folio_feed, block_feed, as_of, expire_confirmed)
    return classified(lines, service_names, revenue_accounts)


def ledger_lines(latest: DataFrame, folio_feed: DataFrame, block_feed: DataFrame, as_of,
                 expire_confirmed: bool = True) -> DataFrame:
    """Forecast and posted lines of the ledger, not classified yet."""
    forecast = forecast_lines(latest)
    posted = folios.posted_lines(folios.folio_charges(folio_feed), latest, as_of, with_property=True)
    block_lines = (blk.block_forecast_lines(blk.block_nights(block_feed))
                   .drop("night_index").withColumnRenamed("open_units", "units"))
    lines = (forecast.unionByName(posted, allowMissingColumns=True)
             .unionByName(block_lines, allowMissingColumns=True))
    if expire_confirmed:
        lines = ledger.expire_forecast_lines(lines, as_of)
    return lines


def ledger_on(ledger_lines: DataFrame, as_of) -> DataFrame:
    """The ledger of ``as_of``, from one of a later date that kept its expired lines.

    Group and outlet charges not yet due on ``as_of`` are left out."""
    not_due = F.lower("source").isin("folios_booking", "folios_external") & (F.col("date") > as_date(as_of))
    return ledger.expire_forecast_lines(ledger_lines.filter(~F.coalesce(not_due, F.lit(False))), as_of)


def classified(lines: DataFrame, service_names: DataFrame, revenue_accounts: DataFrame) -> DataFrame:
    """Ledger lines, without tips and deposits, with their canonical name and account."""
    # The unclassified lines feed three steps (distinct names, name labels,
    # accounts); writing them once below the checkpoint folder cuts the
    # lineage so the feeds are not re-read and re-deduplicated for each step.
    lines = write_table(revenue_charge_lines(lines), "ledger_lines")
    rules = classify.service_dictionary(service_names)
    canonical = classify.canonical_names(lines.select("name"), rules).select(
        "name", F.when(F.col("priority").isNotNull(), F.col("canonical"))
        .otherwise(room_code_name(F.col("name"))).alias("canonical"))
    # Most lines bear one of a few names, such as a room type.  Once the names are written
    # their size is known: unless they are very many, they go to every task, and no task has
    # to gather and sort all lines of a frequent name.
    canonical = write_table(canonical, "canonical_names")
    out = classify.classify_accounts(lines, rules, revenue_accounts, canonical)
    return out.select(*LEDGER_COLUMNS)


def forecast_lines(bookings: DataFrame) -> DataFrame:
    """Room and included-service lines of slice-priced bookings.

    Room prices carry no service; they are room revenue like block room lines."""
    return update_where(ledger.forecast_lines(bookings), F.col("source") == "timeslices_room",
                        {"account": F.lit(blk.ROOM_ACCOUNT)})


def unclassified_charges(ledger: DataFrame, service_names: DataFrame) -> DataFrame:
    """Posted names that no dictionary rule covers, with their revenue and the closest known name.

    Names that a rule labels as non-revenue are no gap; lines without a name are left out."""
    rules = classify.service_dictionary(service_names)
    gaps = write_table(
        ledger.filter((F.col("account") == "0") & F.col("name").isNotNull()
                      & F.lower("source").isin(*[s.lower() for s in HISTORY_SOURCES]))
        .groupBy("name").agg(F.count("*").alias("lines"), F.sum("net").cast(MONEY).alias("net"),
                             F.min("date").alias("first_date"), F.max("date").alias("last_date")), "unclassified_names")
    known = classify.canonical_names(gaps, rules).filter("priority IS NOT NULL")
    unknown = gaps.join(known, "name", "left_anti")
    return unknown.join(classify.closest_patterns(unknown, rules), "name", "left")


def revenue_by_account(lines: DataFrame) -> DataFrame:
    """Exact net and gross sums per owner, account and day."""
    return (lines.groupBy("owner_id", "account", "date")
            .agg(F.sum("net").cast(MONEY).alias("net"), F.sum("gross").cast(MONEY).alias("gross")))


def ledger_scope(ledger_lines: DataFrame, sources: tuple[str, ...] | None) -> DataFrame:
    """Lines with an account, from the given sources (compared ignoring case)."""
    scoped = ledger_lines.filter(F.col("account").isNotNull())
    if sources is not None:
        scoped = scoped.filter(F.lower("source").isin(*[s.lower() for s in sources]))
    return scoped


def revenue_pivot(totals: DataFrame, revenue_accounts: DataFrame,
                  buckets: dict[str, tuple[str, ...]],
                  keys: tuple[str, ...] = ("owner_id", "date")) -> DataFrame:
    """Per owner and day: net split into department buckets; the rest is ``other``."""
    departments = min_per_key(revenue_accounts, "account", "department")
    joined = totals.join(departments, "account", "left")
    dept = F.col("department")
    named = [d for group in buckets.values() for d in group]
    aggs = [F.sum("net").cast(MONEY).alias("total_net"), F.sum("gross").cast(MONEY).alias("total_gross")]
    for bucket, depts in buckets.items():
        aggs.append(F.sum(F.when(dept.isin(*depts), F.col("net")).otherwise(0)).cast(MONEY).alias(bucket))
    other = dept.isNull() | ~dept.isin(*named)
    aggs.append(F.sum(F.when(other, F.col("net")).otherwise(0)).cast(MONEY).alias("other"))
    return joined.groupBy(*keys).agg(*aggs)


def history_revenue_pivot(ledger_lines: DataFrame, revenue_accounts: DataFrame) -> DataFrame:
    totals = revenue_by_account(ledger_scope(ledger_lines, HISTORY_SOURCES))
    return revenue_pivot(totals, revenue_accounts, HISTORY_BUCKETS)


def future_revenue_pivot(ledger_lines: DataFrame, revenue_accounts: DataFrame) -> DataFrame:
    totals = revenue_by_account(ledger_scope(ledger_lines, None))
    return revenue_pivot(totals, revenue_accounts, FUTURE_BUCKETS)


def fx_table(fx_rates: DataFrame) -> DataFrame:
    """One rate per currency, year and month (repeated rows are copies)."""
    return fx_rates.groupBy("currency", "year", "month").agg(F.min("rate").alias("rate"))


def to_eur(amount, rate):
    """Amount in EUR (rates are units per EUR); NULL without a rate."""
    return F.try_divide(amount.cast(MONEY), rate).cast("double")


def revenue_in_eur(lines: DataFrame, hotels: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Posted revenue per hotel and service month, locally and in EUR."""
    hotel = min_per_key(hotels, "property_id", "hotel_id", "currency")
    totals = (lines.withColumn("property_id", F.substring_index("owner_id", "-", 1))
              .join(hotel, "property_id", "inner")
              .groupBy("hotel_id", F.year("date").alias("year"), F.month("date").alias("month"))
              .agg(F.sum("net").cast(MONEY).alias("net"), F.sum("gross").cast(MONEY).alias("gross")))
    with_cur = totals.join(min_per_key(hotels, "hotel_id", "currency"), "hotel_id", "left")
    rated = with_cur.join(fx_table(fx_rates), ["currency", "year", "month"], "left")
    return rated.select("hotel_id", "year", "month", "currency", "net", "gross", "rate",
                        to_eur(F.col("net"), F.col("rate")).alias("net_eur"),
                        to_eur(F.col("gross"), F.col("rate")).alias("gross_eur"))


def convert_currency(facts: DataFrame, hotels: DataFrame, fx_rates: DataFrame, columns: list[str],
                     hotel_col: str = "hotel_id", date_col: str = "date") -> DataFrame:
    """Add ``<col>_eur`` for each column at the rate of the hotel's currency for the month."""
    currency = min_per_key(hotels, "hotel_id", "currency").withColumnRenamed("hotel_id", hotel_col)
    keyed = (facts.join(currency, hotel_col, "left")
             .withColumn("_year", F.year(date_col)).withColumn("_month", F.month(date_col)))
    rates = fx_table(fx_rates).select("currency", F.col("year").alias("_year"),
                                      F.col("month").alias("_month"), F.col("rate").alias("_rate"))
    out = keyed.join(rates, ["currency", "_year", "_month"], "left")
    for c in columns:
        out = out.withColumn(f"{c}_eur", to_eur(F.col(c), F.col("_rate")))
    return out.drop("_year", "_month", "_rate", "currency")


def latest_rate_conversion(hotels: DataFrame, fx_rates: DataFrame, per_currency: bool = False) -> DataFrame:
    """Rate of the newest loaded period per hotel.

    By default the period is the largest year together with the largest month,
    each taken over the whole rate table (so December and January loaded
    together find no rate).  ``per_currency`` takes each currency's own newest
    month instead.
    """
    rates = fx_table(fx_rates)
    hotel = hotels.select("hotel_id", "currency")
    if per_currency:
        newest = (rates.groupBy("currency")
                  .agg(F.max_by(F.struct("year", "month", "rate"), F.struct("year", "month")).alias("n"))
                  .select("currency", F.col("n.year").alias("latest_year"),
                          F.col("n.month").alias("latest_month"), F.col("n.rate").alias("latest_rate")))
        return hotel.join(newest, "currency", "left").select(
            "hotel_id", "currency", "latest_year", "latest_month", "latest_rate")
    period = rates.agg(F.max("year").alias("y"), F.max("month").alias("m")).first()
    year, month = period["y"], period["m"]
    at_period = rates.filter((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
    return (hotel.join(at_period.select("currency", F.col("rate").alias("latest_rate")), "currency", "left")
            .select("hotel_id", "currency", F.lit(year).cast("int").alias("latest_year"),
                    F.lit(month).cast("int").alias("latest_month"), "latest_rate"))


def convert_at_latest_rate(facts: DataFrame, hotels: DataFrame, fx_rates: DataFrame, columns: list[str],
                           pending: str = "room_eur", per_currency: bool = False,
                           hotel_col: str = "hotel_id") -> DataFrame:
    """Fill ``<col>_eur`` at the newest loaded rate where ``pending`` is still NULL.

    Rows converted at their stay month's rate keep their amounts; rows whose
    month had no rate yet (future stays) take the latest rate chosen by
    ``latest_rate_conversion``, and stay NULL where even that is missing.
    """
    rates = latest_rate_conversion(hotels, fx_rates, per_currency).select(
        F.col("hotel_id").alias(hotel_col), F.col("latest_rate").alias("_latest_rate"))
    joined = facts.join(rates, hotel_col, "left")
    filled = update_where(joined, F.col(pending).isNull(),
                          {f"{c}_eur": to_eur(F.col(c), F.col("_latest_rate")) for c in columns})
    return filled.drop("_latest_rate")


def distinct_charge_lines(lines: DataFrame) -> DataFrame:
    """One row per owner, date, name, net and source, counting merged lines."""
    return (lines.groupBy("owner_id", "date", "name", "net", "source")
            .agg(F.count("*").alias("lines_merged")))


def dedupe_prefer_source(ledger_lines: DataFrame) -> DataFrame:
    """One line per owner, date, property, name and net; a folio line wins.

    Ties among lines of equal preference are broken by source, then charge id,
    so reruns keep the same line.
    """
    keys = ["owner_id", "date", "property_id", "name", "net"]
    preferred = F.when(F.lower("source") == "folios", 0).otherwise(1)
    window = Window.partitionBy(*keys).orderBy(
        preferred, F.col("source").asc_nulls_last(), F.col("charge_id").asc_nulls_last(),
        F.col("account").asc_nulls_last())
    # Few lines repeat, so dropping repeats before the shuffle would sort whole input
    # splits in memory for little; the lines are dealt out first.
    return (ledger_lines.repartition(*keys).withColumn("_rank", F.row_number().over(window))
            .filter(F.col("_rank") == 1).drop("_rank"))
