"""Forecast ledger lines from reservation time slices, and ledger maintenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import pricing_route
from ..functions.dates import as_date
from ..sources.schemas import MONEY
from .versions import newest_per_key

DEFAULT_NET_FACTOR = 0.90


def slice_priced(latest: DataFrame) -> DataFrame:
    """Reservations priced from their time slices (confirmed, cancelled, no-show)."""
    return latest.filter(pricing_route(F.col("status")) == "slices")


def _forecast_status():
    return F.when(F.lower("status") == "confirmed", F.lit("confirmed")).otherwise(F.lit("canceled_noshow"))


def room_lines(latest: DataFrame) -> DataFrame:
    """One room line per time slice of slice-priced reservations."""
    s = F.col("s")
    return (slice_priced(latest)
            .select(F.col("id").alias("owner_id"), _forecast_status().alias("status"),
                    F.explode("slices").alias("s"))
            .select("owner_id", s["serviceDate"].alias("date"), s["unitGroup"]["code"].alias("name"),
                    F.lit("0").alias("account"), s["baseAmount"]["netAmount"].alias("net"),
                    s["baseAmount"]["grossAmount"].alias("gross"), "status",
                    F.lit("timeslices_room").alias("source")))


def included_service_lines(latest: DataFrame) -> DataFrame:
    """One line per service included in the rate, per time slice."""
    x = F.col("x")
    return (slice_priced(latest)
            .select(F.col("id").alias("owner_id"), _forecast_status().alias("status"),
                    F.explode("slices").alias("s"))
            .select("owner_id", "status", F.col("s.serviceDate").alias("date"),
                    F.explode("s.includedServices").alias("x"))
            .select("owner_id", "date", x["service"]["name"].alias("name"),
                    x["service"]["code"].alias("account"), x["amount"]["netAmount"].alias("net"),
                    x["amount"]["grossAmount"].alias("gross"), "status",
                    F.lit("timeslices_services").alias("source")))


def forecast_lines(latest: DataFrame) -> DataFrame:
    """Room and included-service lines of slice-priced reservations in one pass.

    Each slice yields its room line followed by one line per included
    service, generated inside the task with ``inline``; the reservation's
    property travels along, so no join is needed.
    """
    s = F.col("s")
    room = F.struct(s["serviceDate"].alias("date"), s["unitGroup"]["code"].alias("name"),
                    F.lit("0").alias("account"), s["baseAmount"]["netAmount"].alias("net"),
                    s["baseAmount"]["grossAmount"].alias("gross"), F.lit("timeslices_room").alias("source"))
    services = F.transform(
        F.coalesce(s["includedServices"], F.array()),
        lambda x: F.struct(s["serviceDate"].alias("date"), x["service"]["name"].alias("name"),
                           x["service"]["code"].alias("account"), x["amount"]["netAmount"].alias("net"),
                           x["amount"]["grossAmount"].alias("gross"),
                           F.lit("timeslices_services").alias("source")))
    return (slice_priced(latest)
            .select(F.col("id").alias("owner_id"), "property_id", _forecast_status().alias("status"),
                    F.explode("slices").alias("s"))
            .select("owner_id", "property_id", "status", F.inline(F.concat(F.array(room), services)))
            .select("owner_id", "property_id", "date", "name", "account", "net", "gross", "status", "source"))


def prorated_stay_lines(latest: DataFrame, net_factors: dict[str, float] | None = None,
                        default_factor: float = DEFAULT_NET_FACTOR) -> DataFrame:
    """Spread the gross total evenly over the nights; net is a share of gross."""
    factor = F.lit(default_factor)
    for prop, value in (net_factors or {}).items():
        factor = F.when(F.col("property_id") == prop, F.lit(value)).otherwise(factor)
    stays = latest.filter(F.col("nights") > 0)
    gross = F.col("total_gross").cast("double") / F.col("nights")
    return (stays.select(F.col("id").alias("owner_id"), "arrival", "nights",
                         gross.alias("gross"), factor.alias("factor"),
                         F.explode(F.sequence(F.lit(0), F.col("nights") - 1)).alias("i"))
            .select("owner_id", F.date_add("arrival", F.col("i")).alias("date"),
                    (F.col("gross") * F.col("factor")).alias("net"), "gross"))


def extra_service_lines(polls: DataFrame) -> DataFrame:
    """One line per reservation, extra service and date, from the newest poll.

    ``polls`` hold ``reservation_id``, ``fetched_at`` and the nested ``services``.  A
    service is known by its code, ignoring case, or by its name where the code is
    missing; booked twice for one date it gives one line with the sum.
    """
    newest = newest_per_key(polls, ["reservation_id"], [F.col("fetched_at").desc_nulls_last()])
    d = F.col("d")
    dated = (newest.select("reservation_id", F.explode("services").alias("s"))
             .select("reservation_id", "s.service", F.explode("s.dates").alias("d")))
    code, name = F.col("service.code"), F.col("service.name")
    return (dated.groupBy(F.col("reservation_id").alias("owner_id"), d["serviceDate"].alias("date"),
                          F.lower(F.coalesce(code, name)).alias("known_by"))
            .agg(F.min(name).alias("name"), F.min(code).alias("account"),
                 F.sum(d["amount"]["netAmount"]).cast(MONEY).alias("net"),
                 F.sum(d["amount"]["grossAmount"]).cast(MONEY).alias("gross"))
            .select("owner_id", "date", "name", "account", "net", "gross", F.lit("services").alias("source")))


def is_expired(as_of) -> Column:
    """Whether a line forecasts a confirmed stay before ``as_of``; a NULL status or date never has."""
    return F.coalesce((F.lower("status") == "confirmed") & (F.col("date") < as_date(as_of)), F.lit(False))


def expire_forecast_lines(ledger: DataFrame, as_of) -> DataFrame:
    """Drop confirmed forecast lines dated before ``as_of``; NULL status or date stay."""
    return ledger.filter(~is_expired(as_of))
