"""Folios (bills): newest poll, effective charges and posted revenue lines.

A charge is effective unless it was moved to another folio or routed
elsewhere.  Posted lines carry the ledger's common columns::

    folio_id, charge_id, owner_id, date, name, account, net, gross, status, source
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, local_date
from .versions import newest_by_instant

LINE_COLUMNS = ["folio_id", "charge_id", "owner_id", "date", "name", "account", "net", "gross",
                "status", "source"]


def newest_polls(folios: DataFrame) -> DataFrame:
    """Newest poll of every folio (latest ``updated`` instant)."""
    return newest_by_instant(folios, "id", "updated")


def effective_charges(polls: DataFrame) -> DataFrame:
    """One row per effective charge of the given folio versions."""
    charge = F.col("charge")
    return (polls.select(F.col("id").alias("folio_id"), "kind", F.explode("charges").alias("charge"))
            .filter(charge["movedReason"].isNull() & charge["routedTo"].isNull())
            .select("folio_id", "kind",
                    charge["id"].alias("charge_id"),
                    charge["name"].alias("name"),
                    local_date(charge["serviceDate"]).alias("service_date"),
                    charge["amount"]["netAmount"].alias("net"),
                    charge["amount"]["grossAmount"].alias("gross")))


def folio_charges(folios: DataFrame) -> DataFrame:
    return effective_charges(newest_polls(folios))


def _first_tokens(col, n: int = 2):
    return F.substring_index(col, "-", n)


def charge_owner(kind: str, folio_id: str, charge_id: str) -> Column:
    """Who a charge belongs to: the reservation named by its folio, the group member named
    by the charge itself, or the outlet folio."""
    return (F.when(F.col(kind) == "reservation", _first_tokens(F.col(folio_id)))
            .when(F.col(kind) == "booking", _first_tokens(F.col(charge_id))).otherwise(F.col(folio_id)))


def _line(df: DataFrame, owner, status, source: str) -> DataFrame:
    return df.select("folio_id", "charge_id", owner.alias("owner_id"),
                     F.col("service_date").alias("date"), "name", F.lit("0").alias("account"),
                     "net", "gross", status.alias("status"), F.lit(source).alias("source"))


def folio_lines(charges: DataFrame, latest: DataFrame) -> DataFrame:
    """Lines of reservation folios whose reservation is in house or checked out."""
    live = (latest.select(F.col("id").alias("owner_id"), F.lower("status").alias("owner_status"))
            .filter(F.col("owner_status").isin("inhouse", "checkedout")))
    lines = (charges.filter(F.col("kind") == "reservation")
             .withColumn("owner_id", _first_tokens(F.col("folio_id"))))
    joined = lines.join(live, "owner_id", "inner")
    return _line(joined, F.col("owner_id"), F.col("owner_status"), "folios")


def _posted(lines: DataFrame, as_of) -> DataFrame:
    return lines.filter(F.col("owner_id").rlike("[0-9]$")
                        & (F.col("date") <= as_date(as_of)))


def group_folio_lines(charges: DataFrame, as_of) -> DataFrame:
    """Lines of group folios, credited to the member named by the charge id."""
    lines = _line(charges.filter(F.col("kind") == "booking"), _first_tokens(F.col("charge_id")),
                  F.lit("checkedout"), "folios_Booking")
    return _posted(lines, as_of)


def external_folio_lines(charges: DataFrame, as_of) -> DataFrame:
    """Lines of outlet folios that belong to no reservation; the folio is the owner."""
    lines = _line(charges.filter(F.col("kind") == "external"), F.col("folio_id"),
                  F.lit("checkedout"), "folios_external")
    return _posted(lines, as_of)


def posted_lines(charges: DataFrame, latest: DataFrame, as_of, with_property: bool = False) -> DataFrame:
    """All posted lines (reservation, group and outlet folios), from one pass over the charges.

    Reservation and group lines take their owner's status (and, with
    ``with_property``, property) from one left join to the newest
    reservations.  Outlet lines belong to no reservation; each passes that join under
    a key of its own, so a busy outlet folio never becomes a hot join key.  Same rows as the
    union of ``folio_lines``, ``group_folio_lines`` and ``external_folio_lines``.
    """
    kind, owner = F.col("kind"), F.col("owner_id")
    stays, outlet = kind == "reservation", kind == "external"
    cols = [F.col("id").alias("_member"), F.lower("status").alias("owner_status")]
    if with_property:
        cols.append(F.col("property_id").alias("owner_property"))
    due = owner.rlike("[0-9]$") & (F.col("service_date") <= as_date(as_of))
    lines = (charges.filter(kind.isin("reservation", "booking", "external"))
             .withColumn("owner_id", charge_owner("kind", "folio_id", "charge_id")).filter(stays | due)
             .withColumn("_member", F.when(outlet, F.concat_ws("|", "folio_id", "charge_id")).otherwise(owner))
             .join(latest.select(*cols), "_member", "left")
             .filter(~stays | F.col("owner_status").isin("inhouse", "checkedout")))
    source = (F.when(stays, F.lit("folios")).when(outlet, F.lit("folios_external")).otherwise(F.lit("folios_Booking")))
    of_property = F.when(outlet, F.substring_index(owner, "-", 1)).otherwise(F.col("owner_property"))
    return lines.select(
        "folio_id", "charge_id", "owner_id", F.col("service_date").alias("date"), "name",
        F.lit("0").alias("account"), "net", "gross",
        F.when(stays, F.col("owner_status")).otherwise(F.lit("checkedout")).alias("status"), source.alias("source"),
        *([of_property.alias("property_id")] if with_property else []))


def external_stand_ins(folios: DataFrame) -> DataFrame:
    """One checked-out stand-in reservation per outlet folio with an effective charge."""
    polls = newest_polls(folios.filter(F.col("kind") == "external"))
    has_charge = F.exists("charges", lambda c: c.movedReason.isNull() & c.routedTo.isNull())
    day = local_date(F.col("created"))
    return (polls.filter(F.coalesce(has_charge, F.lit(False)))
            .select(F.col("id").alias("reservation_id"),
                    F.substring_index("id", "-", 1).alias("property_id"),
                    day.alias("booked_on"), day.alias("arrival"), day.alias("departure"),
                    F.lit("PM").alias("unit_group"), F.lit("INTERNAL").alias("rate_plan"),
                    F.lit("CheckedOut").alias("status"), F.lit(1).alias("adults")))


def changed_reservation_folios(folios: DataFrame, changed: DataFrame) -> DataFrame:
    """Reservation folios of the changed reservations (``changed`` has column ``id``)."""
    ids = folios.filter(F.col("kind") == "reservation").select(
        F.col("id").alias("folio_id"), _first_tokens(F.col("id")).alias("reservation_id")).distinct()
    return ids.join(changed.select(F.col("id").alias("reservation_id")), "reservation_id", "left_semi") \
        .select("folio_id", "reservation_id")
