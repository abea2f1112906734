"""Carry the revenue ledger forward: price only what changed since the last run.

An owner (a reservation, an outlet folio or a group block) is *touched* if one of
its documents arrived since, or if one of its charges has come due.  Only the
lines of touched owners are built and classified anew; all others are kept, less
the forecast lines that have expired.  The result equals a full rebuild.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, local_date
from ..operators.folios import charge_owner
from ..operators.ledger import expire_forecast_lines, is_expired
from ..operators.merge import replace_groups
from ..operators.reservations import latest_reservations
from ..session import write_table
from ..sources.schemas import MONEY
from . import revenue


def touched_owners(reservations: DataFrame, folios: DataFrame, blocks: DataFrame, since, as_of) -> DataFrame:
    """Owners (``owner_id``) whose lines may differ between the runs of ``since`` and ``as_of``."""
    def new(feed, column):
        return feed.filter(local_date(F.col(column)) > as_date(since))

    charges = folios.select("id", "kind", F.explode_outer("charges").alias("charge"))
    owned = charges.select("id", "kind", charge_owner("kind", "id", "charge.id").alias("owner_id"),
                           local_date(F.col("charge.serviceDate")).alias("date"))
    # A new poll may have dropped charges, so the owners in all polls of the folio count.
    polled = owned.join(new(folios, "updated").select("id").distinct(), "id", "left_semi")
    due = owned.filter((F.col("date") > as_date(since)) & (F.col("date") <= as_date(as_of)) & (F.col("kind") != "reservation"))
    found = [polled.select("owner_id"), due.select("owner_id"),
             new(reservations, "modified").select(F.col("id").alias("owner_id")),
             new(blocks, "modified").select(F.col("id").alias("owner_id"))]
    return reduce(DataFrame.unionByName, found).filter("owner_id IS NOT NULL").distinct()


def carry_forward(stored: DataFrame, touched: DataFrame, reservations: DataFrame, folios: DataFrame, blocks: DataFrame,
                  service_names: DataFrame, revenue_accounts: DataFrame, as_of) -> DataFrame:
    """The ledger of ``as_of``, from the ``stored`` one and new lines of the ``touched`` owners."""
    def of_touched(feed):
        return feed.join(touched, feed["id"] == touched["owner_id"], "left_semi")

    # Every poll of a folio that ever charged a touched owner, so that its newest one is known.
    charged = (folios.select("id", "kind", F.explode("charges.id").alias("charge_id"))
               .select("id", charge_owner("kind", "id", "charge_id").alias("owner_id"))
               .join(touched, "owner_id", "left_semi").select("id").distinct())
    polls = folios.join(write_table(charged, "touched_folios"), "id", "left_semi")
    lines = revenue.ledger_lines(latest_reservations(of_touched(reservations)), polls, of_touched(blocks), as_of)
    priced = revenue.classified(lines.join(touched, "owner_id", "left_semi"), service_names, revenue_accounts)
    return replace_groups(expire_forecast_lines(stored, as_of), priced, touched, ["owner_id"])


def compare_ledgers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Owners whose lines differ: lines removed and added, and the owner's net in both ledgers.

    Lines are compared on all columns but the canonical name; repeats count.
    """
    columns = [c for c in before.columns if c != "canonical"]
    both = (before.select(*columns, F.lit(True).alias("_old")).unionByName(after.select(*columns, F.lit(False).alias("_old"))))
    lines = both.groupBy(*columns).agg(F.count_if("_old").alias("_before"), F.count_if(~F.col("_old")).alias("_after"))
    extra = F.col("_before") - F.col("_after")

    def net(count):
        return F.coalesce(F.sum(F.col("net") * F.col(count).cast("decimal(10,0)")), F.lit(0)).cast(MONEY)

    return (lines.groupBy("owner_id").agg(
        F.sum(F.greatest(extra, F.lit(0))).alias("lines_removed"), F.sum(F.greatest(-extra, F.lit(0))).alias("lines_added"),
        net("_before").alias("net_before"), net("_after").alias("net_after"))
        .filter("lines_removed + lines_added > 0"))


def changed_lines(stored: DataFrame, touched: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """``compare_ledgers`` over the owners that can differ: touched ones and those with expired lines."""
    columns = stored.columns
    owners = touched.unionByName(stored.filter(is_expired(as_of)).select("owner_id")).distinct()
    return compare_ledgers(*[table.join(owners, "owner_id", "left_semi").select(*columns) for table in (stored, ledger)])
