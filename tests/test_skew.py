"""Results stay the same when one key holds most of the rows.

The skewed tables are built here from the smallest tables with Spark: one
reservation gets twice as many older versions as the table has rows, one
property's rows are repeated exactly, and one outlet folio is polled again and
again.  Newest-version, copy and outlet handling must absorb all of it.
"""

import os

import pytest
from pyspark.sql import functions as F

from staylake import jobs

TABLES = ("reservations", "folios", "group_blocks", "pos_transactions", "reservation_ids", "hotels",
          "fx_rates", "unit_groups", "child_bands", "service_names", "revenue_accounts",
          "maintenance_counts")


def _folder_with(tmp_path, source, replaced: dict):
    """A data folder holding ``replaced`` tables and links to the other source tables."""
    for name in TABLES:
        target = tmp_path / f"{name}.parquet"
        if name in replaced:
            replaced[name].write.parquet(str(target))
        else:
            os.symlink(source / f"{name}.parquet", target)
    return str(tmp_path)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def base(data_dir):
    return data_dir / "sf0.001"


def test_hot_reservation_with_many_older_versions(spark, base, tmp_path):
    raw = spark.read.parquet(str(base / "reservations.parquet"))
    n = raw.count()
    hot = raw.orderBy("id", F.col("modified").desc()).limit(1)
    # Older versions of one document: same reservation, cancelled, polled
    # 1..2n minutes before its newest version (written in UTC).
    older = (hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(2 * n))))
             .withColumn("modified", F.date_format(
                 F.to_timestamp("modified") - F.make_interval(mins=F.col("_k")), "yyyy-MM-dd'T'HH:mm:ssXXX"))
             .withColumn("status", F.lit("Canceled")).drop("_k"))
    assert older.filter(F.try_to_timestamp("modified").isNull()).count() == 0
    skewed = _folder_with(tmp_path, base, {"reservations": raw.unionByName(older)})
    for job in (jobs.channel_codes, jobs.status_codes, jobs.house_status, jobs.channel_mix):
        assert _rows(job(spark, skewed)) == _rows(job(spark, str(base)))


def test_hot_property_repeated_exactly(spark, base, tmp_path):
    raw = spark.read.parquet(str(base / "reservations.parquet"))
    top = raw.groupBy("property.id").count().orderBy(F.col("count").desc(), "id").first()["id"]
    copies = raw.filter(F.col("property.id") == top).withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(3))))
    skewed = _folder_with(tmp_path, base, {"reservations": raw.unionByName(copies.drop("_k"))})
    for job in (jobs.daily_occupancy, jobs.adr_revpar, jobs.history_daily):
        assert _rows(job(spark, skewed)) == _rows(job(spark, str(base)))


def test_hot_outlet_folio_polled_many_times(spark, base, tmp_path):
    raw = spark.read.parquet(str(base / "folios.parquet"))
    outlet = raw.filter(F.col("kind") == "external").orderBy("id", F.col("updated").desc()).limit(1)
    repeats = outlet.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(2 * raw.count())))).drop("_k")
    skewed = _folder_with(tmp_path, base, {"folios": raw.unionByName(repeats)})
    for job in (jobs.revenue_by_account, jobs.external_stand_ins, jobs.revenue_in_eur):
        assert _rows(job(spark, skewed)) == _rows(job(spark, str(base)))
