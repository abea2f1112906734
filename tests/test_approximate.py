"""Approximate aggregates stay within their stated error of the exact values."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from staylake import jobs
from staylake.functions.dates import local_date, month_start
from staylake.operators.reservations import latest_reservations


def test_distinct_bookings_within_five_percent(spark, data_dir):
    base = str(data_dir / "sf0.01")
    est = jobs.approx_distinct_bookings(spark, base)
    raw = spark.read.parquet(f"{base}/reservations.parquet")
    exact = (raw.groupBy(F.col("property.id").alias("property_id"),
                         month_start(local_date(F.col("arrival"))).alias("month"))
             .agg(F.count_distinct("bookingId").alias("exact")))
    joined = est.join(exact, ["property_id", "month"], "full").collect()
    assert joined and all(abs(r.bookings_est - r.exact) <= 0.05 * r.exact for r in joined)


def test_rate_quantiles_within_one_percent_of_rank(spark, data_dir):
    base = str(data_dir / "sf0.01")
    got = {r.property_id: r for r in jobs.approx_rate_quantiles(spark, base).collect()}
    latest = latest_reservations(spark.read.parquet(f"{base}/reservations.parquet"))
    rates = (latest.filter(F.lower("status") != "canceled")
             .select("property_id", F.explode("slices.baseAmount.netAmount").alias("rate"))
             .filter(F.col("rate").isNotNull() & (F.col("rate") != 0))
             .withColumn("rate", F.col("rate").cast("double")))
    ranked = rates.withColumn("pos", F.row_number().over(Window.partitionBy("property_id").orderBy("rate")))
    by_prop = {}
    for r in ranked.collect():
        by_prop.setdefault(r.property_id, []).append(r.rate)
    assert set(by_prop) == set(got)
    for prop, values in by_prop.items():
        values.sort()
        n = len(values)
        assert got[prop].n == n
        for q, value in ((0.1, got[prop].p10), (0.5, got[prop].p50), (0.9, got[prop].p90)):
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
