"""Pricing and merging ledger lines doesn't gather or sort more of them in a task than it must."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from staylake import jobs
from staylake.operators.versions import versions_as_seen
from staylake.plans import revenue
from staylake.sources.tables import Tables

COLUMNS = ("owner_id string, property_id string, date date, folio_id string, charge_id string, name string, "
           "account string, net decimal(18,8), gross decimal(18,8), status string, source string, units int")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def made_up_lines(spark):
    day = dt.date(2024, 5, 1)
    return spark.createDataFrame([(f"R{i}", "H", day, None, None, "DBL", "0", Decimal(i), Decimal(i), "confirmed",
                                   "timeslices_room", 1) for i in range(20)], COLUMNS)


def test_lines_are_dealt_out_before_repeats_are_sought(spark):
    plan = plan_of(revenue.dedupe_prefer_source(made_up_lines(spark)))
    assert "Exchange" in plan and "Sort" not in plan.split("Exchange")[-1]


def test_lines_of_a_frequent_name_are_not_gathered(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.001"))
    priced = revenue.classified(made_up_lines(spark), t.service_names, t.revenue_accounts)
    assert "hashpartitioning(name" not in plan_of(priced) and priced.count() == 20


def test_pace_report_reads_stay_days_priced_without_gathering_names(spark, data_dir):
    assert "hashpartitioning(name" not in plan_of(jobs.pace_report(spark, str(data_dir / "sf0.001")))


def test_versions_are_brought_together_before_they_are_sorted(spark):
    polls = spark.createDataFrame([("R1", f"2024-05-0{day}T10:00:00Z") for day in (2, 3, 6)], "id string, modified string")
    first, second, third = (dt.date(2024, 5, day) for day in (1, 4, 7))
    seen = versions_as_seen(polls, "id", "modified", [first, second, third], F.lit(first))
    plan = plan_of(seen)
    assert "Exchange" in plan and "Sort" not in plan.split("Exchange")[-1]
    assert {(r.modified[8:10], *r.seen_on) for r in seen.collect()} == {("02", first), ("03", second), ("06", third)}
