"""Plan shape: no cartesian products, no Python in the headline jobs, filters reach the scan."""

import pytest

from staylake import jobs

HEADLINE = ["house_status", "daily_occupancy", "revenue_ledger", "history_daily", "future_daily",
            "daily_detail", "on_the_books", "pace_measures", "channel_mix", "revenue_in_eur"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_cartesian_product_or_python_row_udf(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.channel_mix(spark, str(data_dir / "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "timeSlices" not in scan and "primaryGuest" not in scan


def _ancestors(plan: str, marker: str) -> list[str]:
    """Operators above the first line containing ``marker``, nearest first."""
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if marker in line)

    def depth(line: str) -> int:
        return next(i for i, ch in enumerate(line) if ch.isalpha())

    out, level = [], depth(lines[start])
    for line in reversed(lines[:start]):
        if line.strip() and depth(line) < level:
            out.append(line.strip(" :+-"))
            level = depth(line)
    return out


def test_newest_version_is_cut_to_one_row_per_key_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.channel_codes(spark, str(data_dir / "sf0.001")))
    above_scan = _ancestors(plan, "FileScan parquet")
    exchange = next(i for i, op in enumerate(above_scan) if op.startswith("Exchange"))
    assert any(op.startswith("WindowGroupLimit") and "Partial" in op for op in above_scan[:exchange])


def test_house_status_aggregates_stay_days_before_any_shuffle(spark, data_dir):
    plan = _plan(jobs.house_status(spark, str(data_dir / "sf0.001")))
    above_days = _ancestors(plan, "Generate explode(sequence")
    exchange = next(i for i, op in enumerate(above_days) if op.startswith("Exchange"))
    assert any(op.startswith("HashAggregate") and "partial_" in op for op in above_days[:exchange])
