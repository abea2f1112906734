"""Publishing and table maintenance in two loads, and reruns."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.functions.codes import UNPUBLISHED_HOTELS
from staylake.operators import merge
from staylake.operators.reservations import latest_reservations
from staylake.plans import publish, revenue
from staylake.sources.tables import Tables


@pytest.mark.parametrize("job, keys", [
    ("publish_history_reservations", ["reservation_no"]),
    ("publish_history_daily", ["reservation_no", "date"]),
    ("publish_future_daily", ["reservation_no", "date", "import_date"]),
    ("publish_daily_detail", ["reservation_no", "date", "account"]),
])
def test_published_rows_are_numbered_and_unique(spark, data_dir, job, keys):
    rows = getattr(jobs, job)(spark, str(data_dir / "sf0.001")).select(*keys).collect()
    assert rows and len(set(rows)) == len(rows)
    assert all(r.reservation_no is not None for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, staged, keys, excluded", [
    ("publish_history_reservations", "history_reservations", ["reservation_no"], UNPUBLISHED_HOTELS),
    ("publish_history_daily", "history_daily", ["reservation_no", "date"], UNPUBLISHED_HOTELS),
    ("publish_daily_detail", "daily_detail", ["reservation_no", "date", "account"], ()),
])
def test_two_loads_publish_everything_that_one_would(spark, data_dir, folder, job, staged, keys, excluded):
    """No stay is lost between the loads, nor one that has changed since kept as it was."""
    base = str(data_dir / folder)
    published = getattr(jobs, job)(spark, base)
    columns = [c for c in published.columns if c not in ("import_date", "batch_tag")]
    found = {tuple(r[k] for k in keys): tuple(r[c] for c in columns) for r in published.collect()}
    wanted = publish.publishable(getattr(jobs, staged)(spark, base), excluded).select(*columns).collect()
    assert wanted
    # Two reservations may share a number; one of them is published.
    expected = defaultdict(list)
    for r in wanted:
        expected[tuple(r[k] for k in keys)].append(tuple(r))
    assert not [key for key, rows in expected.items() if found.get(key) not in rows]


@pytest.mark.parametrize("job, staged, keys", [
    ("publish_future_reservations", "future_reservations", ["reservation_no", "import_date"]),
    ("publish_future_daily", "future_daily", ["reservation_no", "date", "import_date"]),
])
def test_snapshots_of_two_days_stand_side_by_side(spark, data_dir, job, staged, keys):
    base = str(data_dir / "sf0.01")
    published = getattr(jobs, job)(spark, base).select(*keys).collect()
    expected = set()
    for day in ("2025-06-29", jobs.AS_OF):
        rows = getattr(jobs, staged)(spark, base, day).filter("reservation_no IS NOT NULL").select(*keys).collect()
        assert rows
        expected |= set(rows)
    assert set(published) == expected and len(published) == len(expected)


def test_child_groups_replace_the_last_run(spark, data_dir):
    first = Counter(jobs.child_groups(spark, str(data_dir / "sf0.01")).collect())
    assert Counter(spark.table("child_groups").collect()) == first
    second = Counter(jobs.child_groups(spark, str(data_dir / "odd")).collect())
    assert second != first and Counter(spark.table("child_groups").collect()) == second


def test_recent_import_dates_need_a_numbered_row(spark):
    # Made-up snapshot rows; only 27 to 30 June are recent on 30 June.
    rows = [("2025-06-26", 1), ("2025-06-27", None), ("2025-06-27", 2), ("2025-06-28", None), ("2025-06-30", 3), ("2025-06-30", 4)]
    staged = spark.createDataFrame(rows, "day string, reservation_no long").withColumn("import_date", F.to_date("day"))
    found = publish.recent_import_dates(staged, "2025-06-30").collect()
    assert sorted(str(r.import_date) for r in found) == ["2025-06-27", "2025-06-30"]


def test_changed_groups_are_new_shorter_longer_or_different(spark):
    # Made-up rows: a is as before, b lost a row, c gained one, d changed, e is new; the run's date differs everywhere.
    before = [("a", 1, 0), ("a", None, 0), ("b", 1, 0), ("b", 2, 0), ("c", 1, 0), ("d", 1, 0), ("gone", 1, 0)]
    now = [("a", None, 1), ("a", 1, 1), ("b", 1, 1), ("c", 1, 1), ("c", 1, 1), ("d", None, 1), ("e", 1, 1), (None, 1, 1)]
    schema = "k string, v int, run int"
    changed = merge.changed_groups(spark.createDataFrame(now, schema), spark.createDataFrame(before, schema), "k", ("run",))
    assert sorted(map(tuple, changed.collect()), key=str) == sorted(
        [r for r in now if r[0] != "a"], key=str)


def test_house_status_of_unknown_hotels_survives_a_rerun(spark):
    # Made-up rows; two hotels are missing from the reference list.
    staged = spark.createDataFrame([(None, "X1", "2025-06-01", 3), (None, "X2", "2025-06-01", 4), (5, "A", "2025-06-01", 5)],
                                   "hotel_id int, property_id string, date string, occupied int")
    once = publish.publish_house_status(staged.limit(0), staged)
    changed = staged.withColumn("occupied", F.col("occupied") + 1).where("property_id = 'X1'")
    twice = publish.publish_house_status(publish.publish_house_status(once, changed), changed)
    assert Counter(r.occupied for r in twice.collect()) == Counter([4, 4, 5])


def test_virtual_outlet_ids_are_not_created_twice(spark, data_dir):
    rows = jobs.virtual_outlet_ids(spark, str(data_dir / "sf0.001")).collect()
    assert rows and len(set(rows)) == len(rows)


def test_export_reads_back_the_newest_snapshot(spark, data_dir):
    base = str(data_dir / "sf0.001")
    exported = jobs.future_snapshot_export(spark, base)
    assert exported.count() == jobs.future_daily(spark, base).count()
    assert exported.select("import_date").distinct().count() == 1


@pytest.mark.parametrize("job", ["publish_future_daily", "publish_daily_detail", "publish_history_daily"])
def test_two_loads_read_the_reservations_once(spark, data_dir, monkeypatch, job):
    calls, read = [], jobs._shared_latest
    monkeypatch.setattr(jobs, "_shared_latest", lambda *given, **named: calls.append(1) or read(*given, **named))
    getattr(jobs, job)(spark, str(data_dir / "sf0.001"))
    assert len(calls) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_of_an_earlier_date_comes_from_a_later_one(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    latest = latest_reservations(t.reservations)

    def ledger(as_of, **options):
        return revenue.revenue_ledger(latest, t.folios, t.group_blocks, t.service_names, t.revenue_accounts, as_of, **options)

    earlier = Counter(map(tuple, ledger("2024-12-31").collect()))
    later = revenue.ledger_on(ledger("2025-06-30", expire_confirmed=False), "2024-12-31")
    assert earlier and Counter(map(tuple, later.collect())) == earlier
