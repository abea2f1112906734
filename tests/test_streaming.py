"""Streams over feeds split into several files equal the batch results,
survive a restart from their checkpoint, and ignore replayed or late files."""

import datetime as dt
import shutil
import uuid
from collections import Counter
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.sources.schemas import RESERVATIONS
from staylake.sources.tables import Tables
from staylake.sql import reference_sql
from staylake.streaming import availability, ingest
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


def _split(src, folder, parts):
    """Write the rows of ``src`` into ``parts`` files under ``folder``, newest rows first."""
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        piece = table.slice(n - (i + 1) * step if n - (i + 1) * step > 0 else 0,
                            step if n - (i + 1) * step > 0 else n - i * step)
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_incremental_reservations_over_batches_and_restart(spark, data_dir, tmp_path):
    base = str(data_dir / "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _split(data_dir / "sf0.001" / "reservations.parquet", tmp_path, 4)
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    for i, part in enumerate(parts):
        shutil.copy(part, landing / part.name)
        if i in (1, 3):
            result = ingest.incremental_reservations(spark, str(landing), log, checkpoint, max_files_per_trigger=1)
    # A replayed file (same rows, new name) changes nothing.
    shutil.copy(parts[0], landing / f"replay-{uuid.uuid4().hex}.parquet")
    result = ingest.incremental_reservations(spark, str(landing), log, checkpoint, max_files_per_trigger=1)
    expected = jobs.latest_reservations(spark, base).select("id", "status", "arrival", "departure", "modified")
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))


def test_incremental_folios_newest_poll_wins(spark, data_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for part in _split(data_dir / "odd" / "folios.parquet", tmp_path, 3):
        shutil.copy(part, landing / part.name)
    result = ingest.incremental_folios(spark, str(landing), str(tmp_path / "log"), str(tmp_path / "ck"),
                                       max_files_per_trigger=1)
    expected = jobs.folio_charges(spark, str(data_dir / "odd")).select("folio_id", "charge_id", "service_date",
                                                                      "gross")
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))


def test_pos_hourly_counts_late_and_repeated_rows(spark, data_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _split(data_dir / "odd" / "pos_transactions.parquet", tmp_path, 3)
    for part in parts:
        shutil.copy(part, landing / part.name)
    shutil.copy(parts[1], landing / "again.parquet")
    result = ingest.pos_hourly_stream(spark, str(landing), str(tmp_path / "log"), str(tmp_path / "ck"),
                                      max_files_per_trigger=1)
    pos = spark.read.parquet(str(data_dir / "odd" / "pos_transactions.parquet")).dropDuplicates(["transaction_id"])
    expected = (pos.groupBy("pos_id", F.date_trunc("hour", "sold_at").cast("timestamp").alias("window_start"))
                .agg(F.count("*").alias("transactions"), F.sum("net").cast("decimal(18,8)").alias("net")))
    got = sorted((r.pos_id, r.window_start, r.transactions, r.net) for r in result.collect())
    want = sorted((r.pos_id, r.window_start, r.transactions, r.net) for r in expected.collect())
    assert got == want


def test_late_sales_recount_only_their_hours(spark, tmp_path):
    """Made-up sales: a refund that arrives a year late, and a file delivered twice."""
    def land(name, rows):
        schema = "transaction_id long, pos_id string, sold_at timestamp, net decimal(18,8), payment_type int"
        made = spark.createDataFrame([(i, p, dt.datetime.fromisoformat(at), Decimal(n), 1) for i, p, at, n in rows], schema)
        pq.write_table(made.toArrow(), landing / name)

    def run():
        found = ingest.pos_hourly_stream(spark, str(landing), str(tmp_path / "log"), str(tmp_path / "ck"), 1).collect()
        return {(r.pos_id, r.window_start.isoformat()): (r.transactions, float(r.net)) for r in found}

    landing = tmp_path / "landing"
    landing.mkdir()
    first = [(1, "a", "2024-05-01T10:05:00", 10), (2, "a", "2024-05-01T10:59:00", 5), (3, "b", "2024-05-01T10:00:00", 7)]
    land("1.parquet", first)
    assert run() == {("a", "2024-05-01T10:00:00"): (2, 15.0), ("b", "2024-05-01T10:00:00"): (1, 7.0)}
    land("2.parquet", [(4, "a", "2025-05-01T10:00:00", 1)])
    land("3.parquet", first)
    land("4.parquet", [(5, "a", "2024-05-01T10:30:00", -5)])
    assert run() == {("a", "2024-05-01T10:00:00"): (3, 10.0), ("b", "2024-05-01T10:00:00"): (1, 7.0),
                     ("a", "2025-05-01T10:00:00"): (1, 1.0)}
    assert not list((tmp_path / "ck").glob("state/**/*.delta"))


@pytest.mark.parametrize("newest_first", [True, False])
def test_availability_in_any_order_over_restarts_and_replays(spark, data_dir, tmp_path, newest_first):
    base = str(data_dir / "odd")
    t = Tables(spark, base)
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _split(data_dir / "odd" / "reservations.parquet", tmp_path, 4)
    for i, part in enumerate(parts if newest_first else reversed(parts)):
        shutil.copy(part, landing / f"{i}.parquet")
        if i != 1:
            result = availability.live_availability(spark, str(landing), t.unit_groups, t.hotels, str(tmp_path / "log"),
                                                    str(tmp_path / "ck"), max_files_per_trigger=1)
    # Delivering a file again changes nothing, nor does a batch that wrote its rows twice.
    shutil.copy(parts[2], landing / "again.parquet")
    result = availability.live_availability(spark, str(landing), t.unit_groups, t.hotels, str(tmp_path / "log"),
                                            str(tmp_path / "ck"))
    expected = rows_of_duck(duck(base), reference_sql()["live_availability"], result.columns)
    assert expected and not diff(rows_of_spark(result, result.columns), expected)
    log = spark.read.parquet(str(tmp_path / "log"))
    twice = availability.rooms_free(log.unionByName(log.filter("_batch_id = 1")), t.hotels)
    assert not diff(rows_of_spark(twice, twice.columns), expected)


def test_moved_and_cancelled_stays_free_their_rooms(spark):
    """Made-up versions of two bookings, arriving in mixed order."""
    kept = [("A", 1, "v1", "H", 10, 3), ("A", 2, "v2", "H", 11, 3), ("B", 5, "v1", "H", 10, 1), ("B", 6, "v2", "H", 10, 0)]

    class State:
        def __init__(self):
            self.value = None
        exists = property(lambda self: self.value is not None)
        get = property(lambda self: self.value)

        def update(self, value):
            self.value = value

    for order in ([0, 1, 2, 3], [1, 0, 3, 2], [3, 1, 0, 2], [2, 0, 1, 3, 0, 2]):
        states, sold = {"A": State(), "B": State()}, Counter()
        for at in order:
            key, *version = kept[at]
            batch = pd.DataFrame([version], columns=["at", "version", "property_id", "first", "nights"])
            for changed in availability.change_of_nights((key,), iter([batch]), states[key]):
                for _, first, nights, change in changed.itertuples(index=False):
                    sold.update({night: change for night in range(first, first + nights)})
        assert {n: c for n, c in sold.items() if c} == {11: 1, 12: 1, 13: 1}


def test_a_group_of_reservations_is_followed_at_once():
    """Made-up versions: A moves by a day, B is cancelled, C stays, and an old version of A comes late."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, columns = State(), ["id", "at", "version", "property_id", "first", "nights"]

    def changes(*versions):
        batches = iter([pd.DataFrame([v], columns=columns) for v in versions])
        return sorted(row for out in availability.change_of_nights((7,), batches, state)
                      for row in out.itertuples(index=False, name=None))

    assert changes(("A", 2, "v2", "H", 10, 3), ("B", 1, "v1", "H", 10, 1), ("C", 1, "v1", "G", 10, 2)) == [
        ("G", 10, 2, 1), ("H", 10, 1, 1), ("H", 10, 3, 1)]
    assert changes(("A", 1, "v1", "H", 5, 9), ("C", 1, "v1", "G", 10, 2)) == []
    assert changes(("B", 2, "v2", "H", 10, 0), ("A", 3, "v3", "H", 11, 3)) == [
        ("H", 10, 1, -1), ("H", 10, 3, -1), ("H", 11, 3, 1)]


def test_compacted_version_log_reads_like_the_whole_log(spark, data_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _split(data_dir / "odd" / "reservations.parquet", tmp_path, 4)
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    stream_source = str(landing)
    compaction = None
    for i, part in enumerate(parts):
        shutil.copy(part, landing / part.name)
        stream = ingest.read_feed_stream(spark, stream_source, RESERVATIONS, 1)
        ingest.ingest_newest_versions(stream, "id", "modified", log, checkpoint)
        if i in (1, 2):
            compaction = ingest.compact_versions(spark, log, "id", "modified", str(tmp_path / f"compact{i}"),
                                                 previous=compaction)
    whole = ingest.current_versions(spark, log, "id", "modified")
    folded = ingest.current_versions(spark, log, "id", "modified", compacted=compaction)
    cols = ["id", "modified", "status", "departure"]
    assert sorted(map(tuple, folded.select(*cols).collect())) == sorted(map(tuple, whole.select(*cols).collect()))
    assert spark.read.parquet(compaction.path).count() <= spark.read.parquet(log).count()
    # The job entry point reads through the same compaction.
    via_job = ingest.incremental_reservations(spark, stream_source, log, checkpoint, 1, compacted=compaction)
    assert sorted(map(tuple, via_job.select("id", "status").collect())) == \
        sorted(map(tuple, whole.select("id", "status").collect()))
