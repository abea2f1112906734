"""A ledger carried forward equals one built from scratch."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.operators.reservations import latest_reservations
from staylake.plans import ledger_updates, revenue
from staylake.session import write_table
from staylake.sources.tables import Tables


def ledger_of(t, feeds, as_of):
    return revenue.revenue_ledger(latest_reservations(feeds[0]), *feeds[1:], t.service_names, t.revenue_accounts, as_of)


def counted(ledger):
    return Counter(map(tuple, ledger.drop("canonical").collect()))


@pytest.mark.parametrize("folder, days", [("sf0.001", 200), ("odd", 3), ("odd", 400)])
def test_carried_ledger_and_changes_equal_a_full_rebuild(spark, data_dir, folder, days):
    base = str(data_dir / folder)
    t = Tables(spark, base)
    as_of = dt.date.fromisoformat(jobs.AS_OF)
    since = as_of - dt.timedelta(days=days)
    feeds = t.reservations, t.folios, t.group_blocks
    known = [feed.filter(F.substring(stamp, 1, 10) <= str(since))
             for feed, stamp in zip(feeds, ("modified", "updated", "modified"))]
    stored = write_table(ledger_of(t, known, since), "revenue_ledger")
    touched = ledger_updates.touched_owners(*feeds, since, as_of)
    carried = ledger_updates.carry_forward(stored, touched, *feeds, t.service_names, t.revenue_accounts, as_of)
    before, after = counted(stored), counted(ledger_of(t, feeds, as_of))
    assert before and counted(carried) == after

    owner, net = stored.drop("canonical").columns.index("owner_id"), stored.drop("canonical").columns.index("net")
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for line in before | after:
        e = expected[line[owner]]
        e[0] += max(0, before[line] - after[line])
        e[1] += max(0, after[line] - before[line])
        e[2] += before[line] * (line[net] or 0)
        e[3] += after[line] * (line[net] or 0)
    got = jobs.ledger_changes(spark, base, days=days).collect()
    assert {r.owner_id: [*r[1:]] for r in got} == {o: e for o, e in expected.items() if e[0] or e[1]}


def test_nothing_new_changes_nothing(spark, data_dir):
    assert jobs.ledger_changes(spark, str(data_dir / "sf0.001"), as_of="2027-06-30", days=0).count() == 0


def test_only_touched_owners_are_priced(spark, data_dir, monkeypatch):
    t, priced, build = Tables(spark, str(data_dir / "sf0.001")), [], revenue.ledger_lines
    monkeypatch.setattr(revenue, "ledger_lines", lambda latest, *rest: priced.append(latest) or build(latest, *rest))
    feeds = t.reservations, t.folios, t.group_blocks
    stored = write_table(ledger_of(t, feeds, jobs.AS_OF), "revenue_ledger")
    touched = t.reservations.select(F.min("id").alias("owner_id"))
    priced.clear()
    ledger_updates.carry_forward(stored, touched, *feeds, t.service_names, t.revenue_accounts, jobs.AS_OF)
    assert [r.id for r in priced[0].select("id").collect()] == [touched.first().owner_id]
