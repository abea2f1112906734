"""Jobs whose output has no reference SQL, reconciled with jobs that do, or
with brute-force sums computed in Python over the small tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.functions import codes
from staylake.functions.codes import RATE_TYPES
from staylake.functions.text import NON_REVENUE_WORDS
from staylake.operators.children import BANDS
from staylake.plans import bookings, pace
from staylake.plans.reports import pace_dates
from staylake.plans.revenue import HISTORY_SOURCES
from staylake.sources.tables import Tables

FOLDERS = ["sf0.001", "odd"]
OCCUPANCY = ["rooms_occupied", "arrivals", "departures", "persons", "complimentary_rooms",
             "house_use_rooms", "no_show_rooms"]
ZERO = Decimal(0)


def _days(first: dt.date, last: dt.date):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _live(r) -> bool:
    return r.cancelled_on is None and (r.status or "").lower() in ("inhouse", "checkedout")


@pytest.mark.parametrize("folder", FOLDERS)
def test_house_status_agrees_with_occupancy_and_availability(spark, data_dir, folder):
    base = str(data_dir / folder)
    status = {(r.property_id, r.date): r for r in jobs.house_status(spark, base).collect()}
    occ = {(r.property_id, r.date): r for r in jobs.daily_occupancy(spark, base).collect()}
    avail = {(r.property_id, r.date): r for r in jobs.rooms_available(spark, base).collect()}
    assert status and set(status) == set(occ) == set(avail)
    for key, row in status.items():
        assert [row[c] for c in OCCUPANCY] == [occ[key][c] for c in OCCUPANCY]
        assert (row.capacity, row.out_of_service, row.available) == \
            (avail[key].capacity, avail[key].out_of_service, avail[key].available)


@pytest.mark.parametrize("folder", FOLDERS)
def test_house_status_children_and_house_use_by_brute_force(spark, data_dir, folder):
    base = str(data_dir / folder)
    bands = defaultdict(set)
    for g in jobs.child_groups(spark, base).collect():
        bands[g.reservation_id].add(g.history_band)
    children = defaultdict(lambda: [0] * len(BANDS))
    house_use = Counter()
    for r in jobs.latest_reservations(spark, base).collect():
        if not _live(r) or r.arrival is None or r.departure is None or r.departure < r.arrival:
            continue
        stay = _days(r.arrival, r.departure)
        in_house = stay[:-1] or stay[:1]
        for day in in_house:
            for i, band in enumerate(BANDS):
                children[(r.property_id, day)][i] += int(band in bands[r.id])
        if RATE_TYPES.get(r.rate_plan) == 4:
            for day in stay:
                house_use[(r.property_id, day)] += r.adults or 0
    for row in jobs.house_status(spark, base).collect():
        key = (row.property_id, row.date)
        assert [row[f"{b}_in_house"] for b in BANDS] == children.get(key, [0] * len(BANDS))
        assert row.house_use_persons == house_use.get(key, 0)


def _non_revenue(name) -> bool:
    return name is not None and any(w in name.lower() for w in NON_REVENUE_WORDS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_holds_exactly_its_forecast_block_and_posted_lines(spark, data_dir, folder):
    base = str(data_dir / folder)
    ledger = jobs.revenue_ledger(spark, base).collect()
    assert ledger

    def of(rows, *cols):
        return Counter(tuple(r[c] for c in cols) for r in rows)

    forecast_cols = ("owner_id", "date", "name", "net", "gross", "status", "source")
    forecast = [r for r in ledger if r.source.startswith("timeslices")]
    slices = jobs.room_lines(spark, base).collect() + jobs.included_service_lines(spark, base).collect()
    today = dt.date.fromisoformat(jobs.AS_OF)

    def expired(r):
        return (r.status or "").lower() == "confirmed" and r.date is not None and r.date < today

    expected = [r for r in slices if not _non_revenue(r.name) and not expired(r)]
    # Every forecast room price counts as room revenue.
    departments = _departments(spark, base)
    assert {departments.get(r.account) for r in forecast if r.source == "timeslices_room"} == {"Logis"}
    assert of(forecast, *forecast_cols) == of(expected, *forecast_cols)

    # Block accounts go through the prefix list like every posted account.
    short = {r.account for r in Tables(spark, base).revenue_accounts.collect() if r.short_form}
    block_cols = ("owner_id", "date", "account", "net", "gross", "source")
    blocks = [r for r in ledger if r.source.startswith("blocks")]
    block_lines = jobs.block_room_lines(spark, base).collect() + jobs.block_board_lines(spark, base).collect()
    expected = [r.asDict() | {"account": ("1" + r.account) if r.account in short else r.account}
                for r in block_lines if not expired(r)]
    assert of(blocks, *block_cols) == of(expected, *block_cols)

    posted = [r for r in ledger if r.source.lower().startswith("folios")]
    assert of(posted, "folio_id", "charge_id", "name", "net") == \
        of(jobs.revenue_charge_lines(spark, base).collect(), "folio_id", "charge_id", "name", "net")


def _ledger_sums(ledger, sources=None):
    sums = defaultdict(lambda: ZERO)
    for r in ledger:
        if r.account is None or r.net is None:
            continue
        if sources is not None and r.source.lower() not in sources:
            continue
        sums[(r.owner_id, r.date)] += r.net
    return sums


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_daily_days_and_buckets_reconcile(spark, data_dir, folder):
    base = str(data_dir / folder)
    history = jobs.history_reservations(spark, base).collect()
    expected_days = Counter((r.source_id, d) for r in history
                            if r.arrival and r.departure and r.departure >= r.arrival
                            for d in _days(r.arrival, r.departure))
    daily = jobs.history_daily(spark, base).collect()
    assert Counter((r.source_id, r.date) for r in daily) == expected_days
    sums = _ledger_sums(jobs.revenue_ledger(spark, base).collect(), {s.lower() for s in HISTORY_SOURCES})
    for r in daily:
        assert r.room + r.fb + r.spa + r.ski + r.other == sums.get((r.source_id, r.date), ZERO)


@pytest.mark.parametrize("folder", FOLDERS)
def test_future_daily_days_and_buckets_reconcile(spark, data_dir, folder):
    base = str(data_dir / folder)
    future = jobs.future_reservations(spark, base).collect()
    expected_days = Counter((r.source_id, r.import_date, d) for r in future
                            if r.arrival and r.departure and r.departure >= r.arrival
                            for d in _days(r.arrival, r.departure) if d >= r.import_date)
    daily = jobs.future_daily(spark, base).collect()
    assert Counter((r.source_id, r.import_date, r.date) for r in daily) == expected_days
    departure = {(r.source_id, r.import_date): r.departure for r in future}
    sums = _ledger_sums(jobs.revenue_ledger(spark, base).collect())
    for r in daily:
        assert r.room + r.fb + r.other == sums.get((r.source_id, r.date), ZERO)
        sold = r.bedroom == 1 and r.date != departure[(r.source_id, r.import_date)]
        assert r.room_nights == (r.rooms if sold else 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_detail_sums_reservation_folio_lines_per_account(spark, data_dir, folder):
    base = str(data_dir / folder)
    sums = defaultdict(lambda: [ZERO, ZERO])
    for r in jobs.revenue_ledger(spark, base).collect():
        if r.account is not None and r.source.lower() == "folios":
            sums[(r.owner_id, r.date, r.account)][0] += r.net or ZERO
            sums[(r.owner_id, r.date, r.account)][1] += r.gross or ZERO
    detail = {(r.source_id, r.date, r.account): [r.net, r.gross] for r in jobs.daily_detail(spark, base).collect()}
    assert detail == dict(sums)


def test_pace_measures_by_brute_force(spark, data_dir):
    base = str(data_dir / "sf0.001")
    as_of = jobs.AS_OF
    days = jobs._pace_days(Tables(spark, base), as_of).collect()
    confirmed = spark.range(1).select(codes.status_code(F.lit("Confirmed"), True)).first()[0]
    expected = defaultdict(lambda: {"rev_room": 0.0, "room_nights": 0, "reservations": set(), "guest_nights": 0})
    for d in pace_dates(as_of):
        for r in days:
            never = r.cancelled_on == dt.date(1900, 1, 1)
            gone = r.cancelled_on <= d if not never else r.status_code == 2 or (r.status_code == 3 and r.arrival <= d)
            if gone or d not in r.seen_on:
                continue
            past = r.date <= d and r.date.year >= d.year - 4
            otb = r.date > d and r.departure > d and r.date.year <= d.year + 2
            if not (past or otb):
                continue
            key = (d, "past" if past else "otb", r.date.year, r.date.month, r.segment, r.hotel_id,
                   confirmed if r.status_code in (2, 3) else r.status_code)
            e = expected[key]
            earned = r.room_eur if past else r.booked_room_eur
            e["rev_room"] += float("nan") if earned is None else earned
            volume = (r.bedroom == 1 and r.day_role not in (3, -1)
                      and r.rate_type != 4)
            if volume:
                e["room_nights"] += r.room_nights
                e["guest_nights"] += (r.adults or 0) + sum(r[f"flag_{b}"] or 0 for b in BANDS)
                if r.day_role == 1:
                    e["reservations"].add(r.source_id)
    got = pace.pace_measures(spark.createDataFrame(days)).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.pace_date, r.phase, r.year, r.month, r.market, r.hotel_id, r.status_code)]
        assert (r.rev_room is None) == (e["rev_room"] != e["rev_room"])
        assert r.rev_room is None or abs(r.rev_room - e["rev_room"]) < 1e-6
        if r.market is None:
            assert r.room_nights is None and r.reservations is None
        else:
            assert (r.room_nights, r.reservations, r.guest_nights) == \
                (e["room_nights"], len(e["reservations"]), e["guest_nights"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_pace_agrees_with_the_bookings_as_seen(spark, data_dir, folder):
    """On every date, the books hold the nights of the bookings live on it and what their slices then promised."""
    t = Tables(spark, str(data_dir / folder))
    dates = pace_dates(jobs.AS_OF)
    bedrooms = {r.unit_group for r in t.unit_groups.collect() if r.unit_type.lower() == "bedroom"}
    versions = {(d, v.id): v for v in bookings.seen_versions(t.reservations, dates).collect() for d in v.seen_on}
    nights, promised, live = Counter(), defaultdict(Decimal), set()
    for r in bookings.bookings_as_seen(t.reservations, dates).filter("live").collect():
        d, v = r.seen_on, versions[r.seen_on, r.id]
        live.add((d, r.id))
        group = v.unit_group[:2] if v.unit_group in codes.UNIT_GROUP_VARIANTS else v.unit_group
        stay = [x for x in _days(v.arrival, v.departure) if x > d and v.departure > d and x.year <= d.year + 2]
        if group in bedrooms and RATE_TYPES.get(v.rate_plan) != 4:
            nights[d] += sum(x < v.departure for x in stay)
        promised[d] += sum(s.baseAmount.netAmount for s in v.slices or [] if s.serviceDate in stay)
    days = jobs._pace_days(t, jobs.AS_OF)
    got = pace.pace_measures(days).filter("phase = 'otb'").groupBy("pace_date").agg(F.sum("room_nights").alias("n"))
    assert {r.pace_date: r.n for r in got.collect() if r.n} == {d: n for d, n in nights.items() if n}
    booked = defaultdict(Decimal)
    for r in days.select("source_id", "date", "departure", "booked_room", F.explode("seen_on").alias("d")).collect():
        if (r.d, r.source_id) in live and r.date > r.d < r.departure and r.date.year <= r.d.year + 2:
            booked[r.d] += r.booked_room
    assert {d: x for d, x in booked.items() if x} == {d: x for d, x in promised.items() if x}


@pytest.mark.parametrize("folder", FOLDERS)
def test_out_of_stay_revenue_closes_the_gap_to_the_ledger(spark, data_dir, folder):
    base = str(data_dir / folder)
    history = jobs.history_reservations(spark, base).collect()
    stay_days = {(r.source_id, d) for r in history
                 if r.arrival and r.departure and r.departure >= r.arrival
                 for d in _days(r.arrival, r.departure)}
    sources = {s.lower() for s in HISTORY_SOURCES}
    expected = defaultdict(lambda: [0, ZERO])
    posted = ZERO
    for r in jobs.revenue_ledger(spark, base).collect():
        if r.account is None or r.source.lower() not in sources:
            continue
        posted += r.net or ZERO
        if (r.owner_id, r.date) not in stay_days:
            key = (r.property_id, r.date.year if r.date else None, r.date.month if r.date else None, r.source)
            expected[key][0] += 1
            expected[key][1] += r.net or ZERO
    got = {(r.property_id, r.year, r.month, r.source): [r.lines, r.net if r.net is not None else ZERO]
           for r in jobs.out_of_stay_revenue(spark, base).collect()}
    assert got == dict(expected)
    daily = jobs.history_daily(spark, base).collect()
    in_stay = sum((r.room + r.fb + r.spa + r.ski + r.other for r in daily), ZERO)
    assert in_stay + sum(v[1] for v in got.values()) == posted


def _departments(spark, base):
    """Smallest department per account (the list may name an account once only)."""
    out = {}
    for r in Tables(spark, base).revenue_accounts.collect():
        if r.account not in out or (r.department is not None and (out[r.account] is None
                                                                  or r.department < out[r.account])):
            out[r.account] = r.department
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_pivots_by_brute_force(spark, data_dir, folder):
    base = str(data_dir / folder)
    dept = _departments(spark, base)
    ledger = jobs.revenue_ledger(spark, base).collect()
    history_sources = {s.lower() for s in HISTORY_SOURCES}
    for job, buckets, sources in (
            (jobs.history_revenue_pivot, {"Logis": "room", "F&B": "fb", "Spa": "spa", "Ski": "ski"},
             history_sources),
            (jobs.future_revenue_pivot, {"Logis": "room", "F&B": "fb"}, None)):
        names = list(buckets.values()) + ["other"]
        expected = defaultdict(lambda: dict.fromkeys(names + ["total_net"], ZERO))
        for r in ledger:
            if r.account is None or (sources is not None and r.source.lower() not in sources):
                continue
            e = expected[(r.owner_id, r.date)]
            e[buckets.get(dept.get(r.account), "other")] += r.net or ZERO
            e["total_net"] += r.net or ZERO
        got = {(r.owner_id, r.date): {c: r[c] if r[c] is not None else ZERO for c in names + ["total_net"]}
               for r in job(spark, base).collect()}
        assert got == dict(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_prefer_source_keeps_one_line_per_key_folio_first(spark, data_dir, folder):
    base = str(data_dir / folder)
    groups = defaultdict(list)
    for r in jobs.revenue_ledger(spark, base).collect():
        groups[(r.owner_id, r.date, r.property_id, r.name, r.net)].append(r.source)
    kept = jobs.dedupe_prefer_source(spark, base).collect()
    keys = Counter((r.owner_id, r.date, r.property_id, r.name, r.net) for r in kept)
    assert keys == Counter(dict.fromkeys(groups, 1))
    for r in kept:
        sources = [s.lower() for s in groups[(r.owner_id, r.date, r.property_id, r.name, r.net)]]
        assert r.source.lower() == "folios" or "folios" not in sources


@pytest.mark.parametrize("folder", FOLDERS)
def test_block_daily_by_brute_force(spark, data_dir, folder):
    from staylake.operators import blocks as blk

    base = str(data_dir / folder)
    dept = _departments(spark, base)
    buckets = {"Logis": "room", "F&B": "fb"}
    expected = defaultdict(lambda: {"room": ZERO, "fb": ZERO, "other": ZERO})
    for r in blk.block_forecast_lines(blk.block_nights(Tables(spark, base).group_blocks)).collect():
        if r.date < dt.date.fromisoformat(jobs.AS_OF):
            continue
        expected[(r.owner_id, r.date, r.open_units)][buckets.get(dept.get(r.account), "other")] += r.net or ZERO
    got = {(r.block_id, r.date, r.rooms): {"room": r.room, "fb": r.fb, "other": r.other}
           for r in jobs.block_daily(spark, base).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_occupancy_rate_by_brute_force(spark, data_dir, folder):
    import calendar

    base = str(data_dir / folder)
    sold, out = Counter(), Counter()
    for r in jobs.daily_occupancy(spark, base).collect():
        sold[(r.property_id, r.date.replace(day=1))] += r.rooms_occupied
    for r in jobs.maintenance_daily(spark, base).collect():
        out[(r.property_id, r.date.replace(day=1))] += r.out_of_service
    capacity = {}
    for h in Tables(spark, base).hotels.collect():
        if h.property_id not in capacity or h.hotel_id < capacity[h.property_id][0]:
            capacity[h.property_id] = (h.hotel_id, h.capacity)
    got = {(r.property_id, r.month): r for r in jobs.monthly_occupancy_rate(spark, base).collect()}
    assert set(got) == set(sold) | set(out)
    for (prop, month), r in got.items():
        cap = capacity.get(prop, (None, None))[1]
        sellable = None if cap is None else cap * calendar.monthrange(month.year, month.month)[1] - out[(prop, month)]
        assert (r.rooms_occupied, r.out_of_service, r.sellable_nights) == (sold[(prop, month)], out[(prop, month)],
                                                                           sellable)
        if sellable is not None and sellable > 0:
            assert abs(r.occupancy_rate - sold[(prop, month)] / sellable) < 1e-12
        else:
            assert r.occupancy_rate is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_stand_in_per_day_with_till_revenue(spark, data_dir, folder):
    base = str(data_dir / folder)
    days = Counter((r.hotel_id, r.day) for r in jobs.pos_daily_revenue(spark, base).collect())
    stand_ins = jobs.pos_stand_ins(spark, base).collect()
    assert stand_ins and Counter((r.hotel_id, r.arrival) for r in stand_ins) == days
    assert all(r.departure == r.arrival and r.status == "CheckedOut" for r in stand_ins)


def test_pace_report_sets_each_month_beside_the_year_before(spark, data_dir):
    base = str(data_dir / "sf0.01")
    keys = ["pace_date", "year", "month", "market", "hotel_id", "status_code"]
    nights, revenue = Counter(), defaultdict(float)
    measures = jobs.pace_measures(spark, base).collect()
    for r in measures:
        key = tuple(r[k] for k in keys)
        nights[key] += r.room_nights
        revenue[key] += float("nan") if None in (r.rev_room, r.rev_fnb, r.rev_other) else r.rev_room + r.rev_fnb + r.rev_other
    report = jobs.pace_report(spark, base).collect()
    assert {tuple(r[k] for k in keys) for r in report} == set(nights) and len(report) == len(nights)
    compared = 0
    for r in report:
        key = tuple(r[k] for k in keys)
        before = (key[0].replace(year=key[0].year - 1), key[1] - 1, *key[2:])
        assert r.room_nights == nights[key] and r.ly_room_nights == nights.get(before)
        assert r.revenue == pytest.approx(revenue[key]) if revenue[key] == revenue[key] else r.revenue is None
        compared += r.ly_room_nights is not None
    assert compared
