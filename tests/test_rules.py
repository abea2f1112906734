"""Hand-computed cases for the business rules, on small rows built here.

All reservations, folios, blocks and names below are made up for the tests.
"""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from staylake import jobs
from staylake.functions import codes, text
from staylake.operators import blocks as blk
from staylake.operators import classify, merge
from staylake.operators.children import BANDS
from staylake.operators.merge import upsert_by_key
from staylake.operators.reservations import latest_reservations, scopes
from staylake.operators.stays import expand_stay_days
from staylake.plans import occupancy, pace, revenue
from staylake.plans.reports import pace_dates
from staylake.sources import schemas
from staylake.sources.landing import as_documents
from staylake.sources.tables import Tables

D = dt.date
M = Decimal


def test_stay_days_roles_and_room_nights(spark):
    stays = spark.createDataFrame(
        [("a", D(2024, 6, 1), D(2024, 6, 4), 1), ("b", D(2024, 6, 1), D(2024, 6, 1), 1),
         ("c", D(2024, 6, 5), D(2024, 6, 3), 1)],
        "id string, arrival date, departure date, bedroom int")
    rows = expand_stay_days(stays).orderBy("id", "date").collect()
    a = [(r.day_role, r.room_night) for r in rows if r.id == "a"]
    assert a == [(1, 1), (2, 1), (2, 1), (3, 0)]
    assert [(r.day_role, r.room_night) for r in rows if r.id == "b"] == [(1, 0)]
    assert not [r for r in rows if r.id == "c"]


def test_business_date_keeps_local_day(spark):
    from staylake.functions.dates import local_date
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = spark.range(1).select(local_date(F.lit("2024-06-02T00:30:00+02:00")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == D(2024, 6, 2)


def test_code_maps(spark):
    df = spark.createDataFrame([("DIRECT", "Confirmed", "COMP HB", None, "GRCR"),
                                ("unknown", "CheckedOut", "comp", "", "CRP"),
                                ("Desvu", "NoShow", "HOUSE", "corporate", "FLEX")],
                               "channel string, status string, plan string, seg string, plan2 string")
    out = df.select(codes.channel_code(F.col("channel")).alias("ch"),
                    codes.status_code(F.col("status")).alias("h"),
                    codes.status_code(F.col("status"), future=True).alias("f"),
                    codes.rate_type(F.col("plan")).alias("rt"),
                    codes.market_segment(F.col("seg"), F.col("plan2")).alias("seg")).collect()
    assert [tuple(r) for r in out] == [(145, None, 0, 1, "MICEGR"), (None, 0, 0, 0, "LEISUREGR"),
                                       (8, 3, 3, 4, "corporate")]


def test_name_cleaning(spark):
    df = spark.createDataFrame([("Parking IB 42",), ("Coffee 104500",), ("Tea 000000",), ("c2d",), (None,)],
                               "name string")
    out = df.select(text.strip_reference_tokens(F.col("name")).alias("a"),
                    text.strip_numeric_suffix(F.col("name")).alias("b"),
                    text.room_code_name(F.col("name")).alias("c")).collect()
    assert out[0].a == "Parking"
    assert out[1].b == "Coffee" and out[2].b == "Tea 000000"
    assert out[3].c == "Double Room Comfort"
    assert out[4].a is None and out[4].b is None and out[4].c is None


def test_last_dictionary_entry_wins_and_wildcards(spark):
    rules = spark.createDataFrame([(1, "Tea Large", "1"), (2, "Tea", "2"), (3, "Well%Pack", "3")],
                                  "priority int, pattern string, account string")
    names = spark.createDataFrame([("Tea Large",), ("WELLNESS package",), ("Coffee",)], "name string")
    got = {r.name: (r.canonical, r.priority) for r in classify.canonical_names(names, rules).collect()}
    assert got == {"Tea Large": ("Tea", 2), "WELLNESS package": ("Well%Pack", 3), "Coffee": ("Coffee", None)}


def test_tips_and_deposits_are_dropped_but_null_names_stay(spark):
    lines = spark.createDataFrame([("Tip",), ("Antipasti",), ("Lunch",), (None,), ("Deposit paid",)], "name string")
    kept = sorted((r.name or "") for r in revenue.revenue_charge_lines(lines).collect())
    assert kept == ["", "Lunch"]


def test_block_lines_truncate_double_products(spark):
    night = Row(block_id="B1", property_id="P", status="Definite", night=D(2024, 6, 1), night_index=0,
                blocked=20, picked=5, open_units=15, base_net=M("64.6"), base_gross=M("71.5"),
                total_gross=M("90.9"))
    nights = spark.createDataFrame([night], "block_id string, property_id string, status string, night date, "
                                   "night_index int, blocked int, picked int, open_units int, "
                                   "base_net decimal(18,8), base_gross decimal(18,8), total_gross decimal(18,8)")
    got = {r.source: (float(r.net), float(r.gross)) for r in blk.block_forecast_lines(nights).collect()}
    assert got == {"blocks_room": (968.0, 1072.0), "blocks_F&B": (250.2, 278.0)}


def test_block_stand_in_needs_open_first_night(spark):
    def slice_(blocked, picked):
        return (None, blocked, picked, None, None)

    rows = [("B1", "Definite", "2024-01-01", "2024-01-02", "2024-06-01", "2024-06-03", ("P",), ("DBL",), ("GRP",),
             [slice_(5, 5), slice_(5, 1)])]
    blocks = spark.createDataFrame(rows, schemas.GROUP_BLOCKS)
    assert blk.block_stand_ins(blocks).count() == 0
    assert blk.block_forecast_lines(blk.block_nights(blocks)).count() > 0


def test_rooms_available_subtracts_complimentary_twice(spark):
    occ = spark.createDataFrame([("FAA", D(2024, 6, 1), 4, 0, 0, 0, 1, 0, 0)],
                                "property_id string, date date, rooms_occupied long, arrivals long, departures long, "
                                "persons long, complimentary_rooms long, house_use_rooms long, no_show_rooms long")
    hotels = spark.createDataFrame([(1, "FAA", "AA", "x", 10, "EUR", None, None)], schemas.HOTELS)
    maint = spark.createDataFrame([("FAA", D(2024, 6, 1), 1, 0, 0)],
                                  "property_id string, date date, out_of_service int, out_of_order int, "
                                  "out_of_inventory int")
    assert occupancy.rooms_available(occ, hotels, maint).first().available == 4
    assert occupancy.rooms_available(occ, hotels, maint, subtract_once=True).first().available == 5


def test_currency_conversion_and_latest_rate(spark):
    hotels = spark.createDataFrame([(1, "FAA", "AA", "x", 10, "CZK", None, None)], schemas.HOTELS)
    fx = spark.createDataFrame([(2024, 12, "CZK", M("25")), (2025, 1, "CZK", M("26"))], schemas.FX_RATES)
    facts = spark.createDataFrame([(1, D(2024, 12, 5), M("250")), (1, D(2025, 3, 1), M("250"))],
                                  "hotel_id int, date date, amount decimal(18,8)")
    out = sorted(revenue.convert_currency(facts, hotels, fx, ["amount"]).collect(), key=lambda r: r.date)
    assert out[0].amount_eur == 10.0 and out[1].amount_eur is None
    assert revenue.latest_rate_conversion(hotels, fx).first().latest_rate is None
    assert revenue.latest_rate_conversion(hotels, fx, per_currency=True).first().latest_rate == M("26")


def test_convert_at_latest_rate_fills_only_missing_amounts(spark):
    hotels = spark.createDataFrame([(1, "FAA", "AA", "x", 10, "CZK", None, None),
                                    (2, "FBB", "BB", "y", 10, "HUF", None, None)], schemas.HOTELS)
    fx = spark.createDataFrame([(2025, 1, "CZK", M("25")), (2025, 2, "CZK", M("20"))], schemas.FX_RATES)
    facts = spark.createDataFrame(
        [(1, D(2025, 1, 5), M("100"), 4.0), (1, D(2025, 9, 1), M("100"), None),
         (2, D(2025, 9, 1), M("100"), None)],
        "hotel_id int, date date, room decimal(18,8), room_eur double")
    out = sorted(revenue.convert_at_latest_rate(facts, hotels, fx, ["room"]).collect(),
                 key=lambda r: (r.hotel_id, r.date))
    assert [r.room_eur for r in out] == [4.0, 5.0, None]
    assert set(out[0].asDict()) == set(facts.columns)


def test_update_where_changes_only_rows_in_scope(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "n int, tag string")
    out = merge.update_where(df, F.col("n") > 1, {"tag": F.lit("x"), "n": F.col("n") * 10})
    assert sorted((r.n or 0, r.tag) for r in out.collect()) == [(0, "c"), (1, "a"), (20, "x")]


def test_replace_groups_removes_lines_of_emptied_parents(spark):
    target = spark.createDataFrame([("F1", "c1"), ("F1", "c2"), ("F2", "c1")], "folio_id string, charge_id string")
    batch = spark.createDataFrame([("F2", "c9")], "folio_id string, charge_id string")
    parents = spark.createDataFrame([("F1",), ("F2",)], "folio_id string")
    once = merge.replace_groups(target, batch, parents, ["folio_id"])
    twice = merge.replace_groups(once, batch, parents, ["folio_id"])
    assert sorted(tuple(r) for r in once.collect()) == [("F2", "c9")]
    assert sorted(tuple(r) for r in twice.collect()) == [("F2", "c9")]


def test_upsert_is_idempotent_and_newest_wins(spark):
    target = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    batch = spark.createDataFrame([("k1", 5), ("k1", 7), ("k3", 3)], "k string, v int")
    once = merge.upsert_by_key(target, batch, ["k"], [F.col("v").desc()])
    twice = merge.upsert_by_key(once, batch, ["k"], [F.col("v").desc()])
    expected = [("k1", 7), ("k2", 2), ("k3", 3)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_high_water_mark_loads_only_new_numbers(spark):
    remote = spark.createDataFrame([(1, "a"), (5, "b"), (9, "c")], "reservation_no long, reservation_key string")
    assert merge.rows_above_high_water(remote, remote.limit(0), "reservation_no").count() == 3
    local = remote.filter("reservation_no <= 5")
    assert [r.reservation_key for r in merge.rows_above_high_water(remote, local, "reservation_no").collect()] == ["c"]


def test_rule_list_from_text_keeps_order_and_trims(spark, tmp_path):
    # Made-up dictionary file with Windows line ends, blanks and an empty line.
    path = tmp_path / "rules.txt"
    path.write_bytes(b"Breakfast\r\n  Tea Large \r\n\r\nTea\n")
    from staylake.sources.tables import read_rule_list
    rows = [tuple(r) for r in read_rule_list(spark, str(path)).orderBy("priority").collect()]
    assert rows == [(1, "Breakfast"), (2, "Tea Large"), (4, "Tea")]


def test_canonical_names_by_brute_force_with_a_large_dictionary(spark, data_dir):
    base = str(data_dir / "odd")
    names = spark.read.parquet(f"{base}/folios.parquet").select(F.explode("charges.name").alias("name"))
    rules = classify.service_dictionary(spark.read.parquet(f"{base}/service_names.parquet"))
    # Made-up low-priority entries bring the dictionary to thousands of patterns.
    many = spark.range(6000).select((-F.col("id") - 1).cast("int").alias("priority"),
                                    F.concat(F.lit("Article "), "id").alias("pattern"), F.lit("1").alias("account"))
    whole = rules.unionByName(many)
    patterns = sorted(((r.priority, r.pattern, re.compile(".*".join(map(re.escape, r.pattern.lower().split("%"))), re.S))
                       for r in whole.collect()), key=lambda r: -r[0])
    got = {r.name: (r.canonical, r.priority) for r in classify.canonical_names(names, whole).collect()}
    assert len(got) > 10
    for name, label in got.items():
        assert label == next(((p, n) for n, p, e in patterns if e.search(name.lower())), (name, None))


def test_live_bookings_and_unknown_revenue_on_a_pace_date(spark):
    # Made-up stay days around one pace date, 30 June 2024.
    day, never = dt.date(2024, 7, 10), dt.date(1900, 1, 1)
    rows = [("kept", 1, never, 10.0), ("cancelled later", 2, dt.date(2024, 7, 5), 20.0),
            ("cancelled before", 2, dt.date(2024, 6, 1), 40.0), ("cancelled undated", 2, never, 80.0),
            ("no-show later", 3, never, 160.0)]
    days = spark.createDataFrame(
        [([dt.date(2024, 6, 30)], i, 1, day, "LEISURE", code, day, dt.date(2024, 7, 12), gone, 1, 1, 1, 1, 2, eur, 0.0, 0.0)
         for i, code, gone, eur in rows],
        "seen_on array<date>, source_id string, hotel_id int, date date, segment string, status_code int, arrival date, "
        "departure date, cancelled_on date, bedroom int, day_role int, room_nights int, rate_type int, adults int, "
        "booked_room_eur double, booked_fnb_eur double, booked_other_eur double").withColumns(
        {**{f"flag_{b}": F.lit(0) for b in BANDS}, **{f"{b}_eur": F.lit(1000.0) for b in pace.BUCKETS}})
    seen = pace.pace_measures(days)
    assert seen.agg(F.sum("rev_room"), F.sum("room_nights")).first()[:] == (190.0, 3)
    unknown = pace.pace_measures(days.withColumn("booked_room_eur", F.expr("nullif(booked_room_eur, 20.0)")))
    assert unknown.where("rev_room IS NOT NULL").agg(F.sum("rev_room")).first()[0] != 190.0
    snapshots = spark.createDataFrame([(day, 1.0), (day, None), (never, 2.0)], "import_date date, room_eur double")
    assert [r.import_date for r in pace.ready_snapshots(snapshots).collect()] == [never]


def test_pace_dates_hold_no_date_twice_after_a_leap_day():
    for as_of in ("2024-02-29", "2024-03-01", "2024-03-02"):
        assert len(set(pace_dates(as_of))) == len(pace_dates(as_of))


def test_rows_without_a_key_do_not_pile_up(spark):
    # Made-up rows of a hotel that the reference list doesn't know.
    rows = spark.createDataFrame([(None, 1, "a"), (7, 1, "b")], "k int, d int, v string")
    once = upsert_by_key(rows.limit(0), rows, ["k", "d"])
    assert sorted(map(str, upsert_by_key(once, rows, ["k", "d"]).collect())) == sorted(map(str, rows.collect()))


def test_landed_documents_keep_their_null_fields(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "reservations.parquet"))
    assert all(set(json.loads(r.doc)) == set(raw.columns) for r in as_documents(raw, "reservations").collect())


def test_recent_reservations_do_not_depend_on_the_session_zone(spark, data_dir):
    latest = latest_reservations(spark.read.parquet(str(data_dir / "sf0.01" / "reservations.parquet")))
    found, zone = [], spark.conf.get("spark.sql.session.timeZone")
    for name in ("UTC", "Pacific/Auckland"):
        spark.conf.set("spark.sql.session.timeZone", name)
        found.append(scopes(latest, "2025-06-30").where("recent").count())
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] > 0


def test_dictionary_patterns_with_quotes_backslashes_and_no_rules(spark):
    # Made-up patterns with characters that need escaping in expressions.
    rules = spark.createDataFrame([(1, "Chef's Menu", "1"), (2, "A\\B (x)", "2"), (3, "50% off%", "3")],
                                  "priority int, pattern string, account string")
    names = spark.createDataFrame([("the chef's menu",), ("a\\b (X) extra",), ("50 now off",), ("plain",)],
                                  "name string")
    got = {r.name: (r.canonical, r.priority) for r in classify.canonical_names(names, rules).collect()}
    assert got == {"the chef's menu": ("Chef's Menu", 1), "a\\b (X) extra": ("A\\B (x)", 2),
                   "50 now off": ("50% off%", 3), "plain": ("plain", None)}
    none = classify.canonical_names(names, rules.limit(0)).collect()
    assert {(r.name, r.canonical, r.priority) for r in none} == {(n, n, None) for n in
                                                                 ("the chef's menu", "a\\b (X) extra",
                                                                  "50 now off", "plain")}


def edits(a: str, b: str) -> int:
    """Fewest one-letter insertions, deletions and replacements that turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_closest_patterns_equal_a_comparison_of_all(spark):
    # Made-up rules and names; "Tax" has no account, "Tee%" occurs twice.
    rules = [(1, "Breakfast", "1"), (2, "Tea", "2"), (3, "Tee%", "3"), (4, "Tee%", "3"), (5, "Tax", None), (6, "Spa entry", "4"),
             (7, "Küche", "5"), (8, "x", "6")]
    names = ["Brekfast", " breakfast ", "TEE", "tee%", "", "  ", "Tax", "Spaentry", "Kuche", "q", "qqqqqqqqqq", "a" * 243,
             "Spa breakfast entry", "t", "_%"]
    table = spark.createDataFrame(rules, "priority int, pattern string, account string")
    got = classify.closest_patterns(spark.createDataFrame([(n,) for n in names], "name string"), table)
    expected = {}
    for n in names:
        distance, _, pattern = min((edits(n.strip(" ").lower(), p.lower()), i, p) for i, p, account in rules if account)
        expected[n] = (pattern, distance)
    assert {r.name: (r.suggestion, r.distance) for r in got.collect()} == expected
    assert classify.closest_patterns(spark.createDataFrame([("a",)], "name string"), table.filter("account IS NULL")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unclassified_charges_by_brute_force(spark, data_dir, folder):
    base = str(data_dir / folder)
    known = {r.name for r in jobs.canonical_service_names(spark, base).collect() if r.priority is not None}
    rules = [r for r in jobs.service_dictionary(spark, base).collect() if r.account is not None]
    lines = defaultdict(list)
    for r in jobs.revenue_ledger(spark, base).collect():
        if r.source in ("folios", "folios_Booking", "folios_external") and r.account == "0" and r.name is not None:
            lines[r.name].append(r)
    expected = set()
    for name in lines.keys() - known:
        distance, _, pattern = min((edits(name.strip(" ").lower(), r.pattern.lower()), r.priority, r.pattern) for r in rules)
        own = lines[name]
        expected.add((name, len(own), sum(r.net for r in own), min(r.date for r in own), max(r.date for r in own),
                      pattern, distance))
    got = jobs.unclassified_charges(spark, base).collect()
    assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_guest_register_by_brute_force(spark, data_dir, folder):
    """Every register row is what a newest version of its reservation says; several may share the newest instant."""
    base = str(data_dir / folder)
    versions = defaultdict(list)
    for r in Tables(spark, base).reservations.collect():
        versions[r.id].append(r)
    expected = {}
    for key, rows in versions.items():
        newest = max(dt.datetime.fromisoformat(r.modified) for r in rows)
        expected[key] = []
        for r in rows:
            arrival, departure, modified = (D.fromisoformat(x[:10]) for x in (r.arrival, r.departure, r.modified))
            if dt.datetime.fromisoformat(r.modified) < newest:
                continue
            if r.status.lower() not in ("inhouse", "checkedout") or arrival > D(2025, 6, 30):
                expected[key].append(None)
                continue
            guest, home = r.primaryGuest, r.primaryGuest.address or Row(postalCode=None, city=None)
            born, country = guest.birthDate, guest.nationalityCountryCode or "XX"
            age = born and arrival.year - born.year - ((arrival.month, arrival.day) < (born.month, born.day))
            expected[key].append((
                key, r.property.id, r.unit and r.unit.name, arrival, departure, born, age, f"{country}_XXX_XXX",
                "_".join([country, "XXX" if home.postalCode is None else home.postalCode, "XXX" if home.city is None else home.city]),
                r.company and r.company.id, r.externalCode, r.adults, len(r.childrenAges or []), modified))
    got = {r.id: tuple(r) for r in jobs.guest_register(spark, base).collect()}
    assert got and not [key for key, rows in expected.items() if got.get(key) not in rows]


def test_reservation_tables_hold_the_guest_attributes(spark, data_dir):
    base = str(data_dir / "sf0.01")
    register = {r.id: r for r in jobs.guest_register(spark, base).collect()}
    columns = ["birth_date", "company_id", "external_code", "unit_name", "modified_on"]
    rows = [r for r in jobs.history_reservations(spark, base).collect() if r.source_id in register]
    assert rows and all([r[c] for c in columns] == [register[r.source_id][c] for c in columns] for r in rows)
    assert all(any(r[c] is not None for r in rows) for c in columns)
    assert set(columns) <= set(jobs.future_reservations(spark, base).columns)
