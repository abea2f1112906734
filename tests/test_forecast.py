"""The occupancy forecast against the outcome and the naive forecast."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans.forecast import occupancy_forecast
from staylake.sources.tables import Tables

AS_OF = dt.date(2025, 3, 31)


def nights_sold(rows):
    """Room nights per property and date by the newest version of each reservation."""
    newest = {}
    for r in rows:
        at = dt.datetime.fromisoformat(r.modified)
        if r.id not in newest or at > newest[r.id][0]:
            newest[r.id] = at, r
    return Counter((r.property.id, s.serviceDate) for _, r in newest.values()
                   if r.status.lower() not in ("canceled", "noshow") for s in r.timeSlices or [])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year_and_sees_no_future(spark, data_dir, folder):
    feed = Tables(spark, str(data_dir / folder)).reservations
    rows = feed.select("id", "modified", "status", "property", "timeSlices").collect()
    known = [r for r in rows if r.modified[:10] <= str(AS_OF)]
    final, books = nights_sold(rows), nights_sold(known)
    got = jobs.occupancy_forecast(spark, str(data_dir / folder)).collect()
    assert len(got) == 90 * len({r.property.id for r in known}) == len({(r.property_id, r.date) for r in got})
    assert all(r.on_books == books[r.property_id, r.date] and r.forecast >= 0 for r in got)

    def error(guess):
        return math.sqrt(sum((guess(r) - final[r.property_id, r.date]) ** 2 for r in got) / len(got))

    ours = error(lambda r: r.forecast)
    assert ours < error(lambda r: books[r.property_id, r.date - dt.timedelta(days=364)])
    assert ours < error(lambda r: r.on_books)
    past = feed.filter(F.substring("modified", 1, 10) <= str(AS_OF))
    assert sorted(occupancy_forecast(past, AS_OF).collect()) == sorted(got)


def test_empty_feed_has_no_forecast(spark, data_dir):
    feed = Tables(spark, str(data_dir / "sf0.001")).reservations
    assert occupancy_forecast(feed.limit(0), AS_OF).count() == 0
