"""Unusual hours, and bikes next to traffic, against plain calculations over all polls."""

import json
import math
from collections import defaultdict
from statistics import median
from zoneinfo import ZoneInfo

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from zonal import jobs


def metres(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.fixture(scope="module")
def traffic(spark, sf001):
    return [(r.id_compteur, r.heure, r.passages) for r in jobs.counter_hourly_traffic(spark, sf001).collect()]


def records(sf001, feed):
    _, polls = duckdb_rows(sf001, f"SELECT DISTINCT poll_id, polled_at, payload FROM feed_polls WHERE feed = '{feed}' ORDER BY polled_at, poll_id")
    for poll, at, payload in polls:
        try:
            found = json.loads(payload).get("results")
        except ValueError:
            continue
        for r in found if isinstance(found, list) else []:
            where = r.get("coordonnees_geo") or {}
            yield poll, at.replace(tzinfo=None), r, (where.get("lon"), where.get("lat")) if None not in (where.get("lon"), where.get("lat")) else None


def test_unusual_hours(spark, sf001, traffic):
    local = lambda t: t.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo("Europe/Paris"))
    slot = lambda c, t: (c, local(t).weekday(), local(t).hour)
    by_slot, away = defaultdict(list), defaultdict(list)
    for c, t, n in traffic:
        by_slot[slot(c, t)].append(n)
    for c, t, n in traffic:
        if len(by_slot[slot(c, t)]) >= 3:
            away[c].append(abs(n - median(by_slot[slot(c, t)])))
    expected = []
    for c, t, n in traffic:
        usual = median(by_slot[slot(c, t)])
        known = len(by_slot[slot(c, t)]) >= 3
        expected.append((c, t, n, float(usual), float(n - usual), abs(n - usual) > 3 * 1.4826 * median(away[c]) if known else None))
    assert_same_rows(jobs.unusual_traffic_hours(spark, sf001).collect(), expected)


def test_bikes_next_to_traffic(spark, sf001, traffic):
    hours = defaultdict(list)
    for c, t, n in sorted(traffic):
        hours[c].append((t, n))
    counters = {r["id_compteur"]: at for _, _, r, at in records(sf001, "counters") if r.get("id_compteur") in hours and at}
    readings = {(poll, r["stationcode"]): (at, r.get("numbikesavailable"), where)
                for poll, at, r, where in records(sf001, "stations") if r.get("stationcode") is not None}
    nearest, expected = {}, []
    for (poll, station), (at, bikes, where) in readings.items():
        if where and where not in nearest:
            nearest[where] = min((metres(where, p), c) for c, p in counters.items())
        away, counter = nearest[where] if where else (None, None)
        last = max((h for h in hours[counter] if h[0] <= at), default=(None, None)) if counter else (None, None)
        expected.append((poll, station, at, bikes, counter, away, *last))
    got = jobs.bikes_and_traffic(spark, sf001)
    assert got.columns == ["poll_id", "stationcode", "polled_at", "velos_dispo", "id_compteur", "distance_m", "heure", "passages"]
    assert_same_rows(got.collect(), expected)
