"""Restaurant quarters and price hot spots against plain calculations."""

import itertools
import json
import random

import pytest

from tests.helpers import assert_same_rows
from tests.test_traffic import metres
from zonal.functions.geometry import geometry_from_geojson
from zonal.plans import quarters
from zonal.plans.hotspots import block_price_hotspots
from zonal.plans.quarters import restaurant_quarters


def test_quarters_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(6)  # made up for the test: loose clusters, a street of bars and a food hall
    places = [(2.35 + draw.gauss(0, 0.004), 48.85 + draw.gauss(0, 0.003)) for _ in range(350)]
    places += [(2.36 + i * 0.0009, 48.86) for i in range(12) for _ in range(3)] + [(2.40, 48.80)] * 6 + [(2.41, 48.80)] * 4
    rows = [(1000 - i, i % 3, *p) for i, p in enumerate(places)]
    near = {a[0]: [b for b in rows if metres(a[2:], b[2:]) <= 100] for a in rows}
    central = {i for i, partners in near.items() if len(partners) >= 5}
    quarter = {}
    for i in sorted(central):
        agenda = [] if i in quarter else [i]
        while agenda:
            j = agenda.pop()
            if j not in quarter:
                quarter[j] = i
                agenda += [b[0] for b in near[j] if b[0] in central]
    for a in rows:
        reach = [(metres(a[2:], b[2:]), b[0]) for b in near[a[0]] if b[0] in central]
        if a[0] not in central and reach:
            quarter[a[0]] = quarter[min(reach)[1]]
    size = {q: sum(v == q for v in quarter.values()) for q in quarter.values()}
    expected = [(r[0], r[1], quarter.get(r[0]), size.get(quarter.get(r[0]))) for r in rows]
    assert 3 < len(size) and len(central) < len(quarter) < len(rows)
    table = spark.createDataFrame(rows, "record_id long, arrondissement int, longitude double, latitude double")
    assert_same_rows(restaurant_quarters(table).collect(), expected)
    assert restaurant_quarters(table.limit(0)).count() == 0


def test_crowds_that_only_just_touch_share_a_quarter(spark):
    draw = random.Random(3)  # made up for the test: two crowds, one bar between them and one out of reach
    crowd = lambda x: [(x + draw.random() * 0.0003, 48.86 + draw.random() * 0.0003) for _ in range(60)]
    left, right = crowd(2.35), crowd(2.3514)
    gap = min(metres(a, b) for a in left for b in right)
    rows = [(i, 1, *p) for i, p in enumerate([*left, *right, (2.37, 48.86)])]
    table = spark.createDataFrame(rows, "record_id long, arrondissement int, longitude double, latitude double")
    for reach, expected in ((gap + 0.01, {(0, 120), (None, None)}), (gap - 0.01, {(0, 60), (60, 60), (None, None)})):
        assert {(r.quartier, r.nb_restos) for r in restaurant_quarters(table, metres=reach).collect()} == expected


def test_hotspots_equal_all_draws(spark):
    square = lambda x, y: [[(x, y), (x, y + 1), (x + 1, y + 1), (x + 1, y), (x, y)]]
    shapes = {f"b{x}{y}": square(x, y) for x in range(4) for y in range(4)}
    price = {b: 9000.0 if b in ("b00", "b01", "b10") else 1000.0 + 10 * i for i, b in enumerate(shapes)} | {"b33": None}
    blocks = spark.createDataFrame([(b, json.dumps({"type": "Polygon", "coordinates": s})) for b, s in shapes.items()], "code_iris string, g string")
    blocks = blocks.select("code_iris", geometry_from_geojson("g").alias("geometry"))
    gold = spark.createDataFrame(list(price.items()), "code_iris string, prix_m2_median double")
    got = {r.code_iris: r for r in block_price_hotspots(gold, blocks).collect()}
    known = {b: p for b, p in price.items() if p}
    assert got.keys() == known.keys() and got["b00"].classe == "chaud"
    for b in known:
        x, y = int(b[1]), int(b[2])
        group = [known[b], *(known[n] for n in (f"b{x - 1}{y}", f"b{x + 1}{y}", f"b{x}{y - 1}", f"b{x}{y + 1}") if n in known)]
        mean = sum(group) / len(group)
        draws = [sum(d) / len(d) for d in itertools.combinations(known.values(), len(group))]
        assert got[b].nb_voisins == len(group) - 1 and got[b].prix_m2_groupe == pytest.approx(mean)
        assert got[b].p_haut == pytest.approx(sum(d >= mean - 1e-6 for d in draws) / len(draws), abs=0.02)
        assert got[b].p_bas == pytest.approx(sum(d <= mean + 1e-6 for d in draws) / len(draws), abs=0.02)
    alone = block_price_hotspots(gold.where("code_iris = 'b22'"), blocks).first()
    assert (alone.nb_voisins, alone.p_haut, alone.p_bas, alone.classe) == (0, 1.0, 1.0, "neutre")
    assert block_price_hotspots(gold.where("code_iris = 'b33'"), blocks).count() == 0
