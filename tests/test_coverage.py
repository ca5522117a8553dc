"""Choosing sites, against trying every block at every step."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sentinela.operators import coverage
from sentinela.operators.coverage import choose_sites
from sentinela.plans.place_reports import sensor_site_plan, theft_rates_by_population
from tests.conftest import duck


def metres(a, b) -> float:
    """Great-circle distance by the haversine formula."""
    (p, q), (r, s) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def try_every_block(blocks, sensors, reach, sites):
    """Greedy choice by plain loops over (key, latitude, longitude, weight)."""
    placed = [b for b in blocks if b[1] is not None and b[2] is not None]
    left = {b[0]: b[3] for b in placed if (b[3] or 0) > 0 and all(abs(b[1] - s[0]) > 0.1 or metres(b[1:3], s) > reach for s in sensors)}
    near = {b[0]: [c[0] for c in placed if c[0] in left and abs(b[1] - c[1]) < 0.1 and metres(b[1:3], c[1:3]) <= reach] for b in placed}
    plan = []
    while len(plan) < sites:
        gain, key = min((-math.fsum(left.get(c, 0) for c in near[b[0]]), b[0]) for b in placed)
        if gain == 0:
            break
        plan.append((key, -gain))
        for c in near[key]:
            left.pop(c, None)
    return plan


def choose(spark, blocks, sensors, reach, sites):
    got = choose_sites(
        spark.createDataFrame(blocks, "id long, lat double, lon double, w double"), spark.createDataFrame(sensors, "lat float, lon float"),
        key="id", weight="w", latitude="lat", longitude="lon", reach_m=reach, sites=sites,
    )
    return [(row["id"], row["_gain"]) for row in got]


@pytest.mark.parametrize("centre", [(4.6, -74.1), (0.0, 179.9999), (71.0, 0.0)])
def test_sites_equal_trying_every_block(spark, centre):
    chance = random.Random(3)
    # whole weights, so that ties occur and sums are exact
    blocks = [
        (i, centre[0] + chance.gauss(0, 0.01), (centre[1] + chance.gauss(0, 0.01) + 180) % 360 - 180, float(chance.randrange(4))) for i in range(400)
    ]
    sensors = [(blocks[0][1], blocks[0][2]), (blocks[1][1], blocks[1][2]), (None, 1.0)]
    odd = [(900, None, 1.0, 50.0), (901, 1.0, None, 50.0), (902, blocks[5][1], blocks[5][2], None), (903, blocks[5][1], blocks[5][2], -5.0)]
    expected = try_every_block(blocks + odd, sensors[:2], 500, 12)
    assert len(expected) == 12 and choose(spark, blocks + odd, sensors, 500, 12) == expected


def test_pruned_cells_hold_no_site(spark, monkeypatch):
    chance = random.Random(5)
    blocks = [(i, i % 60 + chance.gauss(0, 0.002), chance.gauss(0, 0.002), float(chance.randrange(1, 9) * (i % 60) ** 3)) for i in range(600)]
    kept = []
    promising = coverage._promising
    monkeypatch.setattr(coverage, "_promising", lambda *a: kept.append(promising(*a)) or kept[-1])
    assert choose(spark, blocks, [], 500, 1) == try_every_block(blocks, [], 500, 1)
    assert kept[0].count() < len(blocks)


def test_nothing_to_gain_gives_no_sites(spark):
    assert choose(spark, [], [], 500, 3) == []
    assert choose(spark, [(1, 1.0, 1.0, 0.0)], [], 500, 3) == []
    assert choose(spark, [(1, 1.0, 1.0, 2.0)], [(1.0, 1.0)], 500, 3) == []
    assert choose(spark, [(1, 1.0, 1.0, 2.0), (2, 1.0, 1.0, 1.0)], [], 500, 3) == [(1, 3.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_for_the_census_equals_trying_every_block(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rates = {(r.DEPARTAMENTO, r.MUNICIPIO): r.INCIDENTES / r.HABITANTES for r in theft_rates_by_population(spark, path).where("HABITANTES > 0").collect()}
    con = duck(path)
    name = "regexp_replace(strip_accents(upper({0})), '^\\s+|\\s+$', '', 'g')"
    people = " + ".join(f"greatest(coalesce({c}, 0), 0)" for c in ("MENORES", "ADOLESCENTES", "JOVENES", "ADULTOS", "ADULTOS_MAYORES"))
    census = con.sql(f"""SELECT MANZANA_ID, LATITUD, LONGITUD, {people}, {name.format("DEPARTAMENTO")}, {name.format("MUNICIPIO")}
                         FROM census_blocks WHERE LATITUD <> 0 OR LONGITUD <> 0""").fetchall()
    blocks = [(i, lat, lon, n * rates.get((d, m), 0)) for i, lat, lon, n, d, m in census]
    sensors = con.sql("""SELECT DISTINCT CAST(v->>'latitud' AS FLOAT), CAST(v->>'longitud' AS FLOAT)
                         FROM (SELECT try(decode(value)) AS t, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS v FROM sensor_messages)
                         WHERE v->>'latitud' IS NOT NULL AND v->>'longitud' IS NOT NULL""").fetchall()
    got = sensor_site_plan(spark, path).collect()
    expected = try_every_block(blocks, sensors, 500, 20)
    assert [r.ORDEN for r in got] == list(range(1, 21))
    assert [r.HURTOS_NUEVOS for r in got] == pytest.approx([gain for _, gain in expected])
    where = {b[0]: b[1:3] for b in blocks}
    assert all((r.LATITUD, r.LONGITUD) == where[r.MANZANA_ID] for r in got)


def test_points_are_copied_only_to_cells_in_reach(spark):
    random.seed(5)
    # made-up places, close together in several parts of the globe
    centres = [(4.6, -74.1), (0.0, 0.0), (89.99, 10.0), (-45.0, 135.0), (35.26, 45.0)]
    places = [(i, a + random.uniform(-0.01, 0.01), b + random.uniform(-0.01, 0.01)) for i, (a, b) in enumerate(centres * 80)]
    points = coverage.on_grid(spark.createDataFrame(places, "k int, lat double, lon double"), "lat", "lon", 500.0).cache()
    other = points.select("_cell", F.col("k").alias("other"), *[F.col(f"_{n}").alias(f"_p{n}") for n in "xyz"])
    near = coverage._near(*[F.col(f"_p{n}") for n in "xyz"])
    copies = coverage._in_reach(points)
    assert copies.count() < 14 * len(places)
    found = copies.join(other, "_cell").where(near).select("k", "other").collect()
    every = points.drop("_cell").crossJoin(other).where(near).select("k", "other").collect()
    assert len(every) > 2 * len(places) and sorted(found) == sorted(every)
