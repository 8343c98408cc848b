"""Pixel classifiers, radar water mapping, containment and the rain response of water bodies."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolens.functions.geometry import holds_point
from hydrolens.operators import pixel_classifier as pc
from hydrolens.operators import radar_water as rw
from hydrolens.operators.containment import points_in_polygons
from hydrolens.plans import jobs, panels
from tests.helpers import data_dir, duck

LABELLED = """
WITH s AS (SELECT DISTINCT scene_id, collection FROM scenes),
p AS (SELECT DISTINCT scene_id, px, py, lon, lat, green, nir, vv, vh, collection FROM pixels JOIN s USING (scene_id)),
places AS (
  SELECT lon, lat, 2 * count(*) FILTER ((green - nir) / (green + nir) > 0) > count(*) AS label FROM p
  WHERE collection IN ('sentinel-s2-l2a-cogs', 'landsat-c2l2-sr') AND green IS NOT NULL AND nir IS NOT NULL AND green + nir <> 0 GROUP BY ALL)
SELECT scene_id, px, py, label FROM p LEFT JOIN places USING (lon, lat)
WHERE collection = 'sentinel-1-grd' AND vv IS NOT NULL AND vh IS NOT NULL
"""


def test_radar_water_agrees_with_optical_labels(spark):
    root = data_dir("sf0.01")
    found = {(r.scene_id, r.px, r.py): r.water for r in jobs.radar_water_mapping(spark, root).collect()}
    want = {tuple(r[:3]): r[3] for r in duck(root).execute(LABELLED).fetchall()}
    assert found.keys() == want.keys()
    for kind in (True, False):
        same = [found[k] == v for k, v in want.items() if v is kind]
        assert len(same) < 100 or np.mean(same) >= 0.8
    assert np.mean([found[k] == v for k, v in want.items() if v is not None]) >= 0.9


def test_one_class_and_no_labels(spark, tmp_path):
    scenes = spark.createDataFrame([(1, "sentinel-1-grd"), (2, "landsat-c2l2-sr")], "scene_id long, collection string")
    schema = "scene_id long, px int, py int, lon double, lat double, green double, nir double, vv double, vh double"
    radar = [(1, 0, 0, 0.5, 0.5, None, None, -20.0, -27.0), (1, 1, 0, 9.5, 0.5, None, None, -9.0, -15.0), (1, 2, 0, 9.5, 9.5, None, None, -9.0, None)]
    optical = [(2, i, 0, 0.5, 0.5, 0.4, 0.1, None, None) for i in range(3)] + [(2, 9, 0, 9.5, 0.5, 0.0, 0.0, None, None)]
    assert rw.map_radar_water(scenes, spark.createDataFrame(radar, schema), str(tmp_path / "a")).isEmpty()
    found = rw.map_radar_water(scenes, spark.createDataFrame(radar * 2 + optical, schema), str(tmp_path / "b"))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0, True), (1, 1, 0, True)]


def test_weights_survive_saving_and_arrays_match_columns(spark, tmp_path):
    rng = np.random.default_rng(1)
    water = rng.random(4000) < 0.1
    bands = rng.multivariate_normal([0, 0], [[1, 0.5], [0.5, 1]], 4000) + 4 * water[:, None]
    rows = spark.createDataFrame([(float(a), float(b), bool(w)) for (a, b), w in zip(bands, water)] + [(None, 1.0, True)], "a double, b double, w boolean")
    learned = pc.train(rows, ("a", "b"), "w")
    folder = str(tmp_path / "weights")
    assert pc.load(spark, folder, pc.save(learned, spark, folder)) == learned == pc.load(spark, folder)
    found = [r[0] for r in rows.where("a is not null").select(learned.predict()).collect()]
    assert np.mean(np.array(found) == water) > 0.97 and min(np.mean(np.array(found)[water == k] == k) for k in (True, False)) > 0.9
    assert learned.predict_array(bands.reshape(40, 100, 2)).ravel().tolist() == found
    assert not learned.predict_array(np.full((1, 1, 2), np.nan)).any()


def ring(rng, x, y, r, n=9):
    return [(x + r * (0.5 + rng.random()) * math.cos(2 * math.pi * i / n), y + r * (0.5 + rng.random()) * math.sin(2 * math.pi * i / n)) for i in range(n)]


def test_containment_matches_comparing_all_pairs(spark):
    rng = random.Random(2)
    shapes = [(i, "MultiPolygon", [[ring(rng, x, y, r), ring(rng, x, y, r / 5)], [ring(rng, x + 3 * r, y, r)]])
              for i, (x, y, r) in enumerate((rng.uniform(-9, 9), rng.uniform(-9, 9), 10 ** rng.uniform(-3, 1)) for _ in range(40))]
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0)]
    shapes += [(100, "Polygon", [[square, hole]]), (101, "Point", [[[(1.0, 1.0)]]])]
    aois = spark.createDataFrame(shapes, "aoi_id long, geom_type string, polygons array<array<array<struct<x double, y double>>>>")
    known = {0: (4.0, 4.0), 1: (0.0, 1.5), 2: (1.5, 1.5), 3: (2.0, 1.5), 4: (4.0 + 1e-6, 1.0), 5: (3.0, 3.0), 6: (2.0, 0.0)}
    points = [(k, *p) for k, p in known.items()] + [(7, None, 1.0)]
    points += [(10 + i, s[2][0][0][0][0] * 0.7 + rng.gauss(0, 1), s[2][0][0][0][1] * 0.7 + rng.gauss(0, 1)) for i, s in enumerate(shapes * 8)]
    places = spark.createDataFrame(points, "point_id long, x double, y double")
    found = [(r.point_id, r.aoi_id) for r in points_in_polygons(places, aois).collect()]
    all_pairs = places.join(F.broadcast(aois.where("geom_type != 'Point'")), holds_point("polygons", "x", "y"))
    assert sorted(found) == sorted((r.point_id, r.aoi_id) for r in all_pairs.collect()) and len(found) > 100
    assert {p for p, a in found if a == 100 and p < 10} == {0, 1, 3, 5, 6}


@pytest.mark.parametrize("spi, n, correlation", [([-1.0, 0.0, 1.0], 3, 1.0), ([2.0, 2.0, 2.0], 3, None), ([1.0, 999.0, 0.0], 2, -1.0), ([float("-inf"), None, 5.0], 1, None)])
def test_rain_response_by_hand(spark, spi, n, correlation):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3)]
    water = spark.createDataFrame([(1, m, w) for m, w in zip(months, (10, 20, 30))] + [(1, dt.date(2020, 4, 1), None)], "aoi_id long, month_start date, water_max long")
    rain = spark.createDataFrame([(7, m, v) for m, v in zip(months, spi)], "aoi_id long, month_start date, spi double")
    found = panels.rain_response(water, rain, spark.createDataFrame([(1, 7)], "aoi_id long, basin_id long")).collect()
    same = next(r for r in found if r.lag == 0)
    assert (same.basin_id, same.n) == (7, n) and same.correlation == (correlation if correlation is None else pytest.approx(correlation))
    assert max(r.lag for r in found) <= 2
