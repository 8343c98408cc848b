"""Scene matching, selection rules, pixel indices, patches and water bodies."""

import random
from collections import deque

import pandas as pd
import pytest
from pyspark.sql import functions as F
from hydrolens.operators import imagery as im
from hydrolens.plans import imagery_flows as fl
from hydrolens.plans.models import linear_water_model
from hydrolens.sources.tables import Tables
from tests.helpers import data_dir

SCENE_SCHEMA = (
    "scene_id long, item_id string, collection string, platform string, acquired_at timestamp_ntz, "
    "cloud_cover double, orbit_state string, minx double, miny double, maxx double, maxy double, ingested_at timestamp_ntz"
)


def test_box_matching_equals_brute_force(spark):
    rng = random.Random(3)
    aoi_boxes, scene_boxes = [], []
    for i in range(60):
        x, y = rng.uniform(0, 2), rng.uniform(0, 2)
        aoi_boxes.append((i, x, y, x + rng.uniform(0, 0.3), y + rng.uniform(0, 0.3)))
    for j in range(80):
        x, y = rng.uniform(0, 2), rng.uniform(0, 2)
        scene_boxes.append((1000 + j, x, y, x + rng.choice([0.0, 0.01, 0.2, 1.5]), y + rng.uniform(0, 0.4)))
    # exact touching pair
    aoi_boxes.append((99, 5.0, 5.0, 5.1, 5.1))
    scene_boxes.append((2000, 5.1, 5.1, 5.3, 5.3))
    bounds = spark.createDataFrame(aoi_boxes, "aoi_id long, minx double, miny double, maxx double, maxy double")
    scenes = spark.createDataFrame(scene_boxes, "scene_id long, minx double, miny double, maxx double, maxy double")
    got = sorted((r.aoi_id, r.scene_id) for r in im.match_scenes(bounds, scenes, bin_deg=0.1).collect())
    want = sorted(
        (a[0], s[0]) for a in aoi_boxes for s in scene_boxes if s[1] <= a[3] and s[3] >= a[1] and s[2] <= a[4] and s[4] >= a[2]
    )
    assert got == want and (99, 2000) in got


def test_water_selection_rules(spark):
    ts = "2020-01-01 00:00:00"
    rows = [
        (1, "a", "landsat-c2l2-sr", "LANDSAT_8", 20.0),
        (2, "b", "landsat-c2l2-sr", "LANDSAT_8", 21.0),
        (3, "c", "sentinel-s2-l2a-cogs", "sentinel-2a", 90.0),
        (4, "d", "landsat-c2l2-sr", "landsat_8", 5.0),
        (5, "e", "landsat-c2l2-sr", "LANDSAT_8 ", 5.0),
        (6, "f", "landsat-c2l2-sr", "LANDSAT_8", None),
        (7, "g", "landsat-c2l2-sr", "LANDSAT_7", 0.0),
    ]
    scenes = spark.createDataFrame(
        [(i, it, c, p, None, cc, None, 0.0, 0.0, 1.0, 1.0, None) for i, it, c, p, cc in rows], SCENE_SCHEMA
    ).withColumn("acquired_at", F.lit(ts).cast("timestamp_ntz"))
    l8 = {r.scene_id: r.label for r in im.water_scenes(scenes, "landsat-8").collect()}
    assert l8 == {1: "landsat"}
    s2 = {r.scene_id: r.label for r in im.water_scenes(scenes, "sentinel-2").collect()}
    assert s2 == {3: "sentinel-2"}
    every = {r.scene_id for r in im.water_scenes(scenes, list(im.WATER_RULES)).collect()}
    assert every == {1, 3, 7}
    with pytest.raises(ValueError):
        im.water_scenes(scenes, "landsat-9")


def test_ndvi_and_moisture_means(spark):
    pix = spark.createDataFrame(
        [(1, 10, 0, 0, 3.0, 1.0, None), (1, 10, 1, 0, 1.0, 1.0, None), (1, 10, 2, 0, 0.0, 0.0, None), (1, 11, 0, 0, None, None, None)],
        "aoi_id long, scene_id long, px int, py int, nir double, red double, vv double",
    )
    vals = {(r.px, r.scene_id): r.ndvi for r in im.pixel_ndvi(pix).collect()}
    assert vals[(0, 10)] == 0.5 and vals[(1, 10)] == 0.0 and vals[(2, 10)] is None
    pairs = spark.createDataFrame([(1, 10), (1, 11), (1, 12)], "aoi_id long, scene_id long")
    ndvi = {r.scene_id: r.mean_value for r in im.scene_means(pairs, im.pixel_ndvi(pix), "ndvi", fill=0.0).collect()}
    assert ndvi == {10: 0.25, 11: 0.0, 12: 0.0}
    moist = {r.scene_id: r.mean_value for r in im.scene_means(pairs, pix.withColumnRenamed("vv", "m"), "m", fill=None).collect()}
    assert moist == {10: None, 11: None, 12: None}


def test_soil_moisture_scaling(spark):
    rows = [(1, s, 0, 0, 10.0, -11.0, v) for s, v in ((1, -20.0), (2, -10.0), (3, -15.0))] + [(1, 4, 1, 0, 10.1, -11.0, -5.0)]
    clipped = spark.createDataFrame(rows, "aoi_id long, scene_id long, px int, py int, lon double, lat double, vv double")
    got = {(r.scene_id, r.px): r.moisture for r in im.pixel_soil_moisture(clipped).collect()}
    assert got == {(1, 0): 0.0, (2, 0): 1.0, (3, 0): 0.5, (4, 1): None}


def _image(spark, height, width, holes=()):
    df = spark.range(height * width).select(
        F.lit(1).cast("long").alias("aoi_id"),
        F.lit(7).cast("long").alias("scene_id"),
        (F.col("id") % width + 5).cast("int").alias("px"),
        (F.floor(F.col("id") / width) + 9).cast("int").alias("py"),
    )
    df = df.withColumn("red", (F.col("px") * 1.0)).withColumn("green", F.col("py") * 1.0).withColumn("nir", F.lit(0.5))
    for px, py in holes:
        df = df.filter(~((F.col("px") == px) & (F.col("py") == py)))
    return df


def test_custom_model_agrees_with_default_rule(spark):
    t = Tables(spark, data_dir("sf0.01"))
    default = fl.water_extent_events(t.aois, t.scenes, t.pixels, list(im.WATER_RULES), patch_size=64)
    custom = fl.water_extent_events(t.aois, t.scenes, t.pixels, list(im.WATER_RULES), load_model=linear_water_model(), patch_size=64)
    a = {(r.aoi_id, r.scene_id): r.water_pixels for r in default.collect()}
    b = {(r.aoi_id, r.scene_id): r.water_pixels for r in custom.collect()}
    assert a == b and any(a.values())


def _bfs_bodies(cells):
    seen, sizes = set(), []
    for c in cells:
        if c in seen:
            continue
        q, n = deque([c]), 0
        seen.add(c)
        while q:
            x, y = q.popleft()
            n += 1
            for nb in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if nb in cells and nb not in seen:
                    seen.add(nb)
                    q.append(nb)
        sizes.append(n)
    return len(sizes), max(sizes)
