"""Shape checks, coverage weights, centroids and region search on small hand-built AOIs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hydrolens.operators import aoi as ao
from hydrolens.operators.grid import cell_weights, shared_footprints
from hydrolens.operators.rain import zonal_daily
from hydrolens.sources.tables import GridSpec

AOI_SCHEMA = "aoi_id long, labels array<string>, geom_type string, polygons array<array<array<struct<x:double,y:double>>>>, properties string"
UNIT = GridSpec(0.0, 0.0, 1.0, 1.0)


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


def aois(spark, rows):
    return spark.createDataFrame(
        [(i, labels, gt, polys, None) for i, labels, gt, polys in rows], AOI_SCHEMA
    )


def weights_of(spark, rows, grid=UNIT):
    out = cell_weights(aois(spark, rows), grid).collect()
    return {(r.aoi_id, r.ix, r.iy): r.weight for r in out}


def test_rectangle_over_two_cells(spark):
    w = weights_of(spark, [(1, ["basin"], "Polygon", [[box(0.5, 0, 2, 1)]])])
    assert w.keys() == {(1, 0, 0), (1, 1, 0)}
    assert w[(1, 0, 0)] == pytest.approx(0.5)
    assert w[(1, 1, 0)] == pytest.approx(1.0)


def test_daily_mean_is_coverage_weighted(spark):
    shapes = aois(spark, [(1, ["basin"], "Polygon", [[box(0.5, 0, 2, 1)]])])
    rain = spark.createDataFrame([("2020-01-01", 0, 0, 10.0), ("2020-01-01", 1, 0, 20.0)], "d string, ix int, iy int, precip double")
    rain = rain.select(F.to_date("d").alias("date"), "ix", "iy", "precip")
    daily = zonal_daily(rain, cell_weights(shapes, UNIT)).collect()
    assert daily[0].precip == pytest.approx(16.666667, abs=1e-6)


def test_rain_in_a_small_file_is_not_broadcast(spark, tmp_path):
    cube = "SELECT DATE'2020-01-01' + CAST(id % 50 AS int) AS date, CAST(id / 50 AS int) AS ix, 0 AS iy, 1D AS precip FROM range(100)"
    spark.sql(cube).write.parquet(str(tmp_path / "rain"))
    _, footprints = shared_footprints(cell_weights(aois(spark, [(1, ["basin"], "Polygon", [[box(0.5, 0, 2, 1)]])]), UNIT))
    daily = zonal_daily(spark.read.parquet(str(tmp_path / "rain")), footprints)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    above_the_cube = plan[: plan.index("precip#", plan.index("Join"))]
    assert "BroadcastExchange" not in above_the_cube and "BroadcastHashJoin" not in above_the_cube
    assert [r.precip for r in daily.collect()] == [1.0] * 50


def test_hole_subtracts_whatever_its_orientation(spark):
    outer = box(0, 0, 2, 2)
    hole_cw = ring((0.5, 0.5), (0.5, 1.5), (1.5, 1.5), (1.5, 0.5), (0.5, 0.5))
    hole_ccw = box(0.5, 0.5, 1.5, 1.5)
    w = weights_of(spark, [(1, ["basin"], "Polygon", [[outer, hole_cw]]), (2, ["basin"], "Polygon", [[outer, hole_ccw]])])
    for a in (1, 2):
        cells = {k: v for k, v in w.items() if k[0] == a}
        assert len(cells) == 4
        assert all(v == pytest.approx(0.75) for v in cells.values())


def test_unclosed_ring_point_and_multipolygon(spark):
    unclosed = ring((0, 0), (1, 0), (1, 1), (0, 1))
    w = weights_of(
        spark,
        [
            (1, ["basin"], "Polygon", [[unclosed]]),
            (2, ["basin"], "Point", [[ring((2.5, 3.5))]]),
            (3, ["basin"], "MultiPolygon", [[box(0, 0, 1, 1)], [box(3, 3, 3.5, 4)]]),
        ],
    )
    assert w[(1, 0, 0)] == pytest.approx(1.0)
    assert w[(2, 2, 3)] == 1.0
    assert w[(3, 0, 0)] == pytest.approx(1.0) and w[(3, 3, 3)] == pytest.approx(0.5)


def _star(rng, cx, cy, n, r0, r1):
    pts = []
    for k in range(n):
        a = 2 * math.pi * k / n
        r = rng.uniform(r0, r1)
        pts.append((cx + r * math.cos(a), cy + r * math.sin(a)))
    if rng.random() < 0.5:
        pts = pts[::-1]
    return ring(*pts)


def _area(points):
    s = 0.0
    for a, b in zip(points, points[1:] + points[:1]):
        s += a["x"] * b["y"] - b["x"] * a["y"]
    return abs(s) / 2


def test_point_without_coordinates_spoils_no_join(spark, tmp_path):
    # made up for the test: a Point that lost its coordinates, beside one that has them
    shapes = [(1, ["basin"], "Point", []), (2, ["basin"], "Point", [[]]), (3, ["basin"], "Point", [[ring((2.5, 3.5))]])]
    aois(spark, shapes).write.parquet(str(tmp_path / "aois"))
    rain = spark.sql("SELECT DATE'2020-01-01' AS date, 2 AS ix, 3 AS iy, 4D AS precip")
    daily = zonal_daily(rain, cell_weights(spark.read.parquet(str(tmp_path / "aois")), UNIT)).collect()
    assert [(r.aoi_id, r.precip) for r in daily] == [(3, 4.0)]


def test_weights_sum_to_polygon_area(spark):
    rng = random.Random(7)
    rows, areas = [], {}
    for i in range(25):
        outer = _star(rng, rng.uniform(-5, 5), rng.uniform(-5, 5), rng.randint(4, 40), 0.3, 3.0)
        rows.append((i, ["basin"], "Polygon", [[outer]]))
        areas[i] = _area(outer)
    grid = GridSpec(-10.0, -10.0, 0.37, 0.29)
    w = weights_of(spark, rows, grid)
    for i, area in areas.items():
        total = sum(v for k, v in w.items() if k[0] == i) * grid.dx * grid.dy
        assert total == pytest.approx(area, rel=1e-9)
        assert all(0 < v <= 1 for k, v in w.items() if k[0] == i)


def test_validation_order(spark):
    rows = [
        (1, None, "LineString", [[box(0, 0, 1, 1)]]),
        (2, None, None, [[box(0, 0, 1, 1)]]),
        (3, None, "Polygon", None),
        (4, None, "Polygon", []),
        (5, None, "MultiPolygon", [[box(0, 0, 1, 1)], []]),
        (6, None, "Polygon", [[ring((0, 0), (1, 0), (0, 1))]]),
        (7, None, "Polygon", [[ring((0, 0), (1, 0), (1, 1), (0, 1))]]),
        (8, None, "Point", [[ring((0, 0), (1, 1))]]),
        (9, None, "Point", [[ring((0, 0))]]),
    ]
    got = {r.aoi_id: r.error for r in ao.validation_report(aois(spark, rows)).collect()}
    assert got == {
        1: "bad_type", 2: "bad_type", 3: "missing_geometry", 4: "empty_polygon", 5: "empty_polygon",
        6: "short_ring", 7: None, 8: "bad_point", 9: None,
    }


def test_centroids(spark):
    l_shape = ring((0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2))
    rows = [
        (1, None, "Polygon", [[box(0, 0, 2, 2)]]),
        (2, None, "Polygon", [[box(0, 0, 4, 4), box(0, 0, 2, 2)]]),
        (3, None, "Polygon", [[l_shape]]),
        (4, None, "Point", [[ring((3, -2))]]),
        (5, None, "Polygon", [[ring((0, 0), (1, 1), (2, 2), (0, 0))]]),
        (6, None, "MultiPolygon", [[box(0, 0, 1, 1)], [box(2, 0, 3, 1)]]),
    ]
    got = {r.aoi_id: (r.x, r.y) for r in ao.aoi_centroids(aois(spark, rows)).collect()}
    assert got[1] == pytest.approx((1, 1))
    # 4x4 square minus the lower-left 2x2: centroid (16*2 - 4*1) / 12
    assert got[2] == pytest.approx((28 / 12, 28 / 12))
    assert got[3] == pytest.approx((5 / 6, 5 / 6))
    assert got[4] == (3.0, -2.0)
    assert got[5] == (None, None)
    assert got[6] == pytest.approx((1.5, 0.5))


def test_region_intersection(spark):
    region = [(0, 0), (10, 0), (10, 10), (0, 10)]
    rows = [
        (1, None, "Polygon", [[box(1, 1, 2, 2)]]),  # inside
        (2, None, "Polygon", [[box(9, 9, 11, 11)]]),  # crossing
        (3, None, "Polygon", [[box(20, 20, 21, 21)]]),  # outside
        (4, None, "Polygon", [[box(-5, -5, 15, 15)]]),  # region inside the shape
        (5, None, "Polygon", [[box(-5, -5, 15, 15), box(-1, -1, 11, 11)]]),  # region inside a hole
        (6, None, "Point", [[ring((10, 5))]]),  # on the boundary
        (7, None, "Point", [[ring((10.5, 5))]]),  # just outside
        (8, None, "Polygon", [[box(10, 2, 12, 3)]]),  # touching an edge
        (9, None, "Polygon", [[box(11, 2, 12, 3)]]),  # box overlaps, no contact
    ]
    got = {r.aoi_id for r in ao.aois_in_region(aois(spark, rows), region).collect()}
    assert got == {1, 2, 4, 6, 8}


def test_target_aois_lists_as_the_campaign_does(spark):
    region = [(0, 0), (10, 0), (10, 10), (0, 10)]
    rows = [
        (1, ["basin", "agricultural_area"], "Polygon", [[box(1, 1, 2, 2)]]),
        (2, ["agricultural_area"], "Polygon", [[box(20, 20, 21, 21)]]),
        (3, ["basin"], "Polygon", [[box(20, 20, 21, 21)]]),
        (4, ["Basin"], "Polygon", [[box(1, 1, 2, 2)]]),
        (5, None, "Polygon", [[box(1, 1, 2, 2)]]),
    ]
    got = sorted((r.aoi_id, r.kind) for r in ao.target_aois(aois(spark, rows), region).collect())
    assert got == [(1, "agricultural_area"), (1, "basin"), (2, "agricultural_area")]


def test_page_positions_are_global(spark):
    df = spark.range(0, 1000, 1, numPartitions=7).select((F.col("id") * 3).alias("aoi_id")).repartition(5)
    numbered = ao.with_position(df, "aoi_id").collect()
    assert sorted((r.pos, r.aoi_id) for r in numbered) == [(i, 3 * i) for i in range(1000)]
