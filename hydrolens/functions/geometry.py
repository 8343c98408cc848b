"""Planar geometry on the nested AOI shape column, as Spark SQL column expressions.

AOI shapes are ``polygons array<array<array<struct<x double, y double>>>>``: a list of polygons,
each a list of rings, each a list of points. The first ring of a polygon is its outer ring and
later rings are holes; rings are closed implicitly (the last point joins the first). A Point is
stored as one ring of one point. Everything here is evaluated per row with higher-order
functions, so no shuffle is needed to measure a shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SHAPE_TYPES = ("Polygon", "MultiPolygon", "Point")

# Default campaign region used by the baseline jobs: a box over Mozambique and Zimbabwe,
# corners as (longitude, latitude) in ring order.
DEFAULT_REGION = (
    (8.722675794184317, -27.977835868645567),
    (43.35158204418432, -27.977835868645567),
    (43.35158204418432, -7.779492375505522),
    (8.722675794184317, -7.779492375505522),
    (8.722675794184317, -27.977835868645567),
)


def validation_error(geom_type: str = "geom_type", polygons: str = "polygons") -> Column:
    """The first failing check of the feature model, or NULL for a valid shape.

    Order: ``bad_type``, ``missing_geometry``, ``empty_polygon``, ``short_ring`` (a polygon ring
    with fewer than 4 points), ``bad_point``. Ring closure is deliberately not checked.
    """
    g, p = geom_type, polygons
    return F.expr(
        f"""CASE
          WHEN {g} IS NULL OR {g} NOT IN ('Polygon', 'MultiPolygon', 'Point') THEN 'bad_type'
          WHEN {p} IS NULL THEN 'missing_geometry'
          WHEN size({p}) = 0 OR exists({p}, q -> q IS NULL OR size(q) = 0) THEN 'empty_polygon'
          WHEN {g} <> 'Point'
               AND exists({p}, q -> exists(q, r -> r IS NULL OR size(r) < 4)) THEN 'short_ring'
          WHEN {g} = 'Point'
               AND NOT (size({p}) = 1 AND size({p}[0]) = 1 AND coalesce(size({p}[0][0]), 0) = 1)
               THEN 'bad_point'
        END"""
    )


def is_usable(geom_type: str = "geom_type", polygons: str = "polygons") -> Column:
    """True for shapes every spatial operator can work with (see :func:`validation_error`)."""
    return validation_error(geom_type, polygons).isNull()


def _points(polygons: str) -> str:
    return f"flatten(flatten({polygons}))"


def bounds(polygons: str = "polygons") -> Column:
    """struct(minx, miny, maxx, maxy) over every point of every ring, holes included."""
    pts = _points(polygons)
    return F.expr(
        f"""named_struct(
          'minx', array_min(transform({pts}, t -> t.x)),
          'miny', array_min(transform({pts}, t -> t.y)),
          'maxx', array_max(transform({pts}, t -> t.x)),
          'maxy', array_max(transform({pts}, t -> t.y)))"""
    )


def _let(value_sql: str, var: str, body_sql: str) -> str:
    """Bind ``var`` to ``value_sql`` inside ``body_sql`` (via a one-element array)."""
    return f"element_at(transform(array({value_sql}), {var} -> {body_sql}), 1)"


def _ring_moments(r: str, k: str) -> str:
    """SQL for struct(a, mx, my) of one ring: signed area and first moments, normalised so the
    outer ring (index 0) adds and holes subtract whatever their orientation. Coordinates are
    taken relative to the ring's first point to keep the shoelace sums well conditioned."""
    n = f"size({r})"
    xi = f"({r}[i].x - {r}[0].x)"
    yi = f"({r}[i].y - {r}[0].y)"
    xj = f"({r}[(i + 1) % {n}].x - {r}[0].x)"
    yj = f"({r}[(i + 1) % {n}].y - {r}[0].y)"
    cross = f"({xi} * {yj} - {xj} * {yi})"
    sums = f"""aggregate(sequence(0, {n} - 1), named_struct('a2', 0D, 'cx', 0D, 'cy', 0D),
        (acc, i) -> named_struct('a2', acc.a2 + {cross},
                                 'cx', acc.cx + ({xi} + {xj}) * {cross},
                                 'cy', acc.cy + ({yi} + {yj}) * {cross}))"""
    sign = f"(CASE WHEN {k} = 0 THEN 1D ELSE -1D END) * signum(s.a2)"
    body = f"""named_struct(
          'a', {sign} * s.a2 / 2,
          'mx', {sign} * (s.a2 / 2 * {r}[0].x + s.cx / 6),
          'my', {sign} * (s.a2 / 2 * {r}[0].y + s.cy / 6))"""
    return _let(sums, "s", body)


def area_and_centroid(geom_type: str = "geom_type", polygons: str = "polygons") -> Column:
    """struct(area, x, y): planar area in square degrees and the area-weighted centroid.

    Holes subtract and MultiPolygon parts combine by area. A Point is its own centroid with
    area 0; any other shape of zero total area has NULL x and y.
    """
    ring = _ring_moments("r", "k")
    total = f"""aggregate(
        flatten(transform({polygons}, q -> transform(q, (r, k) -> {ring}))),
        named_struct('a', 0D, 'mx', 0D, 'my', 0D),
        (acc, m) -> named_struct('a', acc.a + m.a, 'mx', acc.mx + m.mx, 'my', acc.my + m.my))"""
    body = f"""CASE
        WHEN {geom_type} = 'Point' THEN named_struct('area', 0D, 'x', {polygons}[0][0][0].x,
                                                     'y', {polygons}[0][0][0].y)
        WHEN t.a = 0 THEN named_struct('area', 0D, 'x', CAST(NULL AS DOUBLE), 'y', CAST(NULL AS DOUBLE))
        ELSE named_struct('area', t.a, 'x', t.mx / t.a, 'y', t.my / t.a)
      END"""
    return F.expr(_let(total, "t", body))


def ring_literal(points: Sequence[Sequence[float]]) -> str:
    """SQL literal of a ring given as (x, y) pairs."""
    pts = ", ".join(f"named_struct('x', {float(x)!r}D, 'y', {float(y)!r}D)" for x, y in points)
    return f"array({pts})"


def _orient(a: str, b: str, c: str) -> str:
    return f"signum(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def _segments_meet(p1: str, p2: str, q1: str, q2: str) -> str:
    """Closed segments p1-p2 and q1-q2 share at least one point (touching counts)."""
    o1, o2 = _orient(p1, p2, q1), _orient(p1, p2, q2)
    o3, o4 = _orient(q1, q2, p1), _orient(q1, q2, p2)
    overlap = (
        f"(least({p1}.x, {p2}.x) <= greatest({q1}.x, {q2}.x) AND least({q1}.x, {q2}.x) <= greatest({p1}.x, {p2}.x)"
        f" AND least({p1}.y, {p2}.y) <= greatest({q1}.y, {q2}.y) AND least({q1}.y, {q2}.y) <= greatest({p1}.y, {p2}.y))"
    )
    return f"({o1} * {o2} <= 0 AND {o3} * {o4} <= 0 AND {overlap})"


def _edges(ring: str) -> str:
    """SQL array of struct(a, b) edges of a ring, closed implicitly; a one-point ring gives one
    degenerate edge so points take part in the touching test."""
    return (
        f"transform(sequence(0, size({ring}) - 1), "
        f"i -> named_struct('a', {ring}[i], 'b', {ring}[(i + 1) % size({ring})]))"
    )


def _inside_ring(pt: str, ring: str) -> str:
    """Even-odd test: point strictly inside the ring (boundary handled by the edge test)."""
    n = f"size({ring})"
    a, b = f"{ring}[i]", f"{ring}[(i + 1) % {n}]"
    cross = (
        f"CASE WHEN ({a}.y > {pt}.y) <> ({b}.y > {pt}.y) "
        f"THEN {pt}.x < ({b}.x - {a}.x) * ({pt}.y - {a}.y) / ({b}.y - {a}.y) + {a}.x ELSE false END"
    )
    return f"aggregate(sequence(0, {n} - 1), false, (acc, i) -> acc <> ({cross}))"


def intersects_ring(polygons: str, region_ring_sql: str) -> Column:
    """True when the shape and a query polygon (one ring) share at least one point.

    An edge crossing or touching, a shape vertex inside the region, or a region vertex inside
    the shape's area (inside an outer ring and not strictly inside one of its holes).
    """
    edges_aoi = f"flatten(transform(flatten({polygons}), r -> {_edges('r')}))"
    reg = "rg"
    edge_hit = (
        f"exists({edges_aoi}, e -> exists({_edges(reg)}, f -> {_segments_meet('e.a', 'e.b', 'f.a', 'f.b')}))"
    )
    aoi_in_region = f"exists({polygons}, q -> {_inside_ring('q[0][0]', reg)})"
    rp = f"{reg}[0]"
    region_in_aoi = (
        f"exists({polygons}, q -> {_inside_ring(rp, 'q[0]')} AND NOT exists(slice(q, 2, size(q)), h -> {_inside_ring(rp, 'h')}))"
    )
    body = f"({edge_hit} OR {aoi_in_region} OR {region_in_aoi})"
    return F.expr(_let(region_ring_sql, reg, body))


def holds_point(polygons: str, x: str, y: str) -> Column:
    """True when the point (x, y) lies in the shape or on its boundary, edges of holes included."""
    def on_edge(ring: str) -> str:
        return f"exists({_edges(ring)}, e -> {_segments_meet('e.a', 'e.b', 'pt', 'pt')})"

    outer, hole = (f"({_inside_ring('pt', r)})" for r in ("q[0]", "h"))
    in_hole = f"exists(slice(q, 2, size(q)), h -> {hole} AND NOT {on_edge('h')})"
    body = f"exists({polygons}, q -> ({outer} OR {on_edge('q[0]')}) AND NOT {in_hole})"
    return F.expr(_let(f"named_struct('x', {x}, 'y', {y})", "pt", body))


def ring_bounds(points: Sequence[Sequence[float]]) -> tuple[float, float, float, float]:
    xs = [float(p[0]) for p in points]
    ys = [float(p[1]) for p in points]
    return min(xs), min(ys), max(xs), max(ys)
