"""SQL (DuckDB dialect) stating cell coverage weights, integrated per cell and edge by brute force.

Each constant is one common table expression over views named after the raw tables; the
tests compose them into full queries and compare the Spark jobs with DuckDB."""

# Covered fraction of every cell of a grid by every usable AOI, by brute force: each cell of
# the AOI's box is paired with each edge spanning its column, and the edge's share
# -(xb - xa) * mean(clamp(y - cell_bottom, 0, dy)) is summed per cell.
CELL_WEIGHTS = """
grid_{g} AS (SELECT x0, y0, dx, dy FROM grid_specs WHERE cube = '{cube}'),
parts_{g} AS (
  SELECT aoi_id, unnest(polygons) AS poly, generate_subscripts(polygons, 1) AS part
  FROM usable WHERE geom_type <> 'Point'
),
rings_{g} AS (
  SELECT aoi_id, part, unnest(poly) AS ring, generate_subscripts(poly, 1) AS k FROM parts_{g}
),
edges_{g} AS (
  SELECT aoi_id, part, k, i,
         ring[i].x AS x1, ring[i].y AS y1,
         ring[(i % len(ring)) + 1].x AS x2, ring[(i % len(ring)) + 1].y AS y2,
         ring[1].x AS ox, ring[1].y AS oy
  FROM (SELECT aoi_id, part, k, ring, unnest(generate_series(1, len(ring))) AS i FROM rings_{g})
),
oriented_{g} AS (
  SELECT *, sign(sum((x1 - ox) * (y2 - oy) - (x2 - ox) * (y1 - oy)) OVER (PARTITION BY aoi_id, part, k))
            * CASE WHEN k = 1 THEN 1 ELSE -1 END AS sgn
  FROM edges_{g}
),
cols_{g} AS (
  SELECT e.*, g.x0, g.y0, g.dx, g.dy,
         CAST(floor((least(x1, x2) - g.x0) / g.dx) AS INTEGER) AS c_lo,
         CAST(floor((greatest(x1, x2) - g.x0) / g.dx) AS INTEGER) AS c_hi
  FROM oriented_{g} e, grid_{g} g WHERE e.x1 <> e.x2 AND e.sgn <> 0
),
boxrows_{g} AS (
  SELECT b.aoi_id, unnest(generate_series(CAST(floor((b.miny - g.y0) / g.dy) AS INTEGER),
                                   CAST(floor((b.maxy - g.y0) / g.dy) AS INTEGER))) AS iy
  FROM bounds b, grid_{g} g
),
pieces_{g} AS (
  SELECT c.aoi_id, c.ix, r.iy, c.dy, c.dx, c.w,
         c.ya - (c.y0 + r.iy * c.dy) AS ua, c.yb - (c.y0 + r.iy * c.dy) AS ub
  FROM (
    SELECT aoi_id, ix, y0, dy, dx,
           (xb - xa) * sign(x2 - x1) * sgn AS w,
           y1 + (xa - x1) * (y2 - y1) / (x2 - x1) AS ya,
           y1 + (xb - x1) * (y2 - y1) / (x2 - x1) AS yb
    FROM (
      SELECT *, greatest(least(x1, x2), x0 + ix * dx) AS xa, least(greatest(x1, x2), x0 + (ix + 1) * dx) AS xb
      FROM (SELECT *, unnest(generate_series(c_lo, c_hi)) AS ix FROM cols_{g})
    ) WHERE xb > xa
  ) c JOIN boxrows_{g} r USING (aoi_id)
),
clamped_{g} AS (
  SELECT aoi_id, ix, iy, dx, dy, w, least(ua, ub) AS lo, greatest(ua, ub) AS hi,
         least(greatest(least(ua, ub), 0), dy) AS a, least(greatest(greatest(ua, ub), 0), dy) AS b
  FROM pieces_{g}
),
weights_{g} AS (
  SELECT aoi_id, ix, iy, least(sum(-w * CASE WHEN hi > lo
                 THEN ((b - a) * (a + b) / 2 + dy * greatest(hi - greatest(lo, dy), 0)) / (hi - lo)
                 ELSE a END) / any_value(dx * dy), 1.0) AS weight
  FROM clamped_{g} GROUP BY aoi_id, ix, iy
  HAVING sum(-w * CASE WHEN hi > lo
                 THEN ((b - a) * (a + b) / 2 + dy * greatest(hi - greatest(lo, dy), 0)) / (hi - lo)
                 ELSE a END) / any_value(dx * dy) > 1e-10
  UNION ALL
  SELECT u.aoi_id, CAST(floor((u.polygons[1][1][1].x - g.x0) / g.dx) AS INTEGER),
         CAST(floor((u.polygons[1][1][1].y - g.y0) / g.dy) AS INTEGER), 1.0
  FROM usable u, grid_{g} g WHERE u.geom_type = 'Point'
)"""
