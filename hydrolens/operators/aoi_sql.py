"""SQL (DuckDB dialect) stating the AOI catalogue checks: usable and eligible shapes, bounds and centroids.

Each constant is one common table expression over views named after the raw tables; the
tests compose them into full queries and compare the Spark jobs with DuckDB."""

# AOIs whose shape passes every check of the feature model.
USABLE_AOIS = """
usable AS (
  SELECT aoi_id, labels, geom_type, polygons FROM aois
  WHERE geom_type IN ('Polygon', 'MultiPolygon', 'Point')
    AND polygons IS NOT NULL AND len(polygons) > 0
    AND NOT list_bool_or([q IS NULL OR len(q) = 0 FOR q IN polygons])
    AND (geom_type = 'Point'
         OR NOT list_bool_or([list_bool_or([r IS NULL OR len(r) < 4 FOR r IN q]) FOR q IN polygons]))
    AND (geom_type <> 'Point'
         OR (len(polygons) = 1 AND len(polygons[1]) = 1 AND len(polygons[1][1]) = 1))
)"""

# AOIs eligible for the precipitation flow: usable and labelled exactly agricultural_area or basin.
ELIGIBLE_AOIS = """
eligible AS (
  SELECT * FROM usable
  WHERE coalesce(list_has_any(labels, ['agricultural_area', 'basin']), false)
)"""

AOI_BOUNDS = """
bounds AS (
  SELECT aoi_id,
         list_min([p.x FOR p IN flatten(flatten(polygons))]) AS minx,
         list_min([p.y FOR p IN flatten(flatten(polygons))]) AS miny,
         list_max([p.x FOR p IN flatten(flatten(polygons))]) AS maxx,
         list_max([p.y FOR p IN flatten(flatten(polygons))]) AS maxy
  FROM usable
)"""

# Ring edges of every usable polygon AOI, closed implicitly, with the ring's first point.
RING_EDGES = """
ring_edges AS (
  SELECT aoi_id, part, k, ring[i].x AS x1, ring[i].y AS y1,
         ring[(i % len(ring)) + 1].x AS x2, ring[(i % len(ring)) + 1].y AS y2, ring[1].x AS ox, ring[1].y AS oy
  FROM (SELECT aoi_id, part, k, ring, unnest(generate_series(1, len(ring))) AS i
        FROM (SELECT aoi_id, part, unnest(poly) AS ring, generate_subscripts(poly, 1) AS k
              FROM (SELECT aoi_id, unnest(polygons) AS poly, generate_subscripts(polygons, 1) AS part
                    FROM usable WHERE geom_type <> 'Point')))
)"""

CENTROIDS = """
ring_moments AS (
  SELECT aoi_id, part, k, any_value(ox) AS ox, any_value(oy) AS oy,
         sum((x1 - ox) * (y2 - oy) - (x2 - ox) * (y1 - oy)) AS a2,
         sum(((x1 - ox) + (x2 - ox)) * ((x1 - ox) * (y2 - oy) - (x2 - ox) * (y1 - oy))) AS cx,
         sum(((y1 - oy) + (y2 - oy)) * ((x1 - ox) * (y2 - oy) - (x2 - ox) * (y1 - oy))) AS cy
  FROM ring_edges GROUP BY aoi_id, part, k
),
centroids AS (
  SELECT aoi_id, CASE WHEN a = 0 THEN NULL ELSE mx / a END AS x, CASE WHEN a = 0 THEN NULL ELSE my / a END AS y
  FROM (SELECT aoi_id,
               sum(s * a2 / 2) AS a, sum(s * (a2 / 2 * ox + cx / 6)) AS mx, sum(s * (a2 / 2 * oy + cy / 6)) AS my
        FROM (SELECT *, CASE WHEN k = 1 THEN 1 ELSE -1 END * sign(a2) AS s FROM ring_moments) GROUP BY aoi_id)
  UNION ALL
  SELECT aoi_id, polygons[1][1][1].x, polygons[1][1][1].y FROM usable WHERE geom_type = 'Point'
)"""


# Usable AOIs sharing a point with the region polygon {region} (VALUES of (i, x, y), ring
# order, closed implicitly): an edge crossing or touching, a shape vertex inside the region, or
# the region's first vertex inside a shape's outer ring and not inside one of its holes.
IN_REGION = """
region_pts AS (SELECT * FROM (VALUES {region}) r(i, x, y)),
region_edges AS (
  SELECT a.x AS qx1, a.y AS qy1, b.x AS qx2, b.y AS qy2
  FROM region_pts a JOIN region_pts b ON b.i = a.i % (SELECT count(*) FROM region_pts) + 1
),
shape_edges AS (
  SELECT aoi_id, part, k, x1, y1, x2, y2 FROM ring_edges
  UNION ALL
  SELECT aoi_id, 1, 1, polygons[1][1][1].x, polygons[1][1][1].y, polygons[1][1][1].x, polygons[1][1][1].y
  FROM usable WHERE geom_type = 'Point'
),
edge_hits AS (
  SELECT DISTINCT aoi_id FROM shape_edges, region_edges
  WHERE sign((x2 - x1) * (qy1 - y1) - (y2 - y1) * (qx1 - x1)) * sign((x2 - x1) * (qy2 - y1) - (y2 - y1) * (qx2 - x1)) <= 0
    AND sign((qx2 - qx1) * (y1 - qy1) - (qy2 - qy1) * (x1 - qx1)) * sign((qx2 - qx1) * (y2 - qy1) - (qy2 - qy1) * (x2 - qx1)) <= 0
    AND least(x1, x2) <= greatest(qx1, qx2) AND least(qx1, qx2) <= greatest(x1, x2)
    AND least(y1, y2) <= greatest(qy1, qy2) AND least(qy1, qy2) <= greatest(y1, y2)
),
first_vertices AS (
  SELECT DISTINCT aoi_id, part, first_value(x1) OVER w AS px, first_value(y1) OVER w AS py
  FROM ring_edges WHERE k = 1 WINDOW w AS (PARTITION BY aoi_id, part)
),
vertex_inside AS (
  SELECT DISTINCT v.aoi_id FROM first_vertices v, region_edges r
  GROUP BY v.aoi_id, v.part
  HAVING sum(CASE WHEN (r.qy1 > v.py) <> (r.qy2 > v.py)
                   AND v.px < (r.qx2 - r.qx1) * (v.py - r.qy1) / (r.qy2 - r.qy1) + r.qx1 THEN 1 ELSE 0 END) % 2 = 1
),
ring_contains AS (
  SELECT e.aoi_id, e.part, e.k,
         sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y)
                   AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1 AS inside
  FROM ring_edges e, (SELECT x, y FROM region_pts WHERE i = 1) p
  GROUP BY e.aoi_id, e.part, e.k
),
region_inside AS (
  SELECT DISTINCT aoi_id FROM ring_contains o
  WHERE o.k = 1 AND o.inside
    AND NOT EXISTS (SELECT 1 FROM ring_contains h WHERE h.aoi_id = o.aoi_id AND h.part = o.part AND h.k > 1 AND h.inside)
),
in_region AS (
  SELECT aoi_id FROM edge_hits UNION SELECT aoi_id FROM vertex_inside UNION SELECT aoi_id FROM region_inside
)"""

TARGETS = """
targets AS (
  SELECT u.aoi_id, 'basin' AS kind FROM usable u JOIN in_region r USING (aoi_id) WHERE list_contains(u.labels, 'basin')
  UNION ALL
  SELECT aoi_id, 'agricultural_area' FROM usable WHERE list_contains(labels, 'agricultural_area')
)"""
