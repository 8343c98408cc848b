"""SQL (DuckDB dialect) stating scene matching, pixel clipping and the per-acquisition reductions.

Each constant is one common table expression over views named after the raw tables; the
tests compose them into full queries and compare the Spark jobs with DuckDB."""

SCENES_CLEAN = """
scenes_clean AS (
  SELECT DISTINCT ON (scene_id) scene_id, item_id, collection, platform, acquired_at,
         CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover,
         orbit_state, minx, miny, maxx, maxy, ingested_at
  FROM scenes ORDER BY scene_id
)"""

MATCHES = """
matches AS (
  SELECT b.aoi_id, s.scene_id, s.collection, s.platform, s.acquired_at, s.cloud_cover, s.orbit_state
  FROM bounds b JOIN scenes_clean s
    ON s.minx <= b.maxx AND s.maxx >= b.minx AND s.miny <= b.maxy AND s.maxy >= b.miny
)"""

CLIPPED = """
clipped AS (
  SELECT DISTINCT m.aoi_id, p.scene_id, p.px, p.py, p.lon, p.lat, p.red, p.green, p.blue, p.nir,
         p.swir16, p.vv, p.vh
  FROM matches m JOIN bounds b USING (aoi_id) JOIN pixels p USING (scene_id)
  WHERE p.lon >= b.minx AND p.lon < b.maxx AND p.lat >= b.miny AND p.lat < b.maxy
)"""

NDVI_MEANS = """
ndvi_means AS (
  SELECT aoi_id, scene_id, avg((nir - red) / nullif(nir + red, 0)) AS v FROM clipped GROUP BY ALL
)"""

NDVI_EVENTS = """
ndvi_events AS (
  SELECT ['ndvi'] AS labels, m.aoi_id, m.scene_id, CAST(m.acquired_at AS DATE) AS datetime,
         coalesce(n.v, 0) AS mean_value,
         CASE WHEN contains(m.collection, 'sentinel-s2') THEN 'sentinel-2' ELSE m.platform END AS constellation
  FROM matches m LEFT JOIN ndvi_means n USING (aoi_id, scene_id)
  WHERE m.collection = 'sentinel-s2-l2a-cogs'
)"""

MOISTURE_EVENTS = """
moisture_pixels AS (
  SELECT aoi_id, scene_id, px, py, CASE WHEN wet <> dry THEN (vv - dry) / (wet - dry) END AS moisture FROM (
    SELECT c.*, min(vv) OVER (PARTITION BY aoi_id, lon, lat) AS dry, max(vv) OVER (PARTITION BY aoi_id, lon, lat) AS wet
    FROM clipped c JOIN scenes_clean s USING (scene_id)
    WHERE s.collection = 'sentinel-1-grd' AND c.vv IS NOT NULL)
),
moisture_events AS (
  SELECT ['soil_moisture'] AS labels, m.aoi_id, m.scene_id, CAST(m.acquired_at AS DATE) AS datetime, v.mean_value
  FROM matches m LEFT JOIN (SELECT aoi_id, scene_id, avg(moisture) AS mean_value FROM moisture_pixels GROUP BY ALL) v
  USING (aoi_id, scene_id)
  WHERE m.collection = 'sentinel-1-grd'
)"""

WATER_EVENTS = """
water_counts AS (
  SELECT aoi_id, scene_id,
         count(*) FILTER (WHERE coalesce((green - nir) / nullif(green + nir, 0) > 0, false)) AS n
  FROM clipped GROUP BY ALL
),
water_selected AS (
  SELECT scene_id, CASE WHEN collection = 'sentinel-s2-l2a-cogs' THEN 'sentinel-2' ELSE 'landsat' END AS label
  FROM scenes_clean
  WHERE collection = 'sentinel-s2-l2a-cogs'
     OR (collection = 'landsat-c2l2-sr' AND platform IN ('LANDSAT_5', 'LANDSAT_7', 'LANDSAT_8')
         AND cloud_cover BETWEEN 0 AND 20)
),
water_events AS (
  SELECT ['water_extents'] AS labels, m.aoi_id, m.scene_id, CAST(m.acquired_at AS DATE) AS datetime,
         coalesce(w.n, 0) AS water_pixels, s.label AS constellation
  FROM matches m JOIN water_selected s USING (scene_id) LEFT JOIN water_counts w USING (aoi_id, scene_id)
)"""
