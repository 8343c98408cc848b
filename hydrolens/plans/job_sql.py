"""Expected results of the jobs, as DuckDB SQL over views named after the raw tables.

Each job name maps to one query composed from the table expressions stated beside the operators
(``hydrolens/operators/*_sql.py``). The SQL is written independently of the Spark plans: cell
coverage is integrated per cell and edge by brute force rather than by the column sweep, and
windows and joins are spelled out. The tests compare every job listed here with DuckDB.
"""

from __future__ import annotations

from hydrolens.functions.geometry import DEFAULT_REGION
from hydrolens.operators.aoi_sql import AOI_BOUNDS, CENTROIDS, ELIGIBLE_AOIS, IN_REGION, RING_EDGES, TARGETS, USABLE_AOIS
from hydrolens.operators.forecast_sql import (
    ENSEMBLE,
    FORECAST_BASELINE,
    FORECAST_CUMULATIVE,
    FORECAST_INCREMENTS,
    FORECAST_SCORES,
    LEADS,
    MIXED,
    SEAS_SPI_JSON,
)
from hydrolens.operators.grid_sql import CELL_WEIGHTS
from hydrolens.operators.imagery_sql import (
    CLIPPED,
    MATCHES,
    MOISTURE_EVENTS,
    NDVI_EVENTS,
    NDVI_MEANS,
    SCENES_CLEAN,
    WATER_EVENTS,
)
from hydrolens.operators.rain_sql import (
    BACKCAST,
    CHIRPS_SPI_JSON,
    CLEAN_RAIN,
    DAILY_RAIN,
    EARLY_RAIN,
    MONTHLY_RAIN,
    RAIN_BASELINE,
    WINDOW_MONTHLY,
)
from hydrolens.sources.posts_sql import INGESTED_POSTS, LATEST_INDICATORS, TYPED_POSTS


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _weights(kind: str) -> str:
    cube = "rain" if kind == "r" else "seasonal_forecast"
    return CELL_WEIGHTS.format(g=kind, cube=cube)


_RAIN_BASE = (USABLE_AOIS, AOI_BOUNDS, "{w_r}", CLEAN_RAIN, DAILY_RAIN, MONTHLY_RAIN)
_FC_BASE = (USABLE_AOIS, AOI_BOUNDS, "{w_f}", FORECAST_CUMULATIVE)


def _q(ctes: tuple[str, ...], select: str) -> str:
    text = _with(*ctes) + "\n" + select
    return text.replace("{w_r}", _weights("r")).replace("{w_f}", _weights("f"))


_IMG = (USABLE_AOIS, AOI_BOUNDS, SCENES_CLEAN, MATCHES)


def _region(points=DEFAULT_REGION) -> str:
    values = ", ".join(f"({i}, {float(x)!r}, {float(y)!r})" for i, (x, y) in enumerate(points, start=1))
    return IN_REGION.format(region=values)


def _in_window(cte: str) -> str:
    """The same expression over the window's monthly totals instead of the whole record."""
    return cte.replace("FROM monthly m JOIN", "FROM wmonthly m JOIN").replace("JOIN monthly mo ON", "JOIN wmonthly mo ON")


PRECIPITATION_EVENTS = """
SELECT ['total_precipitation'] AS labels, w.aoi_id, w.month_start AS datetime, w.spi AS chirps_spi_actual,
       w.mixed_spi, f.forecast_spi,
       CASE WHEN f.forecast_spi IS NULL THEN base
            WHEN base = '{}' THEN '{"FORECAST_SPI":' || to_json(f.forecast_spi) || '}'
            ELSE rtrim(base, '}') || ',"FORECAST_SPI":' || to_json(f.forecast_spi) || '}' END AS keyed_values
FROM (
  SELECT w.*, b.spi, x.mixed_spi,
         CAST(json_merge_patch('{}', json_object('CHIRPS_SPI_actual', b.spi, 'MIXED_SPI', x.mixed_spi)) AS VARCHAR) AS base
  FROM wmonthly w JOIN eligible e USING (aoi_id)
  LEFT JOIN backcast b ON b.aoi_id = w.aoi_id AND b.month_start = w.month_start
  LEFT JOIN mixed x ON x.aoi_id = w.aoi_id AND x.issue_date = w.month_start
) w
LEFT JOIN (
  SELECT aoi_id, issue_date, map_from_entries(list(struct_pack(k := lead - 1, v := z) ORDER BY lead)) AS forecast_spi
  FROM fc_scores GROUP BY aoi_id, issue_date
) f ON f.aoi_id = w.aoi_id AND f.issue_date = w.month_start"""


def all_sql() -> dict[str, str]:
    """Job name to the SQL stating its result."""
    water = "coalesce((green - nir) / nullif(green + nir, 0) > 0, false)"
    return {
        "aoi_bounds": _with(USABLE_AOIS, AOI_BOUNDS) + "\nSELECT * FROM bounds",
        "aoi_rain_cell_weights": _q((USABLE_AOIS, AOI_BOUNDS, "{w_r}"), "SELECT * FROM weights_r"),
        "aoi_forecast_cell_weights": _q((USABLE_AOIS, AOI_BOUNDS, "{w_f}"), "SELECT * FROM weights_f"),
        "aoi_daily_rain": _q(_RAIN_BASE, "SELECT * FROM daily"),
        "aoi_monthly_rain": _q(_RAIN_BASE, "SELECT * FROM monthly"),
        "aoi_rain_baseline": _q(_RAIN_BASE + (RAIN_BASELINE,), "SELECT * FROM rain_bl"),
        "aoi_early_month_rain": _q(_RAIN_BASE + (EARLY_RAIN,), "SELECT * FROM early"),
        "spi_backcast": _q(_RAIN_BASE + (ELIGIBLE_AOIS, RAIN_BASELINE, BACKCAST), "SELECT * FROM backcast"),
        "rain_completeness": _q(
            _RAIN_BASE,
            """SELECT w.aoi_id, n.n_days, n.n_days - coalesce(h.have, 0) AS missing_days,
                      (n.n_days - coalesce(h.have, 0)) / n.n_days AS missing_fraction
               FROM (SELECT DISTINCT aoi_id FROM weights_r) w
               CROSS JOIN (SELECT count(DISTINCT date) AS n_days FROM rain) n
               LEFT JOIN (SELECT aoi_id, count(precip) AS have FROM daily GROUP BY ALL) h USING (aoi_id)""",
        ),
        "drought_spells": _q(
            _RAIN_BASE + (ELIGIBLE_AOIS, RAIN_BASELINE, BACKCAST),
            """SELECT aoi_id, min(month_start) AS start_month, max(month_start) AS end_month,
                      CAST(count(*) AS INTEGER) AS months, min(spi) AS min_spi
               FROM (SELECT *, year(month_start) * 12 + month(month_start)
                              - row_number() OVER (PARTITION BY aoi_id ORDER BY month_start) AS run
                     FROM backcast WHERE spi IS NOT NULL AND spi <= -1)
               GROUP BY aoi_id, run""",
        ),
        "rain_window": """SELECT DISTINCT r.date, r.ix, r.iy, CASE WHEN isnan(r.precip) THEN NULL ELSE r.precip END AS precip
               FROM rain r, (SELECT * FROM grid_specs WHERE cube = 'rain') g
               WHERE g.x0 + r.ix * g.dx < 180 AND g.x0 + (r.ix + 1) * g.dx > -180
                 AND g.y0 + r.iy * g.dy < 90 AND g.y0 + (r.iy + 1) * g.dy > -90""",
        "aoi_forecast_cumulative": _q(_FC_BASE, "SELECT * FROM cumulative"),
        "forecast_daily_increments": _q(_FC_BASE + (FORECAST_INCREMENTS,), "SELECT * FROM increments"),
        "forecast_dropped_members": _q(
            _FC_BASE + (FORECAST_INCREMENTS,),
            "SELECT aoi_id, issue_date, member, steps FROM member_flags WHERE NOT keep",
        ),
        "forecast_ensemble_mean": _q(_FC_BASE + (FORECAST_INCREMENTS, ENSEMBLE), "SELECT * FROM ensemble"),
        "forecast_lead_months": _q(_FC_BASE + (FORECAST_INCREMENTS, ENSEMBLE, LEADS), "SELECT * FROM leads"),
        "aoi_forecast_baseline": _q(
            _FC_BASE + (FORECAST_INCREMENTS, ENSEMBLE, LEADS, FORECAST_BASELINE), "SELECT * FROM fc_bl"
        ),
        "aoi_bias_ratio": _q(
            _RAIN_BASE + ("{w_f}", FORECAST_CUMULATIVE, FORECAST_INCREMENTS, ENSEMBLE),
            """SELECT aoi_id, CASE WHEN den <> 0 THEN num / den END AS seas2chirps FROM (
                 SELECT aoi_id, max(num) AS num, max(den) AS den FROM (
                   SELECT aoi_id, avg(precip) AS num, NULL::DOUBLE AS den FROM daily
                   WHERE date BETWEEN DATE '1981-01-01' AND DATE '2019-12-31' GROUP BY aoi_id
                   UNION ALL
                   SELECT aoi_id, NULL::DOUBLE, avg(tp) FROM ensemble
                   WHERE issue_date BETWEEN DATE '1981-01-01' AND DATE '2019-12-31' GROUP BY aoi_id
                 ) GROUP BY aoi_id
               ) WHERE num IS NOT NULL OR den IS NOT NULL""",
        ),
        "spi_mixed": _q(
            _RAIN_BASE
            + (ELIGIBLE_AOIS, RAIN_BASELINE, EARLY_RAIN, "{w_f}", FORECAST_CUMULATIVE, FORECAST_INCREMENTS, ENSEMBLE, LEADS, FORECAST_BASELINE, MIXED),
            "SELECT * FROM mixed",
        ),
        "aoi_scene_matches": _with(*_IMG)
        + "\nSELECT aoi_id, scene_id, collection, platform, acquired_at FROM matches",
        "scene_search": _with(*_IMG)
        + "\nSELECT aoi_id, scene_id, acquired_at, platform, cloud_cover FROM matches WHERE collection = 'sentinel-s2-l2a-cogs'",
        "water_scene_selection": _with(SCENES_CLEAN)
        + "\nSELECT scene_id, 'sentinel-2' AS label FROM scenes_clean WHERE collection = 'sentinel-s2-l2a-cogs'",
        "clip_scene_pixels": _with(*_IMG, CLIPPED) + "\nSELECT * FROM clipped",
        "pixel_ndvi": _with(*_IMG, CLIPPED)
        + "\nSELECT aoi_id, scene_id, px, py, (nir - red) / nullif(nir + red, 0) AS ndvi FROM clipped",
        "scene_ndvi_means": _with(*_IMG, CLIPPED)
        + """\nSELECT m.aoi_id, m.scene_id, coalesce(n.v, 0) AS mean_value FROM matches m LEFT JOIN
               (SELECT aoi_id, scene_id, avg((nir - red) / nullif(nir + red, 0)) AS v FROM clipped GROUP BY ALL) n
               USING (aoi_id, scene_id)""",
        "pixel_soil_moisture": _with(*_IMG, CLIPPED)
        + """\nSELECT aoi_id, scene_id, px, py,
               CASE WHEN wet <> dry THEN (vv - dry) / (wet - dry) END AS moisture FROM (
                 SELECT c.*, min(vv) OVER (PARTITION BY aoi_id, lon, lat) AS dry,
                        max(vv) OVER (PARTITION BY aoi_id, lon, lat) AS wet
                 FROM clipped c JOIN scenes_clean s USING (scene_id)
                 WHERE s.collection = 'sentinel-1-grd' AND c.vv IS NOT NULL)""",
        "scene_water_pixels": _with(*_IMG, CLIPPED)
        + f"""\nSELECT m.aoi_id, m.scene_id, coalesce(w.n, 0) AS water_pixels FROM matches m LEFT JOIN
               (SELECT aoi_id, scene_id, count(*) FILTER (WHERE {water}) AS n FROM clipped GROUP BY ALL) w
               USING (aoi_id, scene_id)
               WHERE m.collection IN ('sentinel-s2-l2a-cogs', 'landsat-c2l2-sr')""",
        "aoi_scene_coverage": _with(*_IMG)
        + """\nSELECT aoi_id, collection, CAST(date_trunc('month', acquired_at) AS DATE) AS month_start,
               count(DISTINCT scene_id) AS scenes, avg(cloud_cover) AS mean_cloud FROM matches GROUP BY ALL""",
        "scene_catalog_ingest": _with(SCENES_CLEAN.replace("CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END", "cloud_cover"))
        + """\nSELECT scene_id, item_id, collection, platform, acquired_at, CAST(acquired_at AS DATE) AS acquired_date,
               cloud_cover, orbit_state, minx, miny, maxx, maxy, ingested_at FROM scenes_clean
               WHERE NOT (minx > maxx OR miny > maxy)
                 AND NOT coalesce(NOT isnan(cloud_cover) AND (cloud_cover < 0 OR cloud_cover > 100), false)""",
        "rain_cube_ingest": _with(CLEAN_RAIN) + "\nSELECT *, CAST(year(date) AS INTEGER) AS year FROM clean_rain",
        "forecast_cube_ingest": """SELECT DISTINCT issue_date, member, step_days, ix, iy,
               CASE WHEN isnan(tp) THEN NULL ELSE tp END AS tp, CAST(year(issue_date) AS INTEGER) AS issue_year
               FROM seasonal_forecast""",
        "aoi_centroids": _with(USABLE_AOIS, RING_EDGES, CENTROIDS) + "\nSELECT * FROM centroids",
        "ndvi_events": _with(*_IMG, CLIPPED, NDVI_MEANS, NDVI_EVENTS)
        + """\nSELECT *, json_object('mean_value', mean_value, 'constellation', constellation) AS keyed_values
               FROM ndvi_events""",
        "soil_moisture_events": _with(*_IMG, CLIPPED, MOISTURE_EVENTS)
        + "\nSELECT *, json_object('mean_value', mean_value) AS keyed_values FROM moisture_events",
        "water_extent_events": _with(*_IMG, CLIPPED, WATER_EVENTS)
        + """\nSELECT *, json_object('water_pixels', water_pixels, 'constellation', constellation) AS keyed_values
               FROM water_events WHERE constellation = 'sentinel-2'""",
        "water_extent_monthly": _with(*_IMG, CLIPPED, WATER_EVENTS)
        + """\nSELECT aoi_id, constellation, CAST(date_trunc('month', datetime) AS DATE) AS month_start,
               count(*) AS scenes, max(water_pixels) AS water_max, min(water_pixels) AS water_min
               FROM water_events GROUP BY ALL""",
        "ndvi_monthly_anomaly": _with(*_IMG, CLIPPED, NDVI_MEANS, NDVI_EVENTS)
        + """\nSELECT aoi_id, month_start, ndvi,
               CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (ndvi - mu) / sd END AS z FROM (
                 SELECT *, avg(ndvi) OVER w AS mu, stddev_samp(ndvi) OVER w AS sd FROM (
                   SELECT aoi_id, CAST(date_trunc('month', datetime) AS DATE) AS month_start, avg(mean_value) AS ndvi
                   FROM ndvi_events GROUP BY ALL)
                 WINDOW w AS (PARTITION BY aoi_id, month(month_start)))""",
        "spi_forecast": _q(
            _RAIN_BASE + (ELIGIBLE_AOIS, "{w_f}", FORECAST_CUMULATIVE, FORECAST_INCREMENTS, ENSEMBLE, LEADS, FORECAST_BASELINE, FORECAST_SCORES),
            """SELECT aoi_id, issue_date,
                      map_from_entries(list(struct_pack(k := lead - 1, v := z) ORDER BY lead)) AS forecast_spi
               FROM fc_scores GROUP BY aoi_id, issue_date""",
        ),
        "forecast_skill_by_lead": _q(
            _RAIN_BASE
            + (ELIGIBLE_AOIS, RAIN_BASELINE, BACKCAST, "{w_f}", FORECAST_CUMULATIVE, FORECAST_INCREMENTS, ENSEMBLE, LEADS, FORECAST_BASELINE, FORECAST_SCORES),
            """SELECT f.aoi_id, CAST(f.lead - 1 AS INTEGER) AS horizon, count(*) AS n,
                      avg(abs(f.z - b.spi)) AS mae, avg(f.z - b.spi) AS bias
               FROM fc_scores f JOIN backcast b ON b.aoi_id = f.aoi_id AND b.month_start = f.valid_month
               WHERE f.z IS NOT NULL AND b.spi IS NOT NULL AND NOT isinf(f.z) AND NOT isinf(b.spi)
                 AND f.z <> 999 AND b.spi <> 999
               GROUP BY ALL""",
        ),
        "aoi_monthly_panel": _q(
            _RAIN_BASE + (ELIGIBLE_AOIS, RAIN_BASELINE, BACKCAST, SCENES_CLEAN, MATCHES, CLIPPED, NDVI_MEANS, NDVI_EVENTS, MOISTURE_EVENTS, WATER_EVENTS),
            """SELECT aoi_id, month_start, max(spi) AS spi, avg(ndvi) AS ndvi_mean, avg(moisture) AS moisture_mean,
                      max(water) AS water_max FROM (
                 SELECT aoi_id, month_start, spi, NULL::DOUBLE AS ndvi, NULL::DOUBLE AS moisture, NULL::BIGINT AS water FROM backcast
                 UNION ALL SELECT aoi_id, date_trunc('month', datetime)::DATE, NULL, mean_value, NULL, NULL FROM ndvi_events
                 UNION ALL SELECT aoi_id, date_trunc('month', datetime)::DATE, NULL, NULL, mean_value, NULL FROM moisture_events
                 UNION ALL SELECT aoi_id, date_trunc('month', datetime)::DATE, NULL, NULL, NULL, water_pixels
                           FROM water_events WHERE constellation = 'sentinel-2'
               ) GROUP BY aoi_id, month_start""",
        ),
        "precipitation_events": _q(
            _RAIN_BASE
            + (WINDOW_MONTHLY, ELIGIBLE_AOIS, RAIN_BASELINE, _in_window(BACKCAST), EARLY_RAIN, "{w_f}", FORECAST_CUMULATIVE,
               FORECAST_INCREMENTS, ENSEMBLE, LEADS, FORECAST_BASELINE, _in_window(MIXED), _in_window(FORECAST_SCORES)),
            PRECIPITATION_EVENTS,
        ),
        "event_posts_ingest": _with(TYPED_POSTS, INGESTED_POSTS) + "\nSELECT * FROM ingested_posts",
        "latest_aoi_indicators": _with(TYPED_POSTS, INGESTED_POSTS, LATEST_INDICATORS) + "\nSELECT * FROM latest_indicators",
        "baseline_properties_json": _q(
            (USABLE_AOIS, AOI_BOUNDS, "{w_r}", CLEAN_RAIN, DAILY_RAIN, MONTHLY_RAIN, RAIN_BASELINE, CHIRPS_SPI_JSON,
             "{w_f}", FORECAST_CUMULATIVE, FORECAST_INCREMENTS, ENSEMBLE, LEADS, FORECAST_BASELINE, SEAS_SPI_JSON),
            """SELECT aoi_id, c.chirps_spi, CAST(s.seas_spi AS VARCHAR) AS seas_spi
               FROM chirps_json c FULL OUTER JOIN seas_json s USING (aoi_id)""",
        ),
        "aois_in_region": _with(USABLE_AOIS, RING_EDGES, _region()) + "\nSELECT aoi_id FROM in_region",
        "target_aois": _with(USABLE_AOIS, RING_EDGES, _region(), TARGETS) + "\nSELECT * FROM targets",
        "aoi_page": _with(USABLE_AOIS, RING_EDGES, _region(), TARGETS)
        + "\nSELECT aoi_id, row_number() OVER (ORDER BY aoi_id) - 1 AS pos FROM (SELECT DISTINCT aoi_id FROM targets)",
        "aoi_validation_report": """SELECT aoi_id, CASE
               WHEN geom_type IS NULL OR geom_type NOT IN ('Polygon', 'MultiPolygon', 'Point') THEN 'bad_type'
               WHEN polygons IS NULL THEN 'missing_geometry'
               WHEN len(polygons) = 0 OR list_bool_or([q IS NULL OR len(q) = 0 FOR q IN polygons]) THEN 'empty_polygon'
               WHEN geom_type <> 'Point' AND list_bool_or([list_bool_or([r IS NULL OR len(r) < 4 FOR r IN q]) FOR q IN polygons]) THEN 'short_ring'
               WHEN geom_type = 'Point' AND NOT (len(polygons) = 1 AND len(polygons[1]) = 1 AND len(polygons[1][1]) = 1) THEN 'bad_point'
               END AS error FROM aois""",
    }
