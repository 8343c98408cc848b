"""Ready-to-run jobs over a folder of raw tables, each a function of (spark, root) returning
a DataFrame with the job's default parameters. ``root`` holds ``{table}.parquet`` for aois,
aoi_uploads, grid_specs, rain, seasonal_forecast, scenes, pixels and event_posts.

The functions only compose the operators; every parameter default lives with the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.functions import geometry as geo
from hydrolens.operators import aoi as ao
from hydrolens.operators import drought
from hydrolens.operators import events as ev
from hydrolens.operators import forecast as fc
from hydrolens.operators import imagery as im
from hydrolens.operators import patches as pt
from hydrolens.operators import pixel_classifier
from hydrolens.operators import properties as props
from hydrolens.operators import radar_water
from hydrolens.operators import rain as rn
from hydrolens.operators.containment import points_in_polygons
from hydrolens.operators.grid import cell_weights, expand_footprints, shared_footprints
from hydrolens.plans import baselines as bl
from hydrolens.plans import imagery_flows as fl
from hydrolens.plans import panels
from hydrolens.plans import precipitation as pr
from hydrolens.plans import service
from hydrolens.plans.models import classifier_model
from hydrolens.session import scratch_path
from hydrolens.sources import event_store, geojson, ingest, posts, zarr
from hydrolens.sources.pixel_archive import pixel_archive
from hydrolens.sources.sinks import read_snapshot, write_snapshot
from hydrolens.sources.tables import Tables

RAIN = "rain"
FORECAST = "seasonal_forecast"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- AOI catalogue -----------------------------------------------------------------------


def aoi_validation_report(spark, root):
    """First failing shape check of every catalogued AOI (NULL when valid)."""
    return ao.validation_report(_t(spark, root).aois)


def aoi_bounds(spark, root):
    """Bounding box of every usable AOI over all parts and rings."""
    return ao.aoi_bounds(_t(spark, root).aois)


def aoi_centroids(spark, root):
    """Area-weighted centroid of every usable AOI; holes subtract, a Point is itself."""
    return ao.aoi_centroids(_t(spark, root).aois)


def aois_in_region(spark, root, region=geo.DEFAULT_REGION):
    """Usable AOIs sharing at least one point with the campaign region polygon."""
    return ao.aois_in_region(_t(spark, root).aois, region)


def target_aois(spark, root, region=geo.DEFAULT_REGION):
    """AOIs a baseline campaign runs on: basins in the region plus agricultural areas anywhere."""
    return ao.target_aois(_t(spark, root).aois, region)


def aoi_page(spark, root, region=geo.DEFAULT_REGION, offset=0, limit=None):
    """A sorted page of distinct campaign target ids with their global positions."""
    return ao.aoi_page(_t(spark, root).aois, region, offset, limit)


def aoi_catalog_upsert(spark, root):
    """Catalogue after merging valid uploaded GeoJSON features, newest upload winning."""
    t = _t(spark, root)
    features, _, _ = geojson.parse_uploads(t.aoi_uploads)
    return geojson.upsert_catalogue(t.aois, features)


# --- grids and observed rain -------------------------------------------------------------


def aoi_rain_cell_weights(spark, root):
    """Fraction of each rain-grid cell covered by each usable AOI."""
    t = _t(spark, root)
    return cell_weights(t.aois, t.grid(RAIN))


def aoi_forecast_cell_weights(spark, root):
    """Fraction of each forecast-grid cell covered by each usable AOI."""
    t = _t(spark, root)
    return cell_weights(t.aois, t.grid(FORECAST))


def _daily(t: Tables) -> DataFrame:
    return rn.zonal_daily(t.rain, cell_weights(t.aois, t.grid(RAIN)))


def aoi_daily_rain(spark, root, start=None, end=None):
    """Coverage-weighted mean daily rain per AOI."""
    t = _t(spark, root)
    return rn.zonal_daily(t.rain, cell_weights(t.aois, t.grid(RAIN)), start, end)


def aoi_monthly_rain(spark, root, start=None, end=None):
    """Monthly rain totals per AOI from the daily zonal series."""
    t = _t(spark, root)
    return rn.monthly_totals(rn.zonal_daily(t.rain, cell_weights(t.aois, t.grid(RAIN)), start, end))


def aoi_rain_baseline(spark, root, start=rn.RAIN_BASELINE_START, end=rn.RAIN_BASELINE_END):
    """Per AOI and calendar month: statistics of monthly totals over the baseline period."""
    return rn.rain_baseline(rn.monthly_totals(_daily(_t(spark, root))), start, end)


def aoi_early_month_rain(spark, root):
    """Rain on days 1 to 12 of each month per AOI (the part a forecast issued that month misses)."""
    return rn.early_month_totals(_daily(_t(spark, root)))


def spi_backcast(spark, root, start=None, end=None):
    """Observed monthly rainfall index of every eligible AOI."""
    t = _t(spark, root)
    eligible = ao.eligible_for_rain(t.aois)
    return rn.observed_spi(t.aois, t.rain, cell_weights(eligible, t.grid(RAIN)), start, end)


def rain_window(spark, root, start=None, end=None, box=(-180.0, -90.0, 180.0, 90.0)):
    """Cleaned date and box slice of the rain cube for ad hoc analysis."""
    t = _t(spark, root)
    return rn.cell_window(t.rain, t.grid(RAIN), start, end, box)


def rain_completeness(spark, root, start=None, end=None):
    """Per AOI, the days of the record without a usable rain value."""
    t = _t(spark, root)
    weights = cell_weights(t.aois, t.grid(RAIN))
    return rn.completeness(rn.zonal_daily(t.rain, weights), t.rain, weights, start, end)


def drought_spells(spark, root, threshold=-1.0):
    """Runs of consecutive dry months per AOI from the observed index."""
    return rn.drought_spells(spi_backcast(spark, root), threshold)


def approx_daily_rain_quantiles(spark, root):
    """Approximate percentiles of daily AOI rain per calendar month (intensity thresholds)."""
    return rn.daily_quantiles(_daily(_t(spark, root)))


# --- forecast ----------------------------------------------------------------------------


def _forecast_chain(t: Tables, start=None, end=None):
    """(footprint members, cumulative series per footprint) for every usable AOI."""
    members, fp = shared_footprints(cell_weights(t.aois, t.grid(FORECAST)), materialize=True)
    return members, fc.zonal_cumulative(t.seasonal_forecast, fp, start, end)


def aoi_forecast_cumulative(spark, root, start=None, end=None):
    """Coverage-weighted mean of the cumulative ensemble forecast per AOI, issue, member and step."""
    members, cumulative = _forecast_chain(_t(spark, root), start, end)
    return expand_footprints(cumulative, members)


def forecast_daily_increments(spark, root):
    """Daily forecast rain per AOI, issue and member, all-zero members removed."""
    members, cumulative = _forecast_chain(_t(spark, root))
    return expand_footprints(fc.daily_increments(cumulative), members)


def forecast_dropped_members(spark, root):
    """Audit of ensemble members removed because every increment is exactly zero."""
    members, cumulative = _forecast_chain(_t(spark, root))
    return expand_footprints(fc.dropped_members(cumulative), members)


def forecast_ensemble_mean(spark, root):
    """Mean daily forecast rain over surviving members per AOI, issue and step."""
    members, cumulative = _forecast_chain(_t(spark, root))
    return expand_footprints(fc.ensemble_mean(fc.daily_increments(cumulative)), members)


def forecast_lead_months(spark, root):
    """Forecast totals of the first seven valid months of each issue, ranked as leads."""
    members, cumulative = _forecast_chain(_t(spark, root))
    return expand_footprints(fc.lead_months(fc.ensemble_mean(fc.daily_increments(cumulative))), members)


def aoi_forecast_baseline(spark, root, start=fc.FORECAST_BASELINE_START, end=fc.FORECAST_BASELINE_END):
    """Per AOI, issue month and lead: statistics of forecast lead totals over the baseline period."""
    return fc.forecast_baseline(forecast_lead_months(spark, root), start, end)


def aoi_bias_ratio(spark, root, start=rn.RAIN_BASELINE_START, end=rn.RAIN_BASELINE_END):
    """Mean observed over mean forecast daily rain per AOI (stored, never applied)."""
    t = _t(spark, root)
    z = pr.zonal_inputs(ao.usable_aois(t.aois), t.rain, t.seasonal_forecast, t.grid(RAIN), t.grid(FORECAST))
    return fc.bias_ratio(z.daily, z.ensemble, start, end)


def _observed_issues(z: pr.RainInputs, eligible: DataFrame, start, end) -> DataFrame:
    return (
        z.monthly.join(eligible.select("aoi_id"), "aoi_id", "left_semi")
        .select("aoi_id", F.col("month_start").alias("issue_date"))
        .filter(rn.between_dates("issue_date", start, end))
    )


def _forecast_parts(spark, root, start=None, end=None):
    t = _t(spark, root)
    eligible = ao.eligible_for_rain(t.aois)
    z = pr.zonal_inputs(eligible, t.rain, t.seasonal_forecast, t.grid(RAIN), t.grid(FORECAST))
    fc_bl = fc.forecast_baseline(z.leads)
    return t, eligible, z, fc_bl, _observed_issues(z, eligible, start, end)


def spi_forecast(spark, root, start=None, end=None):
    """Six-month forecast index per eligible AOI and observed issue month."""
    _, _, z, fc_bl, issues = _forecast_parts(spark, root, start, end)
    return fc.spi_forecast(z.leads, fc_bl, issues)


def spi_mixed(spark, root, start=None, end=None):
    """Index of the issue month blending the first forecast lead with observed early-month rain."""
    _, _, z, fc_bl, issues = _forecast_parts(spark, root, start, end)
    rain_bl = rn.rain_baseline(z.monthly)
    return fc.spi_mixed(z.leads, fc_bl, rain_bl, rn.early_month_totals(z.daily), issues)


def forecast_skill_by_lead(spark, root):
    """Hindcast check: forecast index per horizon against the observed index it forecast."""
    _, eligible, z, fc_bl, issues = _forecast_parts(spark, root)
    forecast_idx = fc.spi_forecast(z.leads, fc_bl, issues)
    backcast = rn.spi_backcast(z.monthly, rn.rain_baseline(z.monthly), eligible)
    return fc.forecast_skill(forecast_idx, z.leads, backcast)


def drought_area_share(spark, root, threshold=drought.DRY):
    """How much of each eligible AOI is in drought, month by month."""
    t = _t(spark, root)
    weights = cell_weights(ao.eligible_for_rain(t.aois), t.grid(RAIN))
    return drought.drought_area_share(drought.cell_indices(t.rain), weights, threshold)


def drought_probability_forecast(spark, root, threshold=drought.DRY):
    """Share of ensemble members that forecast a dry month, one to six months ahead."""
    t = _t(spark, root)
    members, footprints = shared_footprints(cell_weights(ao.eligible_for_rain(t.aois), t.grid(FORECAST)), materialize=True)
    increments = fc.daily_increments(fc.zonal_cumulative(t.seasonal_forecast, footprints))
    return expand_footprints(drought.drought_probability(increments, threshold), members)


# --- precipitation flow and campaign -----------------------------------------------------


def precipitation_events(spark, root, start=pr.PRECIP_START, end=pr.PRECIP_END, include=pr.INCLUDE_ALL):
    """The precipitation flow: observed, mixed and forecast indices as dated events."""
    t = _t(spark, root)
    idx = pr.precipitation_indices(t.aois, t.rain, t.seasonal_forecast, t.grid(RAIN), t.grid(FORECAST), start, end, include)
    return pr.precipitation_events(idx)


def precipitation_events_stored_baselines(
    spark, root, start=pr.PRECIP_START, end=pr.PRECIP_END, include=pr.INCLUDE_ALL, region=geo.DEFAULT_REGION, snapshots=None
):
    """The precipitation flow as a service runs it: baselines refreshed, stored with the AOIs in a new
    catalogue snapshot (under ``snapshots``, by default the shared folder) and read back to score."""
    t = _t(spark, root)
    grids = t.grid(RAIN), t.grid(FORECAST)
    folder = snapshots or scratch_path(spark, "catalogue")
    name = write_snapshot(bl.baseline_refresh_all(t.aois, t.rain, t.seasonal_forecast, *grids, region), folder).rsplit("=", 1)[1]
    stored = props.stored_baselines(read_snapshot(spark, folder, name))
    return pr.precipitation_events(
        pr.precipitation_indices(t.aois, t.rain, t.seasonal_forecast, *grids, start, end, include, stored=stored))


def precipitation_campaign_resume(spark, root, region=geo.DEFAULT_REGION, offset=1000):
    """Events a campaign over the targets past ``offset`` produces (see plans.campaign)."""
    from hydrolens.plans import campaign

    t = _t(spark, root)
    return campaign.campaign_events(t, region, offset)


# --- baselines and properties ------------------------------------------------------------


def baseline_properties_json(spark, root):
    """Rain and forecast baselines nested into the JSON shapes the flows read."""
    t = _t(spark, root)
    z = pr.zonal_inputs(ao.usable_aois(t.aois), t.rain, t.seasonal_forecast, t.grid(RAIN), t.grid(FORECAST))
    return props.baseline_properties(rn.rain_baseline(z.monthly), fc.forecast_baseline(z.leads))


def baseline_properties_unnest(spark, root):
    """Nested baseline properties read back into rows."""
    return props.unnest_baselines(baseline_properties_json(spark, root))


def rain_baseline_refresh(spark, root, region=geo.DEFAULT_REGION):
    """Catalogue properties with CHIRPS_SPI set for every campaign target."""
    t = _t(spark, root)
    return bl.rain_baseline_refresh(t.aois, t.rain, t.grid(RAIN), region).select("aoi_id", "properties")


def bias_ratio_refresh(spark, root, region=geo.DEFAULT_REGION):
    """Catalogue properties with seas2chirps set for every campaign target."""
    t = _t(spark, root)
    out = bl.bias_ratio_refresh(t.aois, t.rain, t.seasonal_forecast, t.grid(RAIN), t.grid(FORECAST), region)
    return out.select("aoi_id", "properties")


def forecast_baseline_refresh(spark, root, region=geo.DEFAULT_REGION):
    """Catalogue properties with SEAS_SPI set for every campaign target."""
    t = _t(spark, root)
    return bl.forecast_baseline_refresh(t.aois, t.seasonal_forecast, t.grid(FORECAST), region).select("aoi_id", "properties")


def baseline_refresh_all(spark, root, region=geo.DEFAULT_REGION):
    """All three baseline keys set in one pass over both cubes."""
    t = _t(spark, root)
    out = bl.baseline_refresh_all(t.aois, t.rain, t.seasonal_forecast, t.grid(RAIN), t.grid(FORECAST), region)
    return out.select("aoi_id", "properties")


# --- landing the raw tables --------------------------------------------------------------


def zarr_cube_ingest(spark, root):
    """Older rain and forecast cubes, delivered as chunked Zarr v2 stores, as long rows."""
    return zarr.read_stores(spark.read.parquet(f"{root}/cube_files.parquet"), spark.read.parquet(f"{root}/grid_specs.parquet"))[0]


def scene_catalog_ingest(spark, root):
    """One clean row per valid catalogued scene."""
    return ingest.clean_scene_catalogue(_t(spark, root).scenes)


def pixel_archive_ingest(spark, root):
    """Each pixel of a valid catalogued scene once (`sources.pixel_archive.land_pixels` writes them)."""
    t = _t(spark, root)
    return pixel_archive(t.pixels, t.scenes)


def rain_cube_ingest(spark, root):
    """The rain cube cleaned for landing by year."""
    return ingest.clean_rain_cube(_t(spark, root).rain)


def forecast_cube_ingest(spark, root):
    """The forecast cube cleaned for landing by issue year."""
    return ingest.clean_forecast_cube(_t(spark, root).seasonal_forecast)


def event_posts_ingest(spark, root):
    """Validated, de-duplicated posted events."""
    return posts.ingest_posts(_t(spark, root).event_posts)


def event_store_reconciliation(spark, root):
    """What the event store lacks, holds without reason, or holds with other values than a recompute."""
    posted = event_posts_ingest(spark, root).select("aoi_id", "datetime", "keyed_values", F.explode(F.array_distinct("labels")).alias("label"))
    stored = posted.select("aoi_id", "label", "datetime", ev.main_value(F.col("label"), F.col("keyed_values")).alias("value"))
    flows = [
        (precipitation_events(spark, root), "total_precipitation", "chirps_spi_actual"),
        (ndvi_events(spark, root), "ndvi", "mean_value"),
        (ndvi_events(spark, root, im.LANDSAT), "ndvi", "mean_value"),
        (soil_moisture_events(spark, root), "soil_moisture", "mean_value"),
        (scene_water_pixels_by_constellation(spark, root), "water_extents", "water_pixels"),
    ]
    computed = None
    for events, label, value in flows:
        rows = events.select("aoi_id", F.lit(label).alias("label"), "datetime", F.col(value).cast("double").alias("value"))
        computed = rows if computed is None else computed.unionByName(rows)
    return ev.reconcile(stored, computed)


def event_store_update(spark, root, start=pr.PRECIP_START, end=pr.PRECIP_END, store=None):
    """Posted events, with all that the four flows cover in the period replaced by their new events.

    The store is built under ``store``, by default in the shared folder."""
    store = store or scratch_path(spark, "event-store")
    service.import_posts(_t(spark, root).event_posts, store)
    service.update_event_store(_t(spark, root), store, start, end)
    return event_store.read_events(spark, store)


def aoi_onboarding(spark, root, store=None, catalogue=None):
    """Event history of all uploaded AOIs, after merging them into the catalogue with their baselines."""
    store, catalogue = store or scratch_path(spark, "event-store"), catalogue or scratch_path(spark, "catalogue")
    service.onboard_aois(_t(spark, root), store, catalogue)
    return event_store.read_events(spark, store).drop("post_id")


def latest_aoi_indicators(spark, root):
    """Latest event of each label for every AOI (dashboard view)."""
    return ev.latest_by_label(event_posts_ingest(spark, root))


def event_arrival_latency(spark, root):
    """Approximate delay percentiles between event dates and arrival, per label and year."""
    return ev.arrival_latency(event_posts_ingest(spark, root))


# --- imagery -----------------------------------------------------------------------------


def aoi_scene_matches(spark, root):
    """AOI/scene pairs whose boxes overlap."""
    t = _t(spark, root)
    return im.scene_matches(t.aois, t.scenes)


def scene_search(spark, root, collection=im.SENTINEL2, start=None, end=None, cloud_cover=None, platforms=None, max_items=None):
    """Catalogue search for one collection, optionally capped per AOI."""
    t = _t(spark, root)
    return im.search_scenes(t.aois, t.scenes, collection, start, end, cloud_cover, platforms, max_items)


def water_scene_selection(spark, root, constellation="sentinel-2"):
    """Scenes allowed for water mapping of one constellation."""
    return im.water_scenes(_t(spark, root).scenes, constellation)


def clip_scene_pixels(spark, root):
    """Pixels of every matched scene inside the AOI box."""
    t = _t(spark, root)
    return im.scene_pixels(t.aois, t.scenes, t.pixels)


def pixel_ndvi(spark, root):
    """NDVI of every clipped pixel."""
    return im.pixel_ndvi(clip_scene_pixels(spark, root))


def scene_ndvi_means(spark, root):
    """Mean NDVI per AOI and acquisition, 0 without valid pixels."""
    t = _t(spark, root)
    bounds = ao.aoi_bounds(t.aois)
    catalogue = im.clean_scenes(t.scenes)
    pairs = im.match_scenes(bounds, catalogue).select("aoi_id", "scene_id")
    clipped = im.clip_pixels(pairs, bounds, t.pixels, scenes=catalogue)
    return im.scene_means(pairs, im.pixel_ndvi(clipped), "ndvi", fill=0.0)


def pixel_soil_moisture(spark, root, start=None, end=None, orbit_state="all"):
    """Relative soil moisture of every clipped radar pixel."""
    t = _t(spark, root)
    _, moisture = fl.soil_moisture_pixels(ao.usable_aois(t.aois), t.scenes, t.pixels, start, end, orbit_state)
    return moisture


def scene_water_pixels_by_constellation(spark, root, constellations=tuple(im.WATER_RULES)):
    """Water pixels per AOI and acquisition for several constellations in one pass, labelled."""
    t = _t(spark, root)
    bounds, chosen, pairs = fl.water_pairs(t.aois, t.scenes, constellations)
    counts = im.water_pixel_counts(pairs, im.clip_pixels(pairs, bounds, t.pixels, scenes=chosen))
    return pairs.join(counts, ["aoi_id", "scene_id"]).select(
        "aoi_id", "scene_id", F.to_date("acquired_at").alias("datetime"), F.col("label").alias("constellation"), "water_pixels")


def surface_water_occurrence(spark, root):
    """How often each location of an AOI was under water, and in how many calendar months."""
    t = _t(spark, root)
    bounds, chosen, _ = fl.water_pairs(t.aois, t.scenes, tuple(im.WATER_RULES))
    return im.water_occurrence(bounds, chosen, t.pixels)


def scene_water_pixels(spark, root):
    """Water pixels per AOI and optical acquisition with the default rule."""
    t = _t(spark, root)
    bounds = ao.aoi_bounds(t.aois)
    optical = im.clean_scenes(t.scenes).filter(F.col("collection").isin(*im.OPTICAL))
    pairs = im.match_scenes(bounds, optical).select("aoi_id", "scene_id")
    return im.water_pixel_counts(pairs, im.clip_pixels(pairs, bounds, t.pixels, scenes=optical))


def image_patches(spark, root, size=pt.PATCH_SIZE):
    """Dense square patches of every clipped image, for batch inference."""
    t = _t(spark, root)
    return pt.image_patches(ao.aoi_bounds(t.aois), im.clean_scenes(t.scenes), t.pixels, size)


def patch_mosaic(spark, root, size=pt.PATCH_SIZE):
    """Per-pixel rows reassembled from the patches."""
    return pt.mosaic_patches(image_patches(spark, root, size), size)


def ndvi_events(spark, root, collection=im.SENTINEL2, start=None, end=None):
    """The vegetation flow: mean NDVI per AOI and acquisition as dated events."""
    t = _t(spark, root)
    return fl.ndvi_events(t.aois, t.scenes, t.pixels, None, collection, start, end)


def soil_moisture_events(spark, root, start=None, end=None, orbit_state="all"):
    """The soil-moisture flow: mean relative moisture per radar acquisition as dated events."""
    t = _t(spark, root)
    return fl.soil_moisture_events(t.aois, t.scenes, t.pixels, None, start, end, orbit_state)


def water_extent_events(spark, root, constellation="sentinel-2", start=None, end=None):
    """The water flow: water pixels per acquisition of one constellation as dated events."""
    t = _t(spark, root)
    return fl.water_extent_events(t.aois, t.scenes, t.pixels, constellation, None, start, end)


def water_segmentation_model(spark, root, weights=None):
    """Water pixels per acquisition from a trained segmentation model, run on image patches.

    The model learns from what each place mostly is. Its weights are saved under ``weights``, by default
    in the shared folder, and every task classifies with the saved ones."""
    t = _t(spark, root)
    learned = radar_water.train_optical_classifier(t.scenes, t.pixels)
    model = None
    if learned is not None:
        folder = weights or scratch_path(spark, "optical-weights")
        model = classifier_model(pixel_classifier.load(spark, folder, pixel_classifier.save(learned, spark, folder)))
    events = fl.water_extent_events(t.aois, t.scenes, t.pixels, list(im.WATER_RULES), load_model=model)
    return events.select("aoi_id", "scene_id", "datetime", "constellation", "water_pixels")


def water_extent_monthly(spark, root):
    """Monthly surface-water summary per AOI and constellation."""
    t = _t(spark, root)
    water = fl.water_extent_events(t.aois, t.scenes, t.pixels, list(im.WATER_RULES))
    return panels.water_monthly(water)


def aoi_scene_coverage(spark, root):
    """Matched scenes and mean cloud cover per AOI, collection and month."""
    t = _t(spark, root)
    catalogue = im.clean_scenes(t.scenes)
    pairs = im.match_scenes(ao.aoi_bounds(t.aois), catalogue)
    return im.scene_coverage(pairs)


def approx_scene_counts(spark, root):
    """Approximate distinct scenes and acquisition dates matched to each AOI."""
    t = _t(spark, root)
    return im.approx_scene_counts(im.scene_matches(t.aois, t.scenes))


def ndvi_monthly_anomaly(spark, root):
    """Monthly mean NDVI per AOI as a z-score against the same calendar month in other years."""
    return panels.ndvi_anomaly(ndvi_events(spark, root))


def aoi_monthly_panel(spark, root):
    """Monthly risk panel per AOI: rainfall index, vegetation, soil moisture and water extent."""
    t = _t(spark, root)
    return panels.monthly_panel(
        spi_backcast(spark, root),
        fl.ndvi_events(t.aois, t.scenes, t.pixels),
        fl.soil_moisture_events(t.aois, t.scenes, t.pixels),
        fl.water_extent_events(t.aois, t.scenes, t.pixels, "sentinel-2"),
    )


def waterbody_rain_response(spark, root):
    """How each water body's extent follows rainfall in the basins that hold it, up to half a year later."""
    t = _t(spark, root)
    usable = ao.usable_aois(t.aois)
    bodies, basins = usable.where(ao.has_label("waterbody")), usable.where(ao.has_label("basin"))
    centres = ao.aoi_centroids(bodies).withColumnRenamed("aoi_id", "point_id")
    members = points_in_polygons(centres, basins).select(F.col("point_id").alias("aoi_id"), F.col("aoi_id").alias("basin_id")).where("aoi_id != basin_id")
    water = fl.water_extent_events(bodies, t.scenes, t.pixels, "sentinel-2")
    largest = water.groupBy("aoi_id", F.trunc("datetime", "month").alias("month_start")).agg(F.max("water_pixels").alias("water_max"))
    return panels.rain_response(largest, rn.observed_spi(basins, t.rain, cell_weights(basins, t.grid(RAIN))), members)


def radar_water_mapping(spark, root, weights=None):
    """Water on every radar image, by a classifier learned where optical images show water.

    The learned weights are saved under ``weights``, by default in the shared folder, and loaded from there."""
    t = _t(spark, root)
    return radar_water.map_radar_water(t.scenes, t.pixels, weights or scratch_path(spark, "radar-weights"))


def water_body_components(spark, root):
    """Number and largest size of connected water bodies per AOI acquisition."""
    from hydrolens.functions.indices import is_water
    from hydrolens.operators.components import water_bodies

    t = _t(spark, root)
    bounds = ao.aoi_bounds(t.aois)
    optical = im.clean_scenes(t.scenes).filter(F.col("collection").isin(*im.OPTICAL))
    pairs = im.match_scenes(bounds, optical).select("aoi_id", "scene_id")
    clipped = im.clip_pixels(pairs, bounds, t.pixels, scenes=optical)
    return water_bodies(clipped.filter(is_water(F.col("green"), F.col("nir"))))


# --- streams -----------------------------------------------------------------------------


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def event_posts_stream_ingest(spark, root):
    """The posted-event ingest run as a checkpointed stream over the posts table."""
    from hydrolens.session import scratch_path
    from hydrolens.streaming import jobs as st

    run = scratch_path(spark, "posts-stream")
    _run(st.start_posts_ingest(spark, st.table_source(root, "event_posts"), f"{run}/out", f"{run}/checkpoint"))
    return st.landed_posts(spark, f"{run}/out")


def ndvi_events_streaming(spark, root):
    """Vegetation events produced by a stream over the scene catalogue."""
    from hydrolens.session import scratch_path
    from hydrolens.streaming import jobs as st

    t = _t(spark, root)
    run = scratch_path(spark, "ndvi-stream")
    _run(st.start_ndvi_events(spark, t.aois, t.pixels, st.table_source(root, "scenes"), f"{run}/out", f"{run}/checkpoint"))
    return st.landed_ndvi_events(spark, f"{run}/out")


def spi_backcast_streaming(spark, root):
    """Observed index kept current by a stream over the rain cube."""
    from hydrolens.session import scratch_path
    from hydrolens.streaming import jobs as st

    t = _t(spark, root)
    run = scratch_path(spark, "rain-stream")
    grid = t.grid(RAIN)
    _run(st.start_rain_partials(spark, t.aois, grid, st.table_source(root, "rain"), f"{run}/out", f"{run}/checkpoint"))
    baseline = rn.rain_baseline(rn.monthly_totals(rn.zonal_daily(t.rain, cell_weights(ao.eligible_for_rain(t.aois), grid))))
    return st.current_spi(spark, f"{run}/out", t.aois, baseline)
