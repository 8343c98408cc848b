"""The imagery flows: vegetation (NDVI), soil moisture and water extent events per AOI and
acquisition. Each is a catalogue filter, a range join, a pixel clip and an aggregate; every
matched acquisition yields an event even without valid pixels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators import imagery as im
from hydrolens.operators import patches as pt
from hydrolens.operators.aoi import aoi_bounds, lookup_aois, usable_aois
from hydrolens.operators.events import json_object
from hydrolens.operators.rain import DateLike


def _aoi_subset(aois: DataFrame, aoi_ids: Sequence[int] | DataFrame | None) -> DataFrame:
    usable = usable_aois(aois)
    return usable if aoi_ids is None else lookup_aois(usable, aoi_ids)


def ndvi_events(
    aois: DataFrame,
    scenes: DataFrame,
    pixels: DataFrame,
    aoi_ids: Sequence[int] | DataFrame | None = None,
    collection: str = im.SENTINEL2,
    start: DateLike = None,
    end: DateLike = None,
    cloud_cover: tuple[float, float] | None = None,
    platforms: Sequence[str] | None = None,
) -> DataFrame:
    """``ndvi`` events: mean NDVI (0 without valid pixels) and the constellation name."""
    subset = _aoi_subset(aois, aoi_ids)
    bounds = aoi_bounds(subset)
    catalogue = im.filter_scenes(im.clean_scenes(scenes), collection, start, end, cloud_cover, platforms)
    pairs = im.match_scenes(bounds, catalogue).select("aoi_id", "scene_id", "acquired_at", "platform", "collection")
    clipped = im.clip_pixels(pairs, bounds, pixels.where("nir is not null and red is not null"), scenes=catalogue)
    means = im.scene_means(pairs, im.pixel_ndvi(clipped), "ndvi", fill=0.0)
    constellation = F.when(F.col("collection").contains("sentinel-s2"), F.lit("sentinel-2")).otherwise(F.col("platform"))
    out = pairs.join(means, ["aoi_id", "scene_id"]).withColumn("constellation", constellation)
    return out.select(
        F.array(F.lit("ndvi")).alias("labels"),
        "aoi_id",
        "scene_id",
        F.to_date("acquired_at").alias("datetime"),
        "mean_value",
        "constellation",
        json_object(F.struct("mean_value", "constellation")).alias("keyed_values"),
    )


def radar_scenes(scenes: DataFrame, start: DateLike = None, end: DateLike = None, orbit_state: str = "all") -> DataFrame:
    return im.filter_scenes(im.clean_scenes(scenes), im.SENTINEL1, start, end, orbit_state=orbit_state)


def soil_moisture_pixels(
    aois: DataFrame, scenes: DataFrame, pixels: DataFrame, start: DateLike = None, end: DateLike = None, orbit_state: str = "all"
) -> tuple[DataFrame, DataFrame]:
    """(pairs, per-pixel moisture) for radar acquisitions."""
    bounds = aoi_bounds(aois)
    radar = radar_scenes(scenes, start, end, orbit_state)
    pairs = im.match_scenes(bounds, radar).select("aoi_id", "scene_id", "acquired_at")
    clipped = im.clip_pixels(pairs, bounds, pixels.where("vv is not null"), scenes=radar)
    return pairs, im.pixel_soil_moisture(clipped)


def soil_moisture_events(
    aois: DataFrame,
    scenes: DataFrame,
    pixels: DataFrame,
    aoi_ids: Sequence[int] | DataFrame | None = None,
    start: DateLike = None,
    end: DateLike = None,
    orbit_state: str = "all",
) -> DataFrame:
    """``soil_moisture`` events: mean relative moisture per radar acquisition (NULL without
    valid pixels, kept as JSON null)."""
    pairs, moisture = soil_moisture_pixels(_aoi_subset(aois, aoi_ids), scenes, pixels, start, end, orbit_state)
    means = im.scene_means(pairs, moisture, "moisture", fill=None)
    out = pairs.join(means, ["aoi_id", "scene_id"])
    return out.select(
        F.array(F.lit("soil_moisture")).alias("labels"),
        "aoi_id",
        "scene_id",
        F.to_date("acquired_at").alias("datetime"),
        "mean_value",
        json_object(F.struct("mean_value"), keep_nulls=True).alias("keyed_values"),
    )


def water_pairs(
    aois: DataFrame, scenes: DataFrame, constellations: str | Sequence[str], start: DateLike = None, end: DateLike = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(bounds, selected optical scenes with label, pairs) for water mapping."""
    bounds = aoi_bounds(aois)
    allowed = im.water_scenes(scenes, constellations)
    chosen = im.filter_scenes(im.clean_scenes(scenes), None, start, end).join(allowed, "scene_id")
    pairs = im.match_scenes(bounds, chosen).select("aoi_id", "scene_id", "acquired_at", "label")
    return bounds, chosen, pairs


def water_extent_events(
    aois: DataFrame,
    scenes: DataFrame,
    pixels: DataFrame,
    constellation: str | Sequence[str] = "sentinel-2",
    aoi_ids: Sequence[int] | DataFrame | None = None,
    start: DateLike = None,
    end: DateLike = None,
    load_model: pt.ModelFactory | None = None,
    patch_size: int = pt.PATCH_SIZE,
) -> DataFrame:
    """``water_extents`` events: water pixels per acquisition of the constellation(s).

    By default a pixel is water by the NDWI > 0 rule. For a model, each scene is cut into patches of
    ``patch_size`` once, and every AOI counts the water of the masks that lies in its box."""
    bounds, chosen, pairs = water_pairs(_aoi_subset(aois, aoi_ids), scenes, constellation, start, end)
    if load_model is None:
        counts = im.water_pixel_counts(pairs, im.clip_pixels(pairs, bounds, pixels, scenes=chosen))
    else:
        patches = pt.scene_patches(im.pixels_once(pixels, chosen, patch_size), patch_size)
        counts = pt.water_counts_from_masks(pairs, bounds, chosen, pt.segment_patches(patches, load_model))
    out = pairs.join(counts, ["aoi_id", "scene_id"]).withColumnRenamed("label", "constellation")
    return out.select(
        F.array(F.lit("water_extents")).alias("labels"),
        "aoi_id",
        "scene_id",
        F.to_date("acquired_at").alias("datetime"),
        "water_pixels",
        "constellation",
        json_object(F.struct("water_pixels", "constellation")).alias("keyed_values"),
    )
