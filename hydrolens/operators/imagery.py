"""Satellite imagery: scene search, AOI/scene matching, pixel clipping and per-acquisition
reductions (NDVI, soil moisture, water pixels).

Matching AOI boxes with scene footprints is a range join. Both sides are cut into coarse spatial
bins and equi-joined on the bin, then tested exactly; each pair is emitted only from the bin that
holds the lower-left corner of the two boxes' intersection, so no de-duplication shuffle is
needed. Pixels are shuffled once, in blocks of their scene, which spreads a wide scene over many tasks;
AOI boxes then come to the pixels, so overlapping AOIs never multiply what is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.indices import is_water, nan_to_null, ndvi
from hydrolens.operators.aoi import aoi_bounds
from hydrolens.operators.rain import DateLike, between_dates

# Spatial bin size (degrees) of the range joins; about a scene footprint or smaller.
BIN_DEG = 0.05

# Side of the squares (degrees) under which AOI boxes are filed to find those around a pixel. Boxes
# wider than so many squares are filed under squares of that width.
SQUARE_DEG = 0.1
WIDE_SQUARES = 32

# Side of the blocks of pixels that are dealt over tasks, and pixels of a task, about.
BLOCK = 250
TASK_PIXELS = 1_000_000

SENTINEL2 = "sentinel-s2-l2a-cogs"
LANDSAT = "landsat-c2l2-sr"
SENTINEL1 = "sentinel-1-grd"
OPTICAL = (SENTINEL2, LANDSAT)

BANDS = ("red", "green", "blue", "nir", "swir16", "vv", "vh")

# Per-constellation rules for water mapping: collection, exact platform, cloud range, label.
WATER_RULES = {
    "sentinel-2": (SENTINEL2, None, None, "sentinel-2"),
    "landsat-5": (LANDSAT, "LANDSAT_5", (0.0, 20.0), "landsat"),
    "landsat-7": (LANDSAT, "LANDSAT_7", (0.0, 20.0), "landsat"),
    "landsat-8": (LANDSAT, "LANDSAT_8", (0.0, 20.0), "landsat"),
}


def clean_scenes(scenes: DataFrame) -> DataFrame:
    """One row per scene (repeated catalogue rows are exact copies); NaN cloud cover is NULL."""
    return scenes.dropDuplicates(["scene_id"]).withColumn("cloud_cover", nan_to_null(F.col("cloud_cover")))


def _bin(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _bins(minx, miny, maxx, maxy, size: float) -> Column:
    """Array of struct(bx, by) covering a box."""
    return F.flatten(
        F.transform(
            F.sequence(_bin(minx, size), _bin(maxx, size)),
            lambda bx: F.transform(
                F.sequence(_bin(miny, size), _bin(maxy, size)),
                lambda by: F.struct(bx.alias("bx"), by.alias("by")),
            ),
        )
    )


def match_scenes(bounds: DataFrame, scenes: DataFrame, bin_deg: float = BIN_DEG) -> DataFrame:
    """Pairs (aoi_id, scene_id) whose boxes overlap (touching counts), with the scene columns.

    ``bounds`` is ``(aoi_id, minx, miny, maxx, maxy)``; ``scenes`` must hold one row per scene.
    """
    a = bounds.select(
        "aoi_id",
        F.col("minx").alias("a_minx"),
        F.col("miny").alias("a_miny"),
        F.col("maxx").alias("a_maxx"),
        F.col("maxy").alias("a_maxy"),
        F.explode(_bins(F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy"), bin_deg)).alias("b"),
    ).select("*", "b.bx", "b.by").drop("b")
    s = scenes.select(
        "*",
        F.explode(_bins(F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy"), bin_deg)).alias("b"),
    ).select("*", "b.bx", "b.by").drop("b")
    joined = a.join(s, ["bx", "by"]).filter(
        (F.col("minx") <= F.col("a_maxx"))
        & (F.col("maxx") >= F.col("a_minx"))
        & (F.col("miny") <= F.col("a_maxy"))
        & (F.col("maxy") >= F.col("a_miny"))
    )
    # Report each pair once: from the bin holding the intersection's lower-left corner.
    owner = (F.col("bx") == _bin(F.greatest("minx", "a_minx"), bin_deg)) & (
        F.col("by") == _bin(F.greatest("miny", "a_miny"), bin_deg)
    )
    return joined.filter(owner).drop("bx", "by", "a_minx", "a_miny", "a_maxx", "a_maxy")


def scene_matches(aois: DataFrame, scenes: DataFrame, bin_deg: float = BIN_DEG) -> DataFrame:
    """AOI/scene pairs from raw tables: ``(aoi_id, scene_id, collection, platform, acquired_at)``."""
    return match_scenes(aoi_bounds(aois), clean_scenes(scenes), bin_deg).select(
        "aoi_id", "scene_id", "collection", "platform", "acquired_at"
    )


def filter_scenes(
    scenes: DataFrame,
    collection: str | Sequence[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
    cloud_cover: tuple[float, float] | None = None,
    platforms: Sequence[str] | None = None,
    orbit_state: str | None = None,
) -> DataFrame:
    """Catalogue filters: exact collection, acquisition date range (inclusive), cloud cover
    range (a NULL fails it), exact platforms and radar orbit state (``all`` or None keeps all)."""
    out = scenes
    if collection is not None:
        names = [collection] if isinstance(collection, str) else list(collection)
        out = out.filter(F.col("collection").isin(names))
    out = out.withColumn("acquired_date", F.to_date("acquired_at")).filter(between_dates("acquired_date", start, end))
    if cloud_cover is not None:
        lo, hi = cloud_cover
        out = out.filter(F.col("cloud_cover").between(float(lo), float(hi)))
    if platforms is not None:
        out = out.filter(F.col("platform").isin(list(platforms)))
    if orbit_state not in (None, "all"):
        out = out.filter(F.col("orbit_state") == orbit_state)
    return out.drop("acquired_date")


def search_scenes(
    aois: DataFrame,
    scenes: DataFrame,
    collection: str,
    start: DateLike = None,
    end: DateLike = None,
    cloud_cover: tuple[float, float] | None = None,
    platforms: Sequence[str] | None = None,
    max_items: int | None = None,
    bin_deg: float = BIN_DEG,
) -> DataFrame:
    """Scenes passing the filters whose box overlaps each AOI box; with ``max_items`` each AOI
    keeps its earliest scenes (ties by smaller scene_id). The cap is a per-AOI top-k, which Spark
    evaluates with a partial group limit before the shuffle."""
    chosen = filter_scenes(clean_scenes(scenes), collection, start, end, cloud_cover, platforms)
    pairs = match_scenes(aoi_bounds(aois), chosen, bin_deg).select(
        "aoi_id", "scene_id", "acquired_at", "platform", "cloud_cover"
    )
    if max_items is not None:
        rank = F.row_number().over(Window.partitionBy("aoi_id").orderBy("acquired_at", "scene_id"))
        pairs = pairs.withColumn("_rank", rank).filter(F.col("_rank") <= max_items).drop("_rank")
    return pairs


def water_scenes(scenes: DataFrame, constellations: str | Sequence[str]) -> DataFrame:
    """Scenes allowed for water mapping by the fixed per-constellation rules:
    ``(scene_id, label)``. Several constellations can be selected in one pass."""
    names = [constellations] if isinstance(constellations, str) else list(constellations)
    conds = []
    for name in names:
        if name not in WATER_RULES:
            raise ValueError(f"unknown constellation {name!r}; expected one of {sorted(WATER_RULES)}")
        coll, platform, cloud, label = WATER_RULES[name]
        cond = F.col("collection") == coll
        if platform is not None:
            cond = cond & (F.col("platform") == platform)
        if cloud is not None:
            cond = cond & F.col("cloud_cover").between(*cloud)
        conds.append((cond, label))
    label_col = None
    for cond, label in conds:
        label_col = F.when(cond, F.lit(label)) if label_col is None else label_col.when(cond, F.lit(label))
    return (
        clean_scenes(scenes)
        .select("scene_id", label_col.alias("label"))
        .filter(F.col("label").isNotNull())
    )


def in_boxes(pixels: DataFrame, bounds: DataFrame, square_deg: float = SQUARE_DEG) -> DataFrame:
    """``pixels`` with ``aoi_id`` and ``box`` of every AOI whose box holds their centre (half-open).

    Boxes are filed under the squares they cover, wide ones under wider squares, so each AOI has few
    entries. All tasks hold the entries, and pixels are not shuffled, however many AOIs overlap."""
    wide_deg = square_deg * WIDE_SQUARES
    sides = [F.col(c) for c in ("minx", "miny", "maxx", "maxy")]
    wide = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny")) > wide_deg
    squares = F.when(wide, _bins(*sides, wide_deg)).otherwise(_bins(*sides, square_deg))
    filed = bounds.select("aoi_id", F.struct(*sides).alias("box"), wide.alias("wide"), F.explode(squares).alias("square"))
    place = [
        F.struct(F.lit(is_wide).alias("wide"), F.struct(_bin(F.col("lon"), size).alias("bx"), _bin(F.col("lat"), size).alias("by")).alias("square"))
        for is_wide, size in ((False, square_deg), (True, wide_deg))
    ]
    placed = pixels.select("*", F.explode(F.array(*place)).alias("place")).select("*", "place.wide", "place.square").drop("place")
    inside = (
        (F.col("lon") >= F.col("box.minx")) & (F.col("lon") < F.col("box.maxx")) & (F.col("lat") >= F.col("box.miny")) & (F.col("lat") < F.col("box.maxy"))
    )
    return placed.join(F.broadcast(filed), ["wide", "square"]).where(inside).drop("wide", "square")


def overlap(a: Column, b: Column) -> Column:
    """Whether two boxes (structs) share a point, as in :func:`match_scenes`."""
    return (a.minx <= b.maxx) & (a.maxx >= b.minx) & (a.miny <= b.maxy) & (a.maxy >= b.miny)


def footprints(scenes: DataFrame) -> DataFrame:
    """``footprint`` of each scene, for every task to hold."""
    return F.broadcast(scenes.select("scene_id", F.struct("minx", "miny", "maxx", "maxy").alias("footprint")))


def pixels_once(pixels: DataFrame, scenes: DataFrame, size: int = BLOCK) -> DataFrame:
    """Each pixel of ``scenes`` (one row per scene) once, with the scene's ``footprint``.

    Pixels are shuffled once, by blocks of ``size`` x ``size`` (``tile_x``, ``tile_y``), so that neither a
    wide scene nor a place seen often ends up in one task."""
    block = [F.floor(F.col(c) / size).cast("int").alias(f"tile_{c[1]}") for c in ("px", "py")]
    dealt = pixels.select("scene_id", *block, "px", "py", "lon", "lat", *BANDS).join(
        F.broadcast(scenes.select("scene_id")), "scene_id", "left_semi")
    # many pixels need more tasks than the session's default, or each task would hold more and more
    tasks = pixels.count() // TASK_PIXELS
    more = [tasks] if tasks > int(pixels.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    dealt = dealt.repartition(*more, "scene_id", "tile_x", "tile_y")
    return dealt.dropDuplicates(["scene_id", "tile_x", "tile_y", "px", "py"]).join(footprints(scenes), "scene_id")


def clip_pixels(
    pairs: DataFrame, bounds: DataFrame, pixels: DataFrame, square_deg: float = SQUARE_DEG, scenes: DataFrame | None = None
) -> DataFrame:
    """Distinct pixels of each matched scene whose centre lies in the AOI box (half-open:
    minx <= lon < maxx, miny <= lat < maxy), all bands as stored.

    Pixels lose their copies before AOIs multiply them, and are not shuffled afterwards. With ``scenes``
    (one row per scene), ``pairs`` must be all that :func:`match_scenes` finds for them; the footprints then
    tell which pixels belong to a pair."""
    out = ["aoi_id", "scene_id", "px", "py", "lon", "lat", *BANDS]
    if scenes is not None:
        return in_boxes(pixels_once(pixels, scenes), bounds, square_deg).where(overlap(F.col("footprint"), F.col("box"))).select(*out)
    nowhere = [F.lit(None).cast("double").alias(c) for c in ("minx", "miny", "maxx", "maxy")]
    once = pixels_once(pixels, pairs.select("scene_id").distinct().select("scene_id", *nowhere))
    return in_boxes(once, bounds, square_deg).join(pairs.select("aoi_id", "scene_id"), ["aoi_id", "scene_id"], "left_semi").select(*out)


def water_occurrence(bounds: DataFrame, scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """``aoi_id``, ``lon``, ``lat``, ``observations``, ``water``, ``occurrence`` and ``water_months`` of every
    location of an AOI that a scene shows with valid green and near infrared.

    Observations are summed up per location before AOIs multiply them. Those outside their scene's
    footprint count only for AOIs that the footprint touches, so they stay apart until the AOI is known."""
    green, nir = F.col("green"), F.col("nir")
    valid = green.isNotNull() & nir.isNotNull() & ~F.isnan(green) & ~F.isnan(nir) & (green + nir != 0)
    seen = F.broadcast(scenes.select("scene_id", F.month("acquired_at").alias("month"), F.struct("minx", "miny", "maxx", "maxy").alias("footprint")))
    rows = pixels.where(valid).select("scene_id", "px", "py", "lon", "lat", ((green - nir) / (green + nir) > 0).alias("wet"))
    # copies share their place, so one shuffle by place serves both steps
    once = rows.join(seen.select("scene_id"), "scene_id", "left_semi").repartition("lon", "lat").dropDuplicates(["lon", "lat", "scene_id", "px", "py"])
    # months as bits of a number
    month = F.when(F.col("wet"), F.call_function("shiftleft", F.lit(1), F.col("month"))).otherwise(0)
    within = F.col("lon").between(F.col("footprint.minx"), F.col("footprint.maxx")) & F.col("lat").between(F.col("footprint.miny"), F.col("footprint.maxy"))
    places = once.join(seen, "scene_id").select("lon", "lat", "footprint", "wet", month.alias("months"), within.alias("within")).groupBy("lon", "lat").agg(
        F.count_if("within").alias("n"), F.count_if(F.col("within") & F.col("wet")).alias("w"), F.coalesce(F.bit_or(F.when(F.col("within"), F.col("months"))), F.lit(0)).alias("m"),
        F.collect_list(F.when(~F.col("within"), F.struct("footprint", "wet", "months"))).alias("outside"))
    found = in_boxes(places, bounds).withColumn("outside", F.filter("outside", lambda x: overlap(x.footprint, F.col("box"))))
    observations = F.col("n") + F.size("outside")
    water = F.col("w") + F.size(F.filter("outside", lambda x: x.wet))
    months = F.aggregate("outside", F.col("m"), lambda all_, x: all_.bitwiseOR(x.months))
    return found.select("aoi_id", "lon", "lat", observations.cast("long").alias("observations"), water.cast("long").alias("water"), months.alias("months")).where("observations > 0").select(
        "aoi_id", "lon", "lat", "observations", "water", (F.col("water") / F.col("observations")).alias("occurrence"), F.bit_count("months").alias("water_months"))


def scene_pixels(aois: DataFrame, scenes: DataFrame, pixels: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Clipped pixels from raw tables (optionally for a given subset of pairs)."""
    bounds, catalogue = aoi_bounds(aois), clean_scenes(scenes)
    if pairs is not None:
        return clip_pixels(pairs, bounds, pixels)
    return clip_pixels(match_scenes(bounds, catalogue), bounds, pixels, scenes=catalogue)


def pixel_ndvi(clipped: DataFrame) -> DataFrame:
    return clipped.select("aoi_id", "scene_id", "px", "py", ndvi(F.col("nir"), F.col("red")).alias("ndvi"))


def scene_means(pairs: DataFrame, values: DataFrame, value: str, fill: float | None) -> DataFrame:
    """Mean of non-NULL ``value`` per (aoi_id, scene_id) for every pair, also those without
    pixels; ``fill`` replaces an empty mean (None keeps NULL)."""
    means = values.groupBy("aoi_id", "scene_id").agg(F.avg(value).alias("mean_value"))
    out = pairs.select("aoi_id", "scene_id").join(means, ["aoi_id", "scene_id"], "left")
    if fill is not None:
        out = out.withColumn("mean_value", F.coalesce(F.col("mean_value"), F.lit(float(fill))))
    return out


def pixel_soil_moisture(clipped_radar: DataFrame) -> DataFrame:
    """Relative soil moisture ``(vv - dry) / (wet - dry)`` with dry and wet the lowest and
    highest backscatter of the location (aoi_id, lon, lat) over the given acquisitions
    (Wagner et al. 1999); NULL where they are equal."""
    loc = Window.partitionBy("aoi_id", "lon", "lat")
    rows = clipped_radar.filter(F.col("vv").isNotNull())
    dry, wet = F.min("vv").over(loc), F.max("vv").over(loc)
    return rows.select(
        "aoi_id", "scene_id", "px", "py",
        F.when(wet != dry, (F.col("vv") - dry) / F.when(wet != dry, wet - dry)).alias("moisture"),
    )


def water_pixel_counts(pairs: DataFrame, clipped: DataFrame, water: Column | None = None) -> DataFrame:
    """Water pixels per pair (0 for pairs without any), by default with NDWI > 0."""
    rule = is_water(F.col("green"), F.col("nir")) if water is None else water
    counts = clipped.groupBy("aoi_id", "scene_id").agg(F.count_if(rule).alias("water_pixels"))
    return (
        pairs.select("aoi_id", "scene_id")
        .join(counts, ["aoi_id", "scene_id"], "left")
        .withColumn("water_pixels", F.coalesce(F.col("water_pixels"), F.lit(0)).cast("long"))
    )


def scene_coverage(pairs_with_cloud: DataFrame) -> DataFrame:
    """Matched scenes and mean cloud cover per AOI, collection and acquisition month."""
    return pairs_with_cloud.groupBy(
        "aoi_id", "collection", F.trunc(F.to_date("acquired_at"), "month").alias("month_start")
    ).agg(F.countDistinct("scene_id").alias("scenes"), F.avg("cloud_cover").alias("mean_cloud"))


def approx_scene_counts(pairs: DataFrame) -> DataFrame:
    """Scenes and acquisition dates per AOI. ``pairs`` holds each scene of an AOI once and an AOI
    has few dates, so both counts are exact and aggregate partially."""
    dates = pairs.groupBy("aoi_id", F.to_date("acquired_at").alias("date")).agg(F.count("*").alias("n"))
    return dates.groupBy("aoi_id").agg(F.sum("n").alias("scenes"), F.count("date").alias("dates"))
