"""Landing satellite pixels as a clean archive, the common input of all imagery flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions.indices import nan_to_null
from hydrolens.operators.imagery import BANDS
from hydrolens.session import stored
from hydrolens.sources.ingest import checked_scenes
from hydrolens.sources.sinks import _fs_exists, write_partitions_replacing

PIXEL = ["scene_id", "px", "py"]

# Groups that the scenes of a collection and year are dealt over; one is rewritten as a whole.
GROUPS = 16


def checked_pixels(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Each pixel once, with its scene's collection and date, and ``reason`` if it has no valid scene.

    NaN becomes NULL; values are otherwise as stored. Pixels outside their scene's footprint and pixels
    without any band are kept."""
    values = [nan_to_null(F.col(c)).alias(c) for c in ("lon", "lat", *BANDS)]
    catalogue = checked_scenes(scenes).select("scene_id", "collection", "acquired_date", "problem", F.lit(True).alias("known"))
    reason = F.when(F.col("known").isNull(), "scene not in the catalogue").when(F.col("problem").isNotNull(), F.concat(F.lit("invalid scene: "), "problem"))
    # dealt first, so that no task looks for copies in a file that may hold many million pixels, and
    # joined with a catalogue that every task holds, so that pixels are shuffled once
    once = pixels.select(*PIXEL, *values).repartition(*PIXEL).dropDuplicates(PIXEL)
    return once.join(F.broadcast(catalogue), "scene_id", "left").select(
        *PIXEL, "lon", "lat", *BANDS, "collection", "acquired_date", reason.alias("reason"))


def pixel_archive(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """The pixels of valid catalogued scenes."""
    return checked_pixels(pixels, scenes).where("reason is null").drop("reason")


def land_pixels(pixels: DataFrame, scenes: DataFrame, out: str) -> None:
    """Write the archive under ``{out}/pixels`` by collection, year and scene group, and pixels without a
    valid scene under ``{out}/quarantine``, with the reason.

    Landing a scene again replaces its pixels. Only the groups that new pixels fall into are written
    anew, together with what they hold of other scenes."""
    spark = pixels.sparkSession
    checked = stored(checked_pixels(pixels, scenes), "checked-pixels")
    place = ["collection", "year", "part"]
    new = checked.where("reason is null").drop("reason").withColumns(
        {"year": F.year("acquired_date"), "part": F.pmod(F.xxhash64("scene_id"), F.lit(GROUPS)).cast("int")})
    target = f"{out}/pixels"
    if _fs_exists(spark, target):
        kept = spark.read.schema(new.schema).parquet(target).join(new.select(*place).distinct(), place, "left_semi").join(
            new.select("scene_id").distinct(), "scene_id", "left_anti")
        new = stored(new.unionByName(kept), "merged-pixels")
    # every group is spread by scene and row, so that a wide scene does not wait for one task
    write_partitions_replacing(new.repartition(*place, "scene_id", F.floor(F.col("py") / 256)), target, place)
    checked.where("reason is not null").select(*PIXEL, "reason").write.mode("append").parquet(f"{out}/quarantine")
