"""Water seen by radar: optical images tell where water is, and radar pixels there teach a classifier
that works through cloud and at night."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions.indices import nan_to_null
from hydrolens.operators import imagery as im
from hydrolens.operators import pixel_classifier as pc
from hydrolens.session import stored

PLACE = ["lon", "lat"]
RADAR_BANDS = ("vv", "vh")
OPTICAL_BANDS = ("red", "green", "nir")


def _pixels_of(scenes: DataFrame, pixels: DataFrame, collections, bands) -> DataFrame:
    """Pixels of some collections with all ``bands`` present. Repeated rows are still in."""
    chosen = scenes.where(F.col("collection").isin(*collections)).select("scene_id").distinct()
    rows = pixels.select("scene_id", "px", "py", *PLACE, *(nan_to_null(F.col(b)).alias(b) for b in bands))
    return rows.dropna(subset=list(bands)).join(chosen, "scene_id", "left_semi")


def _once(rows: DataFrame) -> DataFrame:
    """Each pixel once. Copies share their place, so one shuffle by place serves this and what follows."""
    return rows.repartition(*PLACE).dropDuplicates([*PLACE, "scene_id", "px", "py"])


def water_by_place(scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """``lon``, ``lat`` and ``is_water``: whether more than half of a place's optical observations are water."""
    seen = _once(_pixels_of(scenes, pixels, im.OPTICAL, ("green", "nir")).where("green + nir != 0"))
    wet = (F.col("green") - F.col("nir")) / (F.col("green") + F.col("nir")) > 0
    return seen.groupBy(*PLACE).agg((2 * F.count_if(wet) > F.count("*")).alias("is_water"))


def train_radar_classifier(scenes: DataFrame, pixels: DataFrame) -> pc.PixelClassifier | None:
    """A water classifier on radar backscatter; ``None`` if no radar pixel has an optical label.

    Only the bands and labels are written between the passes, so each table is read once.
    """
    radar = _once(_pixels_of(scenes, pixels, (im.SENTINEL1,), RADAR_BANDS))
    labelled = radar.join(water_by_place(scenes, pixels), PLACE).select(*RADAR_BANDS, "is_water")
    return pc.train(stored(labelled, "labelled-radar"), RADAR_BANDS, "is_water")


def train_optical_classifier(scenes: DataFrame, pixels: DataFrame) -> pc.PixelClassifier | None:
    """A water classifier on red, green and near infrared, taught by what each place mostly is."""
    optical = _once(_pixels_of(scenes, pixels, im.OPTICAL, OPTICAL_BANDS))
    labelled = optical.join(water_by_place(scenes, pixels), PLACE).select(*OPTICAL_BANDS, "is_water")
    return pc.train(stored(labelled, "labelled-optical"), OPTICAL_BANDS, "is_water")


def classify_radar(scenes: DataFrame, pixels: DataFrame, classifier: pc.PixelClassifier) -> DataFrame:
    """``scene_id``, ``px``, ``py`` and ``water`` of every radar pixel with both polarisations."""
    radar = _pixels_of(scenes, pixels, (im.SENTINEL1,), RADAR_BANDS)
    return radar.dropDuplicates(["scene_id", "px", "py"]).select("scene_id", "px", "py", classifier.predict().alias("water"))


def map_radar_water(scenes: DataFrame, pixels: DataFrame, folder: str) -> DataFrame:
    """Train, save the weights under ``folder``, and classify with the weights loaded from there.

    Without any labelled radar pixel nothing is learned, and there are no rows.
    """
    spark = pixels.sparkSession
    learned = train_radar_classifier(scenes, pixels)
    if learned is None:
        return spark.createDataFrame([], "scene_id long, px int, py int, water boolean")
    version = pc.save(learned, spark, folder)
    return classify_radar(scenes, pixels, pc.load(spark, folder, version))
