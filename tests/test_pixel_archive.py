"""The pixel archive holds every pixel once, in the archive or in quarantine, also after a second landing."""

from pyspark.sql import functions as F

from hydrolens.plans import jobs
from hydrolens.sources.pixel_archive import PIXEL, land_pixels
from hydrolens.sources.tables import Tables
from tests.helpers import compare, data_dir, spark_rows


def test_landing_keeps_every_pixel_once(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    t = Tables(spark, root)
    some = t.pixels.select("scene_id").distinct().orderBy("scene_id").limit(2)
    scenes = t.scenes.join(some.limit(1), "scene_id", "left_anti")  # one scene is not catalogued
    land_pixels(t.pixels, scenes, out)
    whole = spark.read.parquet(f"{out}/pixels")
    rejected = spark.read.parquet(f"{out}/quarantine")
    all_pixels = t.pixels.select(*PIXEL).distinct()
    assert whole.count() + rejected.count() == all_pixels.count() and not rejected.isEmpty()
    assert whole.select(*PIXEL).unionByName(rejected.select(*PIXEL)).exceptAll(all_pixels).isEmpty()
    # a scene landed again with other values replaces its pixels and no others
    scene = whole.select("scene_id").first()[0]
    before = spark_rows(whole.where(F.col("scene_id") != scene))
    land_pixels(t.pixels.where(F.col("scene_id") == scene).limit(3).withColumn("red", F.lit(7.0)), scenes, out)
    spark.catalog.refreshByPath(f"{out}/pixels")
    again = spark.read.parquet(f"{out}/pixels")
    assert {r.red for r in again.where(F.col("scene_id") == scene).collect()} == {7.0}
    assert compare(spark_rows(again.where(F.col("scene_id") != scene)), before, PIXEL) == []


def test_archive_columns(spark):
    found = jobs.pixel_archive_ingest(spark, data_dir("sf0.001"))
    assert found.columns == [*PIXEL, "lon", "lat", "red", "green", "blue", "nir", "swir16", "vv", "vh", "collection", "acquired_date"]
    assert found.where("isnan(red) or isnan(vv)").isEmpty()
