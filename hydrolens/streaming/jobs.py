"""Structured Streaming versions of the incremental jobs.

Every stream writes through ``foreachBatch`` into partitions keyed by the micro-batch id and
overwrites exactly those partitions, so a batch replayed after a failure replaces its own output
instead of adding to it; with the checkpoint this makes each job exactly-once. No stream uses a
watermark, so nothing that arrives late is lost: a batch skips what earlier batches have landed,
and the final views resolve anything a batch boundary could split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrolens.operators import rain as rn
from hydrolens.operators.aoi import eligible_for_rain
from hydrolens.operators.grid import cell_weights
from hydrolens.plans import imagery_flows as fl
from hydrolens.sources import posts as ps
from hydrolens.sources.sinks import _fs_exists, event_table, write_partitions_replacing
from hydrolens.sources.tables import GridSpec

POSTS_SCHEMA = "post_id long, received_at timestamp_ntz, body string"
SCENES_SCHEMA = (
    "scene_id long, item_id string, collection string, platform string, acquired_at timestamp_ntz, "
    "cloud_cover double, orbit_state string, minx double, miny double, maxx double, maxy double, "
    "ingested_at timestamp_ntz"
)
RAIN_SCHEMA = "date date, ix int, iy int, precip double"


def table_source(root: str, name: str) -> str:
    """A stream source path for one table file under ``root`` (a glob, as file streams watch
    folders or patterns)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _read(spark: SparkSession, source: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- posted events -----------------------------------------------------------------------


def start_posts_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate posts as they arrive: valid posts land under ``{out}/events`` partitioned by
    label and year, invalid ones under ``{out}/quarantine``. Late posts are accepted whatever
    their event date; retries are resolved by :func:`landed_posts`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ps.parse_posts(batch).withColumn("batch", F.lit(batch_id))
        valid = parsed.filter(F.col("reason").isNull()).drop("reason")
        events = event_table(valid)
        write_partitions_replacing(events, f"{out}/events", ["batch", "label", "year"])
        write_partitions_replacing(ps.quarantine(parsed).withColumn("batch", F.lit(batch_id)), f"{out}/quarantine", ["batch"])

    return _start(_read(spark, source, POSTS_SCHEMA, files_per_batch), handle, checkpoint, available_now)


def landed_posts(spark: SparkSession, out: str) -> DataFrame:
    """The ingested events: one row per distinct body, the earliest post winning."""
    path = f"{out}/events"
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], "post_id long, received_at timestamp_ntz, labels array<string>, aoi_id long, datetime date, keyed_values string")
    landed = spark.read.parquet(path).select("post_id", "received_at", "body", "labels", "aoi_id", "datetime", "keyed_values")
    return ps.first_copies(landed.dropDuplicates(["post_id"]))


# --- vegetation events as scenes are catalogued ------------------------------------------


def start_ndvi_events(
    spark: SparkSession,
    aois: DataFrame,
    pixels: DataFrame,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    **ndvi_args,
) -> StreamingQuery:
    """NDVI events for catalogue scenes as they arrive (in ingestion order), however late
    their acquisition or their arrival. A scene that an earlier batch has landed is skipped;
    within a batch repeated catalogue rows count once. Events are appended under ``{out}`` partitioned by label, year and batch."""
    scenes = _read(spark, source, SCENES_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _fs_exists(spark, out):
            landed = spark.read.schema("scene_id long, batch long").parquet(out).where(F.col("batch") < batch_id).select("scene_id").distinct()
            batch = batch.join(landed, "scene_id", "left_anti").select(*batch.columns)
        own = pixels.join(batch.select("scene_id").distinct(), "scene_id", "left_semi")
        events = fl.ndvi_events(aois, batch, own, **ndvi_args)
        rows = events.withColumn("label", F.explode("labels")).withColumn("year", F.year("datetime"))
        write_partitions_replacing(rows.withColumn("batch", F.lit(batch_id)), out, ["label", "year", "batch"])

    return _start(scenes, handle, checkpoint, available_now)


def landed_ndvi_events(spark: SparkSession, out: str) -> DataFrame:
    cols = ["labels", "aoi_id", "scene_id", "datetime", "mean_value", "constellation", "keyed_values"]
    if not _fs_exists(spark, out):
        return spark.createDataFrame(
            [], "labels array<string>, aoi_id long, scene_id long, datetime date, mean_value double, constellation string, keyed_values string"
        )
    return spark.read.parquet(out).select(*cols).dropDuplicates(["aoi_id", "scene_id"])


# --- observed rainfall index as days arrive ----------------------------------------------


def start_rain_partials(
    spark: SparkSession,
    aois: DataFrame,
    grid: GridSpec,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Zonal partial sums of arriving rain days per (aoi_id, date): ``sum(w*precip)``,
    ``sum(w)`` over non-NULL cells and the row count. Partials are additive, so a day split
    across micro-batches still gives the exact mean, in whatever order days arrive. The cells of
    each batch are noted beside the partials, and a cell that an earlier batch has landed is
    skipped."""
    weights = cell_weights(eligible_for_rain(aois), grid)
    rain = _read(spark, source, RAIN_SCHEMA, files_per_batch)
    noted = f"{out.rstrip('/')}-cells"

    def handle(batch: DataFrame, batch_id: int) -> None:
        cube = rn.clean_rain(batch, deduplicate=True)
        if _fs_exists(spark, noted):
            days = cube.agg(F.min("date"), F.max("date")).first()
            landed = spark.read.schema("date date, ix int, iy int, batch long").parquet(noted).where((F.col("batch") < batch_id) & F.col("date").between(*days))
            cube = cube.join(landed.select("date", "ix", "iy"), ["date", "ix", "iy"], "left_anti")
        partial = (
            cube.join(weights, ["ix", "iy"])
            .groupBy("aoi_id", "date")
            .agg(
                F.sum(F.col("weight") * F.col("precip")).alias("swp"),
                F.sum(F.when(F.col("precip").isNotNull(), F.col("weight"))).alias("sw"),
            )
            .withColumn("batch", F.lit(batch_id))
        )
        write_partitions_replacing(partial, out, ["batch"])
        write_partitions_replacing(cube.select("date", "ix", "iy").withColumn("batch", F.lit(batch_id)), noted, ["batch"])

    return _start(rain, handle, checkpoint, available_now)


def current_spi(spark: SparkSession, out: str, aois: DataFrame, baseline: DataFrame) -> DataFrame:
    """The observed index from the partials landed so far; months are revised as days arrive."""
    partials = spark.read.parquet(out)
    daily = partials.groupBy("aoi_id", "date").agg((F.sum("swp") / F.sum("sw")).alias("precip"))
    return rn.spi_backcast(rn.monthly_totals(daily), baseline, eligible_for_rain(aois))
