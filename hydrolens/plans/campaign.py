"""Campaign launcher: run the precipitation flow for every campaign target past an offset,
in batches that record their completion so a stopped campaign resumes where it stopped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions import geometry as geo
from hydrolens.operators.aoi import distinct_targets, eligible_for_rain, rain_rejects, with_position
from hydrolens.plans import precipitation as pr
from hydrolens.sources.sinks import _fs_exists, write_events
from hydrolens.sources.tables import Tables


def campaign_aois(aois: DataFrame, region: Sequence[Sequence[float]] = geo.DEFAULT_REGION, offset: int = 1000) -> DataFrame:
    """Distinct target ids in ascending order, skipping the first ``offset``: ``(aoi_id, pos)``."""
    return with_position(distinct_targets(aois, region), "aoi_id").filter(F.col("pos") >= offset)


def campaign_events(t: Tables, region=geo.DEFAULT_REGION, offset: int = 1000, **flow_args) -> DataFrame:
    """The precipitation events of all campaign AOIs (what a completed campaign has written)."""
    chosen = t.aois.join(campaign_aois(t.aois, region, offset), "aoi_id", "left_semi")
    idx = pr.precipitation_indices(chosen, t.rain, t.seasonal_forecast, t.grid("rain"), t.grid("seasonal_forecast"), **flow_args)
    return pr.precipitation_events(idx)


def run_campaign(
    t: Tables,
    events_path: str,
    state_path: str,
    region=geo.DEFAULT_REGION,
    offset: int = 1000,
    batch_size: int = 100,
    fmt: str = "parquet",
    max_batches: int | None = None,
    **flow_args,
) -> int:
    """Run pending batches; returns the number of batches run.

    Each batch writes its events (replacing any from an interrupted earlier attempt), then
    appends its AOI ids to ``state_path``. A restart skips AOIs recorded there. Ineligible
    campaign AOIs go to ``{state_path}_rejects``.
    """
    spark = t.spark
    todo = campaign_aois(t.aois, region, offset)
    if _fs_exists(spark, state_path):
        todo = todo.join(spark.read.parquet(state_path).select("aoi_id"), "aoi_id", "left_anti")
    todo = todo.withColumn("batch", F.floor(F.col("pos") / batch_size))
    # One small row per pending batch; the launcher loops over batches, not AOIs.
    batches = [r.batch for r in todo.select("batch").distinct().orderBy("batch").collect()]
    if not batches:
        return 0
    # both cubes are reduced once for all pending AOIs; batches only score and write
    grids = t.grid("rain"), t.grid("seasonal_forecast")
    pending = eligible_for_rain(t.aois).join(todo, "aoi_id", "left_semi")
    inputs = pr.zonal_inputs(pending, t.rain, t.seasonal_forecast, *grids)
    ran = 0
    for b in batches:
        if max_batches is not None and ran >= max_batches:
            break
        ids = todo.filter(F.col("batch") == b).select("aoi_id")
        chosen = t.aois.join(ids, "aoi_id", "left_semi")
        idx = pr.precipitation_indices(chosen, t.rain, t.seasonal_forecast, *grids, inputs=inputs, **flow_args)
        write_events(pr.precipitation_events(idx), events_path, fmt)
        rain_rejects(chosen).write.mode("append").parquet(f"{state_path}_rejects")
        ids.write.mode("append").parquet(state_path)
        ran += 1
    return ran
