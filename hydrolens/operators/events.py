"""Dated events: the envelope every flow writes, and views over landed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.sources.posts import mark_numbers


def json_object(struct: Column, keep_nulls: bool = False) -> Column:
    """JSON text of a struct. Infinite numbers are written as the bare tokens ``Infinity`` and
    ``-Infinity`` (as Python's json module writes and reads them), not as strings."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    text = F.to_json(struct, opts)
    return F.regexp_replace(text, r'"(-?Infinity)"', "$1")


def envelope(df: DataFrame, label: str, datetime_col: Column, keyed_values: Column, *extra: str) -> DataFrame:
    """``labels, aoi_id, datetime`` (a date), the typed value columns in ``extra`` and
    ``keyed_values`` as JSON text."""
    return df.select(
        F.array(F.lit(label)).alias("labels"),
        "aoi_id",
        F.to_date(datetime_col).alias("datetime"),
        *extra,
        keyed_values.alias("keyed_values"),
    )


def latest_by_label(events: DataFrame) -> DataFrame:
    """Latest event per (aoi_id, label): greatest datetime, ties by later received_at, then
    larger post_id. A max over a struct aggregates partially before the shuffle, so one busy
    AOI does not gather its events in one task."""
    best = F.max(F.struct("datetime", "received_at", "post_id", "keyed_values")).alias("b")
    return (
        events.select("*", F.explode("labels").alias("label"))
        .groupBy("aoi_id", "label")
        .agg(best)
        .select("aoi_id", "label", "b.datetime", "b.keyed_values", "b.post_id", "b.received_at")
    )


#: The entry of ``keyed_values`` that tells an event's size, by label.
MAIN_VALUE = {
    "total_precipitation": "CHIRPS_SPI_actual",
    "ndvi": "mean_value",
    "soil_moisture": "mean_value",
    "water_extents": "water_pixels",
}


def main_value(label: Column, keyed_values: Column) -> Column:
    """An event's main value as a double; NULL if it is absent or no number."""
    document = F.try_parse_json(mark_numbers(keyed_values))
    out = F.lit(None).cast("double")
    for name, key in MAIN_VALUE.items():
        kind = F.schema_of_variant(F.try_variant_get(document, f"$.{key}", "variant"))
        number = F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(document, f"$.{key}", "double"))
        out = F.when(label == name, number).otherwise(out)
    return out


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Stored against computed events, both ``(aoi_id, label, datetime, value)``.

    One row per AOI, label and date on either side, with the number of events and their mean value
    on each side, and ``status``: ``missing`` from the store, ``orphan`` in it, or ``both``. Values
    that are infinite or the placeholder 999 do not count. Both sides are stacked and grouped once."""
    usable = F.when(~F.isnan("value") & (F.abs("value") != float("inf")) & (F.col("value") != 999), F.col("value"))
    sides = stored.withColumn("side", F.lit("stored")).unionByName(computed.withColumn("side", F.lit("computed"))).withColumn("value", usable)

    def of(side: str) -> list[Column]:
        own = F.col("side") == side
        return [F.count_if(own).alias(side), F.avg(F.when(own, F.col("value"))).alias(f"{side}_value")]

    status = F.when(F.col("stored") == 0, "missing").when(F.col("computed") == 0, "orphan").otherwise("both")
    return sides.groupBy("aoi_id", "label", "datetime").agg(*of("stored"), *of("computed")).select(
        "aoi_id", "label", "datetime", status.alias("status"), "stored", "computed", "stored_value", "computed_value")


def arrival_latency(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay percentiles (hours from midnight of the event date to arrival) per
    label and year of the event date, with the exact count."""
    delay = F.expr(
        "timestampdiff(MICROSECOND, CAST(datetime AS TIMESTAMP_NTZ), CAST(received_at AS TIMESTAMP_NTZ))"
    ) / F.lit(3.6e9)
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        events.select(F.explode("labels").alias("label"), F.year("datetime").alias("year"), delay.alias("delay_hours"))
        .groupBy("label", "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("label", "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
