"""Rain and forecast cubes delivered as chunked Zarr v2 stores, landed as long rows.

The small files of a store (metadata and coordinates) give one header row; the header names every
chunk its cube should have, and each chunk is decoded in a task of its own. No array is ever whole
in one place.
"""

from __future__ import annotations

import gzip
import json
import math
import zlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.sources.sinks import write_partitions_replacing

#: The variable of a store and the grid it is on.
CUBES = {"precip": "rain", "tp": "seasonal_forecast"}
COORDINATES = ("time", "member", "step", "latitude", "longitude")
_HEADER = (
    "store_id long, cube string, spec string, reason string, time array<long>, member array<long>, step array<long>, "
    "latitude array<double>, longitude array<double>, chunks array<struct<path string, at array<int>>>"
)


def _decoded(content: bytes | None, spec: dict) -> np.ndarray | None:
    """A chunk as an array of its full shape; None if it is damaged."""
    kind, compressor = np.dtype(spec["dtype"]), (spec.get("compressor") or {}).get("id")
    try:
        raw = {None: bytes, "zlib": zlib.decompress, "gzip": gzip.decompress}[compressor](content)
    except (OSError, EOFError, zlib.error):
        return None
    if len(raw) != math.prod(spec["chunks"]) * kind.itemsize:
        return None
    return np.frombuffer(raw, kind).reshape(spec["chunks"], order=spec.get("order", "C"))


def _chunks(name: str, spec: dict) -> list[tuple[str, tuple[int, ...]]]:
    counts = [-(-n // c) for n, c in zip(spec["shape"], spec["chunks"])]
    return [(f"{name}/" + spec.get("dimension_separator", ".").join(map(str, at)), at) for at in product(*map(range, counts))]


def _checked(spec: dict) -> dict:
    if (spec.get("compressor") or {}).get("id") not in (None, "zlib", "gzip") or spec.get("filters"):
        raise ValueError("unknown compressor")
    kind = np.dtype(spec["dtype"])
    if kind.kind not in "iuf" or len(spec["shape"]) != len(spec["chunks"]):
        raise ValueError("unknown layout")
    if spec["fill_value"] not in (None, "NaN"):
        kind.type(spec["fill_value"])
    return spec


def _header(files: pd.DataFrame) -> pd.DataFrame:
    """One row per store from its small files; ``reason`` tells why a store cannot be read."""
    own = dict(zip(files["path"], files["content"]))
    row = {"store_id": files["store_id"].iloc[0], "reason": None}
    try:
        name = next(n for n in CUBES if f"{n}/.zarray" in own)
        spec = _checked(json.loads(own[f"{name}/.zarray"]))
        spec["dims"] = json.loads(own[f"{name}/.zattrs"])["_ARRAY_DIMENSIONS"]
        found = {}
        for dim, size in zip(spec["dims"], spec["shape"], strict=True):
            axis = _checked(json.loads(own[f"{dim}/.zarray"]))
            parts = [_decoded(own[path], axis) for path, _ in _chunks(dim, axis)]
            found[dim] = np.concatenate(parts)[: axis["shape"][0]]
            if len(found[dim]) != size:
                raise ValueError("coordinates do not fit")
        units = json.loads(own["time/.zattrs"])["units"]
        start = np.datetime64(units.removeprefix("days since ")[:10], "D").astype(int)
        found["time"] = found["time"].astype(np.int64) + start
        row |= {"cube": CUBES[name], "spec": json.dumps(spec), "chunks": [{"path": p, "at": list(at)} for p, at in _chunks(name, spec)]} | found
    except (StopIteration, KeyError, ValueError, TypeError, AttributeError) as error:
        row["reason"] = f"unreadable store: {type(error).__name__}"
    return pd.DataFrame([{k: row.get(k) for k in ("store_id", "cube", "spec", "reason", *COORDINATES, "chunks")}])


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for chunk in batch.itertuples():
            spec = json.loads(chunk.spec)
            low = [i * c for i, c in zip(chunk.at, spec["chunks"])]
            size = [min(c, n - a) for c, n, a in zip(spec["chunks"], spec["shape"], low)]
            values = _decoded(chunk.content, spec) if chunk.content is not None else None
            if values is None:
                flat = np.full(math.prod(size), np.nan)
            else:
                flat = values[tuple(map(slice, size))].astype(np.float64).ravel()
                if spec["fill_value"] not in (None, "NaN"):
                    flat[flat == np.dtype(spec["dtype"]).type(spec["fill_value"])] = np.nan
            places = dict(zip(spec["dims"], np.indices(size).reshape(len(size), -1)))
            axis = {d: np.asarray(getattr(chunk, d))[a + places[d]] for d, a in zip(spec["dims"], low)}
            out = pd.DataFrame({"day": axis["time"], "latitude": axis["latitude"], "longitude": axis["longitude"]})
            for d in ("member", "step"):
                out[d] = pd.array(axis[d], "Int32") if d in axis else pd.array([None] * len(out), "Int32")
            yield out.assign(store_id=chunk.store_id, cube=chunk.cube, value=pd.array(flat, "Float64"), damaged=chunk.content is not None and values is None, path=chunk.path)


def read_stores(files: DataFrame, grids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)`` of the stores in ``files`` (``store_id``, ``path``, ``content``).

    ``rows`` has one row per array position: ``store_id, cube, date, member, step_days, ix, iy,
    value, year``; the value is NULL where it is missing, or its chunk is absent or damaged.
    ``rejected`` names damaged chunks and unreadable stores with the reason.
    """
    small = F.col("path").rlike(r"(^|/)\.z(array|attrs)$") | F.split("path", "/")[0].isin(*COORDINATES)
    headers = files.where(small).groupBy("store_id").applyInPandas(_header, _HEADER)
    chunks = headers.where("reason is null").select("store_id", "cube", "spec", *COORDINATES, F.inline("chunks")).join(
        files.where(~small), ["store_id", "path"], "left")
    cells = chunks.mapInPandas(
        _cells,
        "day long, latitude double, longitude double, member int, step int, store_id long, cube string, value double, damaged boolean, path string",
    )
    date = F.date_from_unix_date(F.col("day").cast("int"))
    rows = cells.join(F.broadcast(grids), "cube").select(
        "store_id", "cube", date.alias("date"), "member", F.col("step").alias("step_days"),
        F.floor((F.col("longitude") - F.col("x0")) / F.col("dx")).cast("int").alias("ix"),
        F.floor((F.col("latitude") - F.col("y0")) / F.col("dy")).cast("int").alias("iy"),
        F.when(~F.isnan("value"), F.col("value")).alias("value"), F.year(date).alias("year"),
    )
    damaged = cells.where("damaged").select("store_id", "path", F.lit("damaged chunk").alias("reason")).distinct()
    rejected = headers.where("reason is not null").select("store_id", F.lit(None).cast("string").alias("path"), "reason").union(damaged)
    return rows, rejected


def land_stores(files: DataFrame, grids: DataFrame, out: str) -> None:
    """Rows under ``{out}/cubes`` by cube and year, damaged parts under ``{out}/quarantine``."""
    rows, rejected = read_stores(files, grids)
    write_partitions_replacing(rows, f"{out}/cubes", ["cube", "year"])
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
