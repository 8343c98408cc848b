"""Zarr stores written here, in every layout that deliveries use, come back cell by cell."""

import gzip
import json
import zlib
from itertools import product

import numpy as np
import pytest

from hydrolens.plans import jobs
from hydrolens.sources.zarr import read_stores
from tests.helpers import data_dir


def store(values, axes, chunks, kind, order, separator, compressor, fill):
    """Files of a store made up for the test; the last chunk is cut short, the first was never written."""
    pack = {None: bytes, "zlib": zlib.compress, "gzip": gzip.compress}[compressor]
    files = {"tp/.zattrs": json.dumps({"_ARRAY_DIMENSIONS": list(axes)}).encode(), "time/.zattrs": b'{"units": "days since 2011-01-01"}'}

    def put(name, array, chunks, kind, order, fill):
        files[f"{name}/.zarray"] = json.dumps({
            "shape": array.shape, "chunks": chunks, "dtype": kind, "order": order, "fill_value": fill, "filters": None,
            "compressor": compressor and {"id": compressor}, "dimension_separator": separator}).encode()
        for at in product(*(range(-(-n // c)) for n, c in zip(array.shape, chunks))):
            part = array[tuple(slice(i * c, (i + 1) * c) for i, c in zip(at, chunks))]
            full = np.full(chunks, 7, kind)
            full[tuple(map(slice, part.shape))] = part
            files[f"{name}/" + separator.join(map(str, at))] = pack(full.tobytes(order))

    for name, axis in axes.items():
        put(name, axis, [2], "<f8" if "itude" in name else "<i8", "C", None)
    put("tp", values, chunks, kind, order, fill)
    parts = sorted(p for p in files if p.startswith("tp/") and ".z" not in p)
    files[parts[-1]] = files[parts[-1]][:-3]
    del files[parts[0]]
    return files


@pytest.mark.parametrize("layout", [("<f4", "C", ".", None, "NaN"), (">f8", "F", "/", "zlib", -9999.0), ("<f8", "F", ".", "gzip", -9999.0)])
def test_cells_of_a_store(spark, layout):
    axes = {"time": np.arange(3), "member": np.arange(2), "step": np.arange(1, 4), "latitude": np.array([0.75, 0.25]), "longitude": np.array([0.25, 0.75, 1.25])}
    values = np.arange(108, dtype="f8").reshape(3, 2, 3, 2, 3)
    values[1, 1, 1, 1, 1] = np.nan if layout[4] == "NaN" else layout[4]
    files = store(values, axes, [2, 2, 2, 2, 2], *layout)
    rows = [(1, p, bytearray(c)) for p, c in files.items()] + [(2, "tp/.zarray", bytearray(b"{")), (2, "tp/0.0.0.0.0", bytearray(b"x"))]
    table = spark.createDataFrame(rows, "store_id long, path string, content binary")
    grids = spark.createDataFrame([("seasonal_forecast", 0.0, 0.0, 0.5, 0.5)], "cube string, x0 double, y0 double, dx double, dy double")
    found, rejected = read_stores(table, grids)
    got = {((r.date.day - 1), r.member, r.step_days - 1, 1 - r.iy, r.ix): r.value for r in found.collect()}
    lost = [(0, 0, 0, 0, 0), (1, 0, 1, 0, 1)]  # the chunks never written and cut short
    want = {at: None if v in (-9999.0,) or np.isnan(v) else v for at, v in np.ndenumerate(values)}
    for at in want:
        if tuple(i // 2 for i in at) in (lost[0], lost[1]):
            want[at] = None
    assert got == want
    assert {(r.store_id, r.reason.split(":")[0]) for r in rejected.collect()} == {(1, "damaged chunk"), (2, "unreadable store")}


def test_odd_metadata_rejects_only_its_store(spark):
    # metadata made up for the test: each store lacks or garbles one entry
    axes = {"time": np.arange(2), "member": np.arange(1), "step": np.arange(1, 2), "latitude": np.array([0.25]), "longitude": np.array([0.25])}
    whole = store(np.ones((2, 1, 1, 1, 1)), axes, [1] * 5, "<f8", "C", ".", None, "NaN")
    spec = json.loads(whole["tp/.zarray"])
    odd = [{k: v for k, v in spec.items() if k != "fill_value"}, spec | {"dtype": "words"}, spec | {"dtype": "|O"}, spec | {"fill_value": "none"}, spec | {"chunks": [1]}]
    rows = [(i, p, bytearray(json.dumps(o).encode() if p == "tp/.zarray" else c)) for i, o in enumerate([spec, *odd]) for p, c in whole.items()]
    grids = spark.createDataFrame([("seasonal_forecast", 0.0, 0.0, 0.5, 0.5)], "cube string, x0 double, y0 double, dx double, dy double")
    found, rejected = read_stores(spark.createDataFrame(rows, "store_id long, path string, content binary"), grids)
    assert {r.store_id for r in found.collect()} == {0}
    assert {r.store_id for r in rejected.where("path is null").collect()} == set(range(1, 6))


def test_water_occurrence_adds_up_to_water_pixels(spark):
    root = data_dir("sf0.001")
    cells = {r.aoi_id: r[1] for r in jobs.surface_water_occurrence(spark, root).groupBy("aoi_id").sum("water").collect()}
    scenes = {r.aoi_id: r[1] for r in jobs.scene_water_pixels_by_constellation(spark, root).groupBy("aoi_id").sum("water_pixels").collect()}
    assert any(cells.values()) and {k: v for k, v in scenes.items() if v} == {k: v for k, v in cells.items() if v}
