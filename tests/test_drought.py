"""Drought shares of areas and of ensembles: hand-worked cases and SQL over the raw tables."""

import datetime as dt

import pytest

from hydrolens.operators import drought
from hydrolens.operators.drought_sql import CELL_INDICES
from hydrolens.plans import jobs
from hydrolens.sources.tables import Tables
from tests.helpers import compare, data_dir, duck, spark_rows, sql_rows


def test_cell_indices_match_sql(spark):
    for scale in ("sf0.001", "odd"):
        root = data_dir(scale)
        found = spark_rows(drought.cell_indices(Tables(spark, root).rain))
        assert compare(found, sql_rows(duck(root), CELL_INDICES), ["ix", "iy", "month_start"]) == []


def test_area_share_by_hand(spark):
    month = dt.date(2020, 1, 1)
    cells = spark.createDataFrame(
        [(0, 0, month, -1.2), (1, 0, month, 0.3), (2, 0, month, None), (3, 0, month, float("-inf"))], "ix int, iy int, month_start date, spi double")
    weights = spark.createDataFrame(
        [(1, 0, 0, 1.0), (1, 1, 0, 0.5), (1, 2, 0, 1.0), (2, 2, 0, 1.0), (3, 3, 0, 0.25)], "aoi_id long, ix int, iy int, weight double")
    found = {r.aoi_id: r.dry_share for r in drought.drought_area_share(cells, weights).collect()}
    assert found == {1: pytest.approx(2 / 3), 3: 1.0}


def test_probability_by_hand(spark):
    # one step in the issue month and one in the next; a value per member and issue year
    rows = []
    for year, totals in ((2017, (1.0, 2.0, 3.0)), (2018, (2.0, 2.0, None))):
        for member, tp in enumerate(totals):
            rows += [(1, dt.date(year, 1, 1), member, 1, 5.0), (1, dt.date(year, 1, 1), member, 25, tp)]
    increments = spark.createDataFrame(rows, "aoi_id long, issue_date date, member int, step_days int, tp double")
    # mean 2, sample deviation of 1, 2, 3, 2, 2 is 0.7071: the driest member has an index of -1.41
    found = {(r.issue_date.year, r.horizon): (r.members, r.probability) for r in drought.drought_probability(increments).collect()}
    assert found == {(2017, 1): (3, pytest.approx(1 / 3)), (2018, 1): (2, 0.0)}


def test_registered_jobs_keep_their_laws(spark):
    root = data_dir("sf0.001")
    shares = jobs.drought_area_share(spark, root)
    assert shares.count() > 0 and shares.where("dry_share < 0 or dry_share > 1 or dry_share is null").isEmpty()
    chances = jobs.drought_probability_forecast(spark, root)
    assert chances.count() > 0 and chances.where("horizon not between 1 and 6 or probability not between 0 and 1 or members < 1").isEmpty()
