"""Hand-worked cases for baselines, the index guards, the forecast chain and the blend."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hydrolens.functions.indices import spi, zscore
from hydrolens.operators import forecast as fc
from hydrolens.operators import rain as rn

INF = float("inf")


def monthly(spark, rows):
    df = spark.createDataFrame(rows, "aoi_id long, m string, tp double")
    return df.select("aoi_id", F.to_date("m").alias("month_start"), "tp")


def test_rain_baseline_and_index(spark):
    m = monthly(spark, [(1, "2001-01-01", 10.0), (1, "2002-01-01", 20.0), (1, "2003-01-01", 60.0), (1, "2003-02-01", 5.0)])
    bl = {r.month: r for r in rn.rain_baseline(m, "1981-01-01", "2019-12-31").collect()}
    jan = bl[1]
    assert (jan.mean, jan.median, jan.min, jan.max) == (30.0, 20.0, 10.0, 60.0)
    assert jan.std == pytest.approx(26.457513, abs=1e-6)
    assert bl[2].std is None
    eligible = spark.createDataFrame([(1,)], "aoi_id long")
    got = {r.month_start: r.spi for r in rn.spi_backcast(m, rn.rain_baseline(m), eligible).collect()}
    assert got[dt.date(2003, 1, 1)] == pytest.approx(1.133893, abs=1e-6)
    assert got[dt.date(2003, 2, 1)] is None


def test_guard_table(spark):
    rows = [(5.0, 0.0, 0.0), (0.0, 0.0, 0.0), (0.0, 5.0, 0.0), (5.0, 5.0, 0.0), (0.0, None, None), (5.0, None, None)]
    df = spark.createDataFrame(rows, "tp double, mean double, std double")
    got = [r.s for r in df.select(spi(F.col("tp"), F.col("mean"), F.col("std")).alias("s")).collect()]
    assert got == [999.0, 0.0, -INF, None, 0.0, None]
    raw = [r.z for r in df.select(zscore(F.col("tp"), F.col("mean"), F.col("std")).alias("z")).collect()]
    assert raw == [INF, None, -INF, None, None, None]


def cumulative(spark, members, issue="2020-01-01"):
    rows = [(1, issue, m, s + 1, v) for m, values in enumerate(members) for s, v in enumerate(values)]
    df = spark.createDataFrame(rows, "aoi_id long, d string, member int, step_days int, tp double")
    return df.select("aoi_id", F.to_date("d").alias("issue_date"), "member", "step_days", "tp")


def test_increments_members_and_ensemble(spark):
    cum = cumulative(spark, [[1.0, 3.0, 6.0], [0.0, 0.0, 0.0], [3.0, 3.0, 2.0]])
    inc = {(r.member, r.step_days): r.tp for r in fc.daily_increments(cum).collect()}
    assert inc == {(0, 1): 1.0, (0, 2): 2.0, (0, 3): 3.0, (2, 1): 3.0, (2, 2): 0.0, (2, 3): -1.0}
    dropped = fc.dropped_members(cum).collect()
    assert [(r.member, r.steps) for r in dropped] == [(1, 3)]
    mean = {r.step_days: r.tp for r in fc.ensemble_mean(fc.daily_increments(cum)).collect()}
    assert mean == {1: 2.0, 2: 1.0, 3: 1.0}


def test_null_spoils_two_increments_and_keeps_member(spark):
    cum = cumulative(spark, [[0.0, None, 0.0, 0.0]])
    inc = {r.step_days: r.tp for r in fc.daily_increments(cum).collect()}
    assert inc == {1: 0.0, 2: None, 3: None, 4: 0.0}


def test_valid_months_and_leads(spark):
    rows = [(1, "2020-01-01", s, 1.0) for s in range(1, 216)]
    ens = spark.createDataFrame(rows, "aoi_id long, d string, step_days int, tp double").select(
        "aoi_id", F.to_date("d").alias("issue_date"), "step_days", "tp"
    )
    valid = {
        r.step_days: r.v
        for r in ens.select("step_days", F.date_add("issue_date", F.col("step_days") + 12).alias("v")).collect()
    }
    assert [valid[s] for s in (1, 18, 19, 215)] == [dt.date(2020, 1, 14), dt.date(2020, 1, 31), dt.date(2020, 2, 1), dt.date(2020, 8, 15)]
    leads = {r.lead: (r.valid_month, r.tp) for r in fc.lead_months(ens).collect()}
    assert sorted(leads) == [1, 2, 3, 4, 5, 6, 7]
    assert leads[1] == (dt.date(2020, 1, 1), 18.0)
    assert leads[7][0] == dt.date(2020, 7, 1)


def test_mixed_index(spark):
    issue = dt.date(2020, 3, 1)
    leads = spark.createDataFrame([(1, issue, issue, 1, 50.0), (2, issue, issue, 1, 50.0)], "aoi_id long, issue_date date, valid_month date, lead int, tp double")
    fbl = spark.createDataFrame([(1, 3, 1, 40.0, 5.0, 0.0, 0.0)], "aoi_id long, issue_month int, lead int, mean double, std double, min double, max double")
    rbl = spark.createDataFrame([(1, 3, 61.0, 30.5), (2, 3, 61.0, 30.5)], "aoi_id long, month int, mean double, std double")
    early = spark.createDataFrame([(1, issue, 39.0), (2, issue, 39.0)], "aoi_id long, month_start date, early_tp double")
    issues = spark.createDataFrame([(1, issue), (2, issue)], "aoi_id long, issue_date date")
    got = {r.aoi_id: r.mixed_spi for r in fc.spi_mixed(leads, fbl, rbl, early, issues).collect()}
    assert got[1] == pytest.approx(1.5)
    assert got[2] == pytest.approx(0.5)


def test_bias_ratio(spark):
    daily = spark.createDataFrame([(1, dt.date(2000, 1, d), v) for d, v in ((1, 2.0), (2, 4.0), (3, 6.0))], "aoi_id long, date date, precip double")
    ens = spark.createDataFrame([(1, dt.date(2000, 1, 1), s, v) for s, v in ((1, 2.0), (2, 1.0), (3, 1.0))], "aoi_id long, issue_date date, step_days int, tp double")
    got = fc.bias_ratio(daily, ens, "1981-01-01", "2019-12-31").collect()
    assert got[0].seas2chirps == pytest.approx(3.0)


def test_drought_spells(spark):
    rows = [(1, "2000-01-01", -1.5), (1, "2000-02-01", -2.0), (1, "2000-03-01", 0.5), (1, "2000-04-01", float("-inf")),
            (1, "2000-06-01", -1.2), (1, "2000-07-01", None), (1, "2000-08-01", -1.0)]
    back = spark.createDataFrame(rows, "aoi_id long, m string, spi double").select("aoi_id", F.to_date("m").alias("month_start"), "spi")
    got = sorted((r.start_month, r.end_month, r.months, r.min_spi) for r in rn.drought_spells(back).collect())
    assert got == [
        (dt.date(2000, 1, 1), dt.date(2000, 2, 1), 2, -2.0),
        (dt.date(2000, 4, 1), dt.date(2000, 4, 1), 1, float("-inf")),
        (dt.date(2000, 6, 1), dt.date(2000, 6, 1), 1, -1.2),
        (dt.date(2000, 8, 1), dt.date(2000, 8, 1), 1, -1.0),
    ]
