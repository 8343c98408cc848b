"""Every job with SQL stating its result returns the same rows as DuckDB on the same tables."""

import pytest

from hydrolens.plans import job_sql
from hydrolens.plans import jobs
from tests.helpers import compare, data_dir, duck, spark_rows, sql_rows

KEYS = {
    "aoi_bounds": ["aoi_id"],
    "aoi_validation_report": ["aoi_id"],
    "aoi_rain_cell_weights": ["aoi_id", "ix", "iy"],
    "aoi_forecast_cell_weights": ["aoi_id", "ix", "iy"],
    "aoi_daily_rain": ["aoi_id", "date"],
    "aoi_monthly_rain": ["aoi_id", "month_start"],
    "aoi_rain_baseline": ["aoi_id", "month"],
    "aoi_early_month_rain": ["aoi_id", "month_start"],
    "spi_backcast": ["aoi_id", "month_start"],
    "rain_completeness": ["aoi_id"],
    "drought_spells": ["aoi_id", "start_month"],
    "rain_window": ["date", "ix", "iy"],
    "aoi_forecast_cumulative": ["aoi_id", "issue_date", "member", "step_days"],
    "forecast_daily_increments": ["aoi_id", "issue_date", "member", "step_days"],
    "forecast_dropped_members": ["aoi_id", "issue_date", "member"],
    "forecast_ensemble_mean": ["aoi_id", "issue_date", "step_days"],
    "forecast_lead_months": ["aoi_id", "issue_date", "lead"],
    "aoi_forecast_baseline": ["aoi_id", "issue_month", "lead"],
    "aoi_bias_ratio": ["aoi_id"],
    "spi_mixed": ["aoi_id", "issue_date"],
    "aoi_scene_matches": ["aoi_id", "scene_id"],
    "scene_search": ["aoi_id", "scene_id"],
    "water_scene_selection": ["scene_id"],
    "clip_scene_pixels": ["aoi_id", "scene_id", "px", "py"],
    "pixel_ndvi": ["aoi_id", "scene_id", "px", "py"],
    "scene_ndvi_means": ["aoi_id", "scene_id"],
    "pixel_soil_moisture": ["aoi_id", "scene_id", "px", "py"],
    "scene_water_pixels": ["aoi_id", "scene_id"],
    "aoi_scene_coverage": ["aoi_id", "collection", "month_start"],
    "scene_catalog_ingest": ["scene_id"],
    "rain_cube_ingest": ["date", "ix", "iy"],
    "forecast_cube_ingest": ["issue_date", "member", "step_days", "ix", "iy"],
    "aoi_centroids": ["aoi_id"],
    "ndvi_events": ["aoi_id", "scene_id"],
    "soil_moisture_events": ["aoi_id", "scene_id"],
    "water_extent_events": ["aoi_id", "scene_id"],
    "water_extent_monthly": ["aoi_id", "constellation", "month_start"],
    "ndvi_monthly_anomaly": ["aoi_id", "month_start"],
    "spi_forecast": ["aoi_id", "issue_date"],
    "forecast_skill_by_lead": ["aoi_id", "horizon"],
    "aoi_monthly_panel": ["aoi_id", "month_start"],
    "aois_in_region": ["aoi_id"],
    "target_aois": ["aoi_id", "kind"],
    "aoi_page": ["aoi_id"],
    "precipitation_events": ["aoi_id", "datetime"],
    "event_posts_ingest": ["post_id"],
    "latest_aoi_indicators": ["aoi_id", "label"],
    "baseline_properties_json": ["aoi_id"],
}

JSON_COLUMNS = {"baseline_properties_json": ["chirps_spi", "seas_spi"], "event_posts_ingest": ["keyed_values"], "latest_aoi_indicators": ["keyed_values"], "precipitation_events": ["keyed_values"], "ndvi_events": ["keyed_values"], "soil_moisture_events": ["keyed_values"], "water_extent_events": ["keyed_values"]}

SQL = job_sql.all_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, name, scale):
    root = data_dir(scale)
    json_cols = JSON_COLUMNS.get(name, ())
    expected = sql_rows(duck(root), SQL[name], json_cols)
    actual = spark_rows(getattr(jobs, name)(spark, root), json_cols)
    assert compare(actual, expected, KEYS[name]) == []
