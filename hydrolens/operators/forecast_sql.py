"""SQL (DuckDB dialect) stating the forecast chain: zonal cumulative series, increments, ensemble mean, leads, baselines and indices.

Each constant is one common table expression over views named after the raw tables; the
tests compose them into full queries and compare the Spark jobs with DuckDB."""

FORECAST_CUMULATIVE = """
cumulative AS (
  SELECT w.aoi_id, f.issue_date, f.member, f.step_days,
         sum(w.weight * f.tp) / sum(CASE WHEN f.tp IS NOT NULL THEN w.weight END) AS tp
  FROM (SELECT issue_date, member, step_days, ix, iy, CASE WHEN isnan(tp) THEN NULL ELSE tp END AS tp
        FROM seasonal_forecast) f
  JOIN weights_f w USING (ix, iy)
  GROUP BY ALL
)"""

FORECAST_INCREMENTS = """
increments_all AS (
  SELECT aoi_id, issue_date, member, step_days,
         tp - coalesce(lag(tp) OVER (PARTITION BY aoi_id, issue_date, member ORDER BY step_days),
                       CASE WHEN row_number() OVER (PARTITION BY aoi_id, issue_date, member ORDER BY step_days) = 1
                            THEN 0.0 END) AS tp
  FROM cumulative
),
member_flags AS (
  SELECT aoi_id, issue_date, member, bool_or(tp IS NULL OR tp <> 0) AS keep, count(*) AS steps
  FROM increments_all GROUP BY ALL
),
increments AS (
  SELECT i.* FROM increments_all i JOIN member_flags m USING (aoi_id, issue_date, member) WHERE m.keep
)"""

ENSEMBLE = """
ensemble AS (SELECT aoi_id, issue_date, step_days, avg(tp) AS tp FROM increments GROUP BY ALL)"""

LEADS = """
lead_all AS (
  SELECT aoi_id, issue_date,
         CAST(date_trunc('month', issue_date + to_days(12 + step_days)) AS DATE) AS valid_month,
         coalesce(sum(tp), 0) AS tp
  FROM ensemble GROUP BY ALL
),
leads AS (
  SELECT * FROM (
    SELECT aoi_id, issue_date, valid_month,
           CAST(row_number() OVER (PARTITION BY aoi_id, issue_date ORDER BY valid_month) AS INTEGER) AS lead, tp
    FROM lead_all
  ) WHERE lead <= 7
)"""

FORECAST_BASELINE = """
fc_bl AS (
  SELECT aoi_id, CAST(month(issue_date) AS INTEGER) AS issue_month, lead,
         avg(tp) AS mean, stddev_samp(tp) AS std, min(tp) AS min, max(tp) AS max
  FROM leads WHERE issue_date BETWEEN DATE '1993-01-01' AND DATE '2019-12-31'
  GROUP BY ALL
)"""

MIXED = """
mixed AS (
  SELECT aoi_id, issue_date,
         CASE WHEN m = 'Infinity'::DOUBLE AND tp > 0 THEN 999.0
              WHEN m IS NULL AND tp = 0 THEN 0.0 ELSE m END AS mixed_spi
  FROM (
    SELECT *, CASE WHEN isnan(coalesce(fz, 0) + coalesce(ez, 0)) THEN NULL
                   ELSE (coalesce(fz, 0) + coalesce(ez, 0)) / 2 END AS m
    FROM (
      SELECT l.aoi_id, l.issue_date, l.tp,
             CASE WHEN f.mean IS NULL OR f.std IS NULL THEN NULL
                  WHEN f.std <> 0 THEN (l.tp - f.mean) / f.std
                  WHEN l.tp > f.mean THEN 'Infinity'::DOUBLE
                  WHEN l.tp < f.mean THEN '-Infinity'::DOUBLE END AS fz,
             CASE WHEN r.mean IS NULL OR r.std IS NULL THEN NULL
                  WHEN r.std * 13 / 30.5 <> 0 THEN (coalesce(e.early_tp, 0) - r.mean * 13 / 30.5) / (r.std * 13 / 30.5)
                  WHEN coalesce(e.early_tp, 0) > r.mean * 13 / 30.5 THEN 'Infinity'::DOUBLE
                  WHEN coalesce(e.early_tp, 0) < r.mean * 13 / 30.5 THEN '-Infinity'::DOUBLE END AS ez
      FROM leads l
      JOIN eligible el ON el.aoi_id = l.aoi_id
      JOIN monthly mo ON mo.aoi_id = l.aoi_id AND mo.month_start = l.issue_date
      LEFT JOIN fc_bl f ON f.aoi_id = l.aoi_id AND f.issue_month = month(l.issue_date) AND f.lead = 1
      LEFT JOIN early e ON e.aoi_id = l.aoi_id AND e.month_start = l.valid_month
      LEFT JOIN rain_bl r ON r.aoi_id = l.aoi_id AND r.month = month(l.issue_date)
      WHERE l.lead = 1
    )
  )
)"""

FORECAST_SCORES = """
fc_scores AS (
  SELECT l.aoi_id, l.issue_date, l.lead, l.valid_month,
         CASE WHEN z = 'Infinity'::DOUBLE AND l.tp > 0 THEN 999.0 WHEN z IS NULL AND l.tp = 0 THEN 0.0 ELSE z END AS z
  FROM (
    SELECT l.*, CASE WHEN f.mean IS NULL OR f.std IS NULL THEN NULL
                     WHEN f.std <> 0 THEN (l.tp - f.mean) / f.std
                     WHEN l.tp > f.mean THEN 'Infinity'::DOUBLE
                     WHEN l.tp < f.mean THEN '-Infinity'::DOUBLE END AS z
    FROM leads l
    JOIN eligible e ON e.aoi_id = l.aoi_id
    JOIN monthly mo ON mo.aoi_id = l.aoi_id AND mo.month_start = l.issue_date
    LEFT JOIN fc_bl f ON f.aoi_id = l.aoi_id AND f.issue_month = month(l.issue_date) AND f.lead = l.lead
    WHERE l.lead BETWEEN 2 AND 7
  ) l
)"""


# Forecast baselines nested as {issue month: {stat: {lead "1.0".."7.0": value}}} per AOI.
SEAS_SPI_JSON = """
seas_json AS (
  SELECT aoi_id, to_json(map_from_entries(list(struct_pack(k := CAST(issue_month AS VARCHAR), v := stats) ORDER BY issue_month))) AS seas_spi
  FROM (
    SELECT aoi_id, issue_month, json_object(
             'mean', map_from_entries(list(struct_pack(k := CAST(lead AS VARCHAR) || '.0', v := mean) ORDER BY lead)),
             'std', map_from_entries(list(struct_pack(k := CAST(lead AS VARCHAR) || '.0', v := std) ORDER BY lead)),
             'min', map_from_entries(list(struct_pack(k := CAST(lead AS VARCHAR) || '.0', v := min) ORDER BY lead)),
             'max', map_from_entries(list(struct_pack(k := CAST(lead AS VARCHAR) || '.0', v := max) ORDER BY lead))) AS stats
    FROM fc_bl GROUP BY aoi_id, issue_month
  ) GROUP BY aoi_id
)"""
