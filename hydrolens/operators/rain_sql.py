"""SQL (DuckDB dialect) stating the observed rainfall series, baselines and index.

Each constant is one common table expression over views named after the raw tables; the
tests compose them into full queries and compare the Spark jobs with DuckDB."""

CLEAN_RAIN = """
clean_rain AS (
  SELECT DISTINCT date, ix, iy, CASE WHEN isnan(precip) THEN NULL ELSE precip END AS precip FROM rain
)"""

DAILY_RAIN = """
daily AS (
  SELECT w.aoi_id, r.date,
         sum(w.weight * r.precip) / sum(CASE WHEN r.precip IS NOT NULL THEN w.weight END) AS precip
  FROM clean_rain r JOIN weights_r w USING (ix, iy)
  GROUP BY w.aoi_id, r.date
)"""

MONTHLY_RAIN = """
monthly AS (
  SELECT aoi_id, CAST(date_trunc('month', date) AS DATE) AS month_start, coalesce(sum(precip), 0) AS tp
  FROM daily GROUP BY ALL
)"""

RAIN_BASELINE = """
rain_bl AS (
  SELECT aoi_id, CAST(month(month_start) AS INTEGER) AS month, avg(tp) AS mean, stddev_samp(tp) AS std,
         quantile_cont(tp, 0.5) AS median, min(tp) AS min, max(tp) AS max
  FROM monthly WHERE month_start BETWEEN DATE '1981-01-01' AND DATE '2019-12-31'
  GROUP BY ALL
)"""

EARLY_RAIN = """
early AS (
  SELECT aoi_id, CAST(date_trunc('month', date) AS DATE) AS month_start, coalesce(sum(precip), 0) AS early_tp
  FROM daily WHERE day(date) < 13 GROUP BY ALL
)"""

# The observed index with its two guards.
BACKCAST = """
backcast AS (
  SELECT m.aoi_id, m.month_start, m.tp,
         CASE WHEN z = 'Infinity'::DOUBLE AND m.tp > 0 THEN 999.0
              WHEN z IS NULL AND m.tp = 0 THEN 0.0 ELSE z END AS spi
  FROM (
    SELECT m.*, CASE WHEN b.mean IS NULL OR b.std IS NULL THEN NULL
                     WHEN b.std <> 0 THEN (m.tp - b.mean) / b.std
                     WHEN m.tp > b.mean THEN 'Infinity'::DOUBLE
                     WHEN m.tp < b.mean THEN '-Infinity'::DOUBLE END AS z
    FROM monthly m JOIN eligible e USING (aoi_id)
    LEFT JOIN rain_bl b ON b.aoi_id = m.aoi_id AND b.month = month(m.month_start)
  ) m
)"""


# Monthly totals of the days inside the precipitation flow's window (1993 to 2020).
WINDOW_MONTHLY = """
wmonthly AS (
  SELECT aoi_id, CAST(date_trunc('month', date) AS DATE) AS month_start, coalesce(sum(precip), 0) AS tp
  FROM daily WHERE date BETWEEN DATE '1993-01-01' AND DATE '2020-12-31' GROUP BY ALL
)"""


# Rain baselines nested as {stat: {month "1".."12": value}} per AOI.
CHIRPS_SPI_JSON = """
chirps_json AS (
  SELECT aoi_id, CAST(json_object(
           'mean', map_from_entries(list(struct_pack(k := CAST(month AS VARCHAR), v := mean) ORDER BY month)),
           'std', map_from_entries(list(struct_pack(k := CAST(month AS VARCHAR), v := std) ORDER BY month)),
           'median', map_from_entries(list(struct_pack(k := CAST(month AS VARCHAR), v := median) ORDER BY month)),
           'max', map_from_entries(list(struct_pack(k := CAST(month AS VARCHAR), v := max) ORDER BY month)),
           'min', map_from_entries(list(struct_pack(k := CAST(month AS VARCHAR), v := min) ORDER BY month))) AS VARCHAR) AS chirps_spi
  FROM rain_bl GROUP BY aoi_id
)"""
