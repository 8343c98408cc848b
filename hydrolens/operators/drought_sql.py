"""SQL that states the rainfall index of single cells."""

CELL_INDICES = """
WITH days AS (
  SELECT DISTINCT date, ix, iy, CASE WHEN isnan(precip) THEN NULL ELSE precip END AS precip FROM rain),
months AS (
  SELECT ix, iy, CAST(date_trunc('month', date) AS DATE) AS month_start, sum(precip) AS tp FROM days GROUP BY ALL HAVING count(precip) > 0),
stats AS (
  SELECT ix, iy, month(month_start) AS m, avg(tp) AS mean, stddev_samp(tp) AS std FROM months
  WHERE month_start BETWEEN DATE '1981-01-01' AND DATE '2019-12-31' GROUP BY ALL),
scored AS (
  SELECT months.*, CASE
      WHEN std > 0 THEN (tp - mean) / std
      WHEN std = 0 AND tp > mean THEN CAST('inf' AS DOUBLE)
      WHEN std = 0 AND tp < mean THEN CAST('-inf' AS DOUBLE) END AS z
  FROM months LEFT JOIN stats ON stats.ix = months.ix AND stats.iy = months.iy AND m = month(month_start))
SELECT ix, iy, month_start, CASE WHEN z = CAST('inf' AS DOUBLE) AND tp > 0 THEN 999.0 WHEN z IS NULL AND tp = 0 THEN 0.0 ELSE z END AS spi
FROM scored
"""
