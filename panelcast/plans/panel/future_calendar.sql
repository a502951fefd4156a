-- Twelve future month-end dates per series with calendar terms.
WITH last AS (SELECT series_id, max(date) AS last_date FROM indicator_months GROUP BY series_id),
steps AS (
  SELECT series_id, CAST(h AS INTEGER) AS step,
    CAST(last_day(date_trunc('month', last_date) + to_months(CAST(h AS INTEGER))) AS DATE) AS date
  FROM last CROSS JOIN range(1, 13) AS s(h)
)
SELECT series_id, step, date,
  CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos,
  sin(2 * pi() * quarter(date) / 4.0) AS quarter_sin, cos(2 * pi() * quarter(date) / 4.0) AS quarter_cos
FROM steps
