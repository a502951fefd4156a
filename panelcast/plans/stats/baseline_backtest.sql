-- Every month as an origin of three simple forecasts, one to twelve rows ahead, scored per series and step.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY released_at DESC, record_id DESC) AS rn
  FROM indicator_months
),
filled AS (
  SELECT series_id, date,
    last_value(CASE WHEN isfinite(overall_index) THEN overall_index END IGNORE NULLS) OVER whole AS overall_index
  FROM latest WHERE rn = 1
  WINDOW whole AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rows AS (
  SELECT series_id, row_number() OVER s AS i, 100.0 * (overall_index / nullif(lag(overall_index, 1) OVER s, 0) - 1.0) AS y
  FROM filled WINDOW s AS (PARTITION BY series_id ORDER BY date)
),
known AS (
  SELECT *, avg(y) OVER (PARTITION BY series_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean FROM rows
),
pairs AS (
  SELECT o.series_id, CAST(h.step AS INTEGER) AS step, t.y AS actual, o.y AS naive, b.y AS seasonal_naive, o.mean
  FROM known o CROSS JOIN range(1, 13) h(step)
  JOIN known t ON t.series_id = o.series_id AND t.i = o.i + h.step
  LEFT JOIN known b ON b.series_id = o.series_id AND b.i = o.i + h.step - 12
),
errors AS (SELECT series_id, model, step, actual - forecast AS e FROM pairs UNPIVOT (forecast FOR model IN (naive, seasonal_naive, mean)))
SELECT series_id, model, step, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias
FROM errors WHERE e IS NOT NULL GROUP BY series_id, model, step
