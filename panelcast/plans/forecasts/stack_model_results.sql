-- Error rows of the members and their 0.4/0.3/0.3 blend against the step's largest actual.
WITH steps AS (
  SELECT series_id, target, origin, step, max(target_date) AS target_date, max(actual) AS actual,
    max(prediction) FILTER (WHERE model = 'sarima') AS s,
    max(prediction) FILTER (WHERE model = 'xgboost') AS x,
    max(prediction) FILTER (WHERE model = 'random_forest') AS r
  FROM model_forecasts GROUP BY series_id, target, origin, step
),
long AS (
  SELECT *, 'sarima' AS model, s AS prediction FROM steps
  UNION ALL SELECT *, 'xgboost', x FROM steps
  UNION ALL SELECT *, 'random_forest', r FROM steps
  UNION ALL SELECT *, 'hybrid', 0.4 * s + 0.3 * x + 0.3 * r FROM steps
)
SELECT series_id, model, target, origin, step, target_date, actual, prediction, actual - prediction AS error,
  abs(actual - prediction) AS abs_error, 100.0 * abs((actual - prediction) / nullif(actual, 0)) AS pct_error
FROM long WHERE actual IS NOT NULL AND prediction IS NOT NULL
