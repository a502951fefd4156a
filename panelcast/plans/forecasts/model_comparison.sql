-- Members and the 0.5/0.25/0.25 blend ranked on each metric per series, target and origin.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
steps AS (
  SELECT series_id, target, origin, step, max(actual) AS actual,
    max(prediction) FILTER (WHERE model = 'sarima') AS s, max(prediction) FILTER (WHERE model = 'xgboost') AS x,
    max(prediction) FILTER (WHERE model = 'random_forest') AS r,
    count(*) FILTER (WHERE model IN ('sarima', 'xgboost', 'random_forest')) AS k
  FROM fc GROUP BY series_id, target, origin, step
),
rows AS (
  SELECT series_id, model, target, origin, step, actual, prediction FROM fc
  UNION ALL
  SELECT series_id, 'hybrid', target, origin, step, actual, 0.5 * s + 0.25 * x + 0.25 * r FROM steps WHERE k > 0
),
m AS (SELECT series_id, model, target, origin, count(*) AS n, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse, avg(abs(actual - prediction)) AS mae,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg((actual - prediction) * (actual - prediction)) / var_pop(actual) END AS r2,
    avg(100.0 * abs((actual - prediction) / actual)) FILTER (WHERE actual <> 0) AS mape,
    count(*) FILTER (WHERE actual = 0) AS n_zero_actual,
    100.0 * avg(CASE WHEN sign(actual) = sign(prediction) THEN 1.0 ELSE 0.0 END) AS directional_accuracy FROM rows WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY series_id, model, target, origin),
long AS (
  SELECT series_id, target, origin, model, metric, value
  FROM m UNPIVOT (value FOR metric IN (rmse, mae, r2, mape, directional_accuracy))
)
SELECT series_id, target, origin, metric, model, value,
  CAST(CASE WHEN metric IN ('rmse', 'mae', 'mape')
       THEN rank() OVER (PARTITION BY series_id, target, origin, metric ORDER BY value ASC)
       ELSE rank() OVER (PARTITION BY series_id, target, origin, metric ORDER BY value DESC) END AS INTEGER) AS rank,
  CASE WHEN metric IN ('rmse', 'mae', 'mape')
       THEN rank() OVER (PARTITION BY series_id, target, origin, metric ORDER BY value ASC)
       ELSE rank() OVER (PARTITION BY series_id, target, origin, metric ORDER BY value DESC) END = 1 AS is_best
FROM long WHERE value IS NOT NULL
