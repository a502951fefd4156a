-- Five metrics per member and 0.5/0.25/0.25 blend, and every exported importance, in one long table.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
steps AS (
  SELECT series_id, target, origin, step, max(actual) AS actual,
    max(prediction) FILTER (WHERE model = 'sarima') AS s, max(prediction) FILTER (WHERE model = 'xgboost') AS x,
    max(prediction) FILTER (WHERE model = 'random_forest') AS r
  FROM fc GROUP BY series_id, target, origin, step
),
rows AS (
  SELECT series_id, model, target, origin, actual, prediction FROM fc WHERE model IN ('sarima', 'xgboost', 'random_forest')
  UNION ALL
  SELECT series_id, 'hybrid', target, origin, actual, 0.5 * s + 0.25 * x + 0.25 * r FROM steps
),
m AS (
  SELECT model AS report, series_id, target, origin, sqrt(avg((actual - prediction) ** 2)) AS rmse, avg(abs(actual - prediction)) AS mae,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg((actual - prediction) ** 2) / var_pop(actual) END AS r2,
    avg(100.0 * abs((actual - prediction) / actual)) FILTER (WHERE actual <> 0) AS mape,
    100.0 * avg(CASE WHEN sign(actual) = sign(prediction) THEN 1.0 ELSE 0.0 END) AS directional_accuracy
  FROM rows WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
)
SELECT report, 'metric' AS kind, series_id, target, origin, name, value
FROM m UNPIVOT INCLUDE NULLS (value FOR name IN (rmse, mae, r2, mape, directional_accuracy))
UNION ALL
SELECT DISTINCT report, 'importance', series_id, target, origin, feature, importance FROM model_importances
