-- One row per series, target, origin and step with one prediction column per model.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts)
SELECT series_id, target, origin, step, max(target_date) AS target_date, max(actual) AS actual,
  max(prediction) FILTER (WHERE model = 'sarima') AS sarima, max(prediction) FILTER (WHERE model = 'xgboost') AS xgboost, max(prediction) FILTER (WHERE model = 'random_forest') AS random_forest, max(prediction) FILTER (WHERE model = 'naive') AS naive, max(prediction) FILTER (WHERE model = 'seasonal_naive') AS seasonal_naive, max(prediction) FILTER (WHERE model = 'mean') AS mean
FROM fc GROUP BY series_id, target, origin, step
