-- Date and actual with each member's prediction, error and bounds side by side.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts)
SELECT series_id, target, origin, step, max(target_date) AS target_date, max(actual) AS actual,
  max(prediction) FILTER (WHERE model = 'sarima') AS sarima_predicted, max(actual) - max(prediction) FILTER (WHERE model = 'sarima') AS sarima_error, max(lower) FILTER (WHERE model = 'sarima') AS sarima_lower, max(upper) FILTER (WHERE model = 'sarima') AS sarima_upper,
  max(prediction) FILTER (WHERE model = 'xgboost') AS xgboost_predicted, max(actual) - max(prediction) FILTER (WHERE model = 'xgboost') AS xgboost_error, max(lower) FILTER (WHERE model = 'xgboost') AS xgboost_lower, max(upper) FILTER (WHERE model = 'xgboost') AS xgboost_upper,
  max(prediction) FILTER (WHERE model = 'random_forest') AS random_forest_predicted, max(actual) - max(prediction) FILTER (WHERE model = 'random_forest') AS random_forest_error, max(lower) FILTER (WHERE model = 'random_forest') AS random_forest_lower, max(upper) FILTER (WHERE model = 'random_forest') AS random_forest_upper
FROM fc WHERE model IN ('sarima', 'xgboost', 'random_forest') GROUP BY series_id, target, origin, step
