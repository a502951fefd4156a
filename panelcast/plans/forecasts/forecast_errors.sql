-- Error, absolute error and absolute percentage error of every scored forecast.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts)
SELECT series_id, model, target, origin, step, target_date, actual, prediction, actual - prediction AS error, abs(actual - prediction) AS abs_error,
  CASE WHEN actual <> 0 THEN 100.0 * abs((actual - prediction) / actual) END AS pct_error
FROM fc WHERE actual IS NOT NULL AND prediction IS NOT NULL
