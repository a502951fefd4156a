-- Prediction plus or minus z times a tenth of the run's prediction spread.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts)
SELECT series_id, model, target, origin, step, prediction,
  prediction - 1.959964 * 0.1 * stddev_pop(prediction) OVER (PARTITION BY series_id, model, target, origin) AS lower,
  prediction + 1.959964 * 0.1 * stddev_pop(prediction) OVER (PARTITION BY series_id, model, target, origin) AS upper
FROM fc
