-- The 2.5th and 97.5th percentiles of each run's predictions on every step.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
q AS (
  SELECT series_id, model, target, origin, quantile_cont(prediction, 0.025) AS lower, quantile_cont(prediction, 0.975) AS upper
  FROM fc WHERE prediction IS NOT NULL GROUP BY series_id, model, target, origin
)
SELECT f.series_id, f.model, f.target, f.origin, f.step, f.prediction, q.lower, q.upper
FROM fc f JOIN q USING (series_id, model, target, origin)
