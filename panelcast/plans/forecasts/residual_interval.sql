-- Future bands from the population deviation of holdout residuals.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
s AS (
  SELECT series_id, model, target, stddev_pop(actual - prediction) AS sigma
  FROM fc WHERE origin = DATE '2023-05-01' AND actual IS NOT NULL AND prediction IS NOT NULL GROUP BY series_id, model, target
)
SELECT f.series_id, f.model, f.target, f.origin, f.step, f.prediction, s.sigma,
  f.prediction - 1.96 * s.sigma AS lower, f.prediction + 1.96 * s.sigma AS upper
FROM fc f LEFT JOIN s USING (series_id, model, target)
WHERE f.origin = DATE '2025-12-01'
