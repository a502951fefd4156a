-- Members' bounds blended with the fixed weights.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
b AS (
  SELECT series_id, target, origin, step, max(target_date) AS target_date,
    CASE WHEN count(prediction) = 3 THEN sum(prediction * CASE model WHEN 'sarima' THEN 0.5 ELSE 0.25 END) END AS prediction,
    CASE WHEN count(lower) = 3 THEN sum(lower * CASE model WHEN 'sarima' THEN 0.5 ELSE 0.25 END) END AS lower,
    CASE WHEN count(upper) = 3 THEN sum(upper * CASE model WHEN 'sarima' THEN 0.5 ELSE 0.25 END) END AS upper
  FROM fc WHERE model IN ('sarima', 'xgboost', 'random_forest') GROUP BY series_id, target, origin, step
)
SELECT series_id, target, origin, step, lower, upper FROM b
