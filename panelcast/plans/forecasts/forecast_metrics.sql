-- Holdout accuracy per run.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts)
SELECT series_id, model, target, origin, count(*) AS n, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse, avg(abs(actual - prediction)) AS mae,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg((actual - prediction) * (actual - prediction)) / var_pop(actual) END AS r2,
    avg(100.0 * abs((actual - prediction) / actual)) FILTER (WHERE actual <> 0) AS mape,
    count(*) FILTER (WHERE actual = 0) AS n_zero_actual,
    100.0 * avg(CASE WHEN sign(actual) = sign(prediction) THEN 1.0 ELSE 0.0 END) AS directional_accuracy
FROM fc WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY series_id, model, target, origin
