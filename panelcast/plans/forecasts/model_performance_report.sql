-- Holdout metrics and coverage per series, model and target for the 2023-05 origin.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
f AS (SELECT * FROM fc WHERE origin = DATE '2023-05-01'),
m AS (SELECT series_id, model, target, count(*) AS n, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse, avg(abs(actual - prediction)) AS mae,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg((actual - prediction) * (actual - prediction)) / var_pop(actual) END AS r2,
    avg(100.0 * abs((actual - prediction) / actual)) FILTER (WHERE actual <> 0) AS mape,
    count(*) FILTER (WHERE actual = 0) AS n_zero_actual,
    100.0 * avg(CASE WHEN sign(actual) = sign(prediction) THEN 1.0 ELSE 0.0 END) AS directional_accuracy FROM f WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY series_id, model, target),
c AS (
  SELECT series_id, model, target,
    100.0 * avg(CASE WHEN actual BETWEEN lower AND upper THEN 1.0 ELSE 0.0 END) FILTER (WHERE actual IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL) AS coverage_pct,
    avg(upper - lower) FILTER (WHERE actual IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL) AS avg_width
  FROM f GROUP BY series_id, model, target
)
SELECT m.*, c.coverage_pct, c.avg_width FROM m LEFT JOIN c USING (series_id, model, target)
