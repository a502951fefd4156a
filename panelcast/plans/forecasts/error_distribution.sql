-- Box statistics of forecast errors per model and target.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
e AS (SELECT model, target, actual - prediction AS e FROM fc WHERE actual IS NOT NULL AND prediction IS NOT NULL),
q AS (
  SELECT model, target, quantile_cont(e, 0.25) AS q1, quantile_cont(e, 0.5) AS median, quantile_cont(e, 0.75) AS q3
  FROM e GROUP BY model, target
)
SELECT q.model, q.target, count(*) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(e.e) FILTER (WHERE e.e >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(e.e) FILTER (WHERE e.e <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE e.e < q.q1 - 1.5 * (q.q3 - q.q1) OR e.e > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers,
  avg(e.e) AS mean_error
FROM q JOIN e USING (model, target) GROUP BY q.model, q.target, q.q1, q.median, q.q3
