-- Coverage of actuals by each run's intervals and the mean width.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts)
SELECT series_id, model, target, origin, count(*) AS n,
  100.0 * avg(CASE WHEN actual BETWEEN lower AND upper THEN 1.0 ELSE 0.0 END) AS coverage_pct, avg(upper - lower) AS avg_width
FROM fc WHERE actual IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL GROUP BY series_id, model, target, origin
