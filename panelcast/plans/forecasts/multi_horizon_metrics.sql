-- RMSE and MAPE over the last 3, 6 and 12 scored steps of each run.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
s AS (SELECT *, row_number() OVER (PARTITION BY series_id, model, target, origin ORDER BY step DESC) AS back FROM fc WHERE actual IS NOT NULL AND prediction IS NOT NULL)
SELECT series_id, model, target, origin, CAST(h AS INTEGER) AS horizon, count(*) AS n, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
  avg(100.0 * abs((actual - prediction) / actual)) FILTER (WHERE actual <> 0) AS mape
FROM s JOIN (VALUES (3), (6), (12)) AS hz(h) ON s.back <= hz.h
GROUP BY series_id, model, target, origin, h
