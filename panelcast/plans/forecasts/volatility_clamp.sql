-- Volatility clamp by a recursive walk over each run's steps.
WITH RECURSIVE fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, model, target, origin ORDER BY step) AS i,
    count(*) FILTER (WHERE prediction IS NULL) OVER (PARTITION BY series_id, model, target, origin) AS n_null
  FROM fc
),
walk AS (
  SELECT series_id, model, target, origin, i, step, prediction, prediction AS c, CAST(NULL AS DOUBLE) AS c1, CAST(NULL AS DOUBLE) AS c2
  FROM r WHERE i = 1
  UNION ALL
  SELECT n.series_id, n.model, n.target, n.origin, n.i, n.step, n.prediction,
    CASE WHEN n.i = 2 THEN least(greatest(n.prediction, p.c - 1.0), p.c + 2.0)
         ELSE least(greatest(n.prediction, p.c + greatest(-1.0, -2.0 * p.v)), p.c + least(2.0, 2.0 * p.v)) END,
    p.c, p.c1
  FROM (
    SELECT *,
      sqrt(((c - mu) * (c - mu) + (c1 - mu) * (c1 - mu) + coalesce((c2 - mu) * (c2 - mu), 0.0)) / k) AS v
    FROM (SELECT *, CASE WHEN c2 IS NULL THEN 2 ELSE 3 END AS k,
            (c + coalesce(c1, 0.0) + coalesce(c2, 0.0)) / (CASE WHEN c2 IS NULL THEN 2 ELSE 3 END) AS mu FROM walk) q
  ) p
  JOIN r n ON n.series_id = p.series_id AND n.model = p.model AND n.target = p.target AND n.origin = p.origin AND n.i = p.i + 1
)
SELECT w.series_id, w.model, w.target, w.origin, w.step, w.prediction, CASE WHEN r.n_null = 0 THEN w.c END AS clamped
FROM walk w JOIN r USING (series_id, model, target, origin, step)
