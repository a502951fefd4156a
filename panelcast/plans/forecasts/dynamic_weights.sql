-- Inverse recency-weighted error weights over the last three complete steps.
WITH fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts),
w AS (
  SELECT series_id, target, origin, step, max(actual) AS actual,
    max(prediction) FILTER (WHERE model = 'sarima') AS sarima, max(prediction) FILTER (WHERE model = 'xgboost') AS xgboost,
    max(prediction) FILTER (WHERE model = 'random_forest') AS random_forest
  FROM fc WHERE model IN ('sarima', 'xgboost', 'random_forest') GROUP BY series_id, target, origin, step
),
c AS (
  SELECT *, row_number() OVER g AS i, count(*) OVER (PARTITION BY series_id, target, origin) AS n
  FROM w WHERE actual IS NOT NULL AND sarima IS NOT NULL AND xgboost IS NOT NULL AND random_forest IS NOT NULL
  WINDOW g AS (PARTITION BY series_id, target, origin ORDER BY step)
),
t AS (SELECT *, 0.5 + 0.5 * (i - 1) / greatest(n - 1, 1) AS rw FROM c WHERE n - i + 1 <= 3),
s AS (
  SELECT series_id, target, origin, avg(rw * abs(actual - sarima)) AS sarima, avg(rw * abs(actual - xgboost)) AS xgboost,
    avg(rw * abs(actual - random_forest)) AS random_forest
  FROM t GROUP BY series_id, target, origin
),
l AS (SELECT * FROM s UNPIVOT (score FOR model IN (sarima, xgboost, random_forest))),
z AS (SELECT *, count(*) FILTER (WHERE score = 0) OVER (PARTITION BY series_id, target, origin) AS zeros,
        sum(1.0 / nullif(score, 0)) OVER (PARTITION BY series_id, target, origin) AS inv FROM l)
SELECT series_id, target, origin, model,
  CASE WHEN zeros > 0 THEN CASE WHEN score = 0 THEN 1.0 / zeros ELSE 0.0 END ELSE (1.0 / score) / inv END AS weight
FROM z
