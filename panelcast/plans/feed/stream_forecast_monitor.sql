-- Forecasts against the changes between the feed's latest numbers of two neighbouring months.
WITH cells AS (SELECT DISTINCT ON (cell_id) * FROM feed_cells),
typed AS (
  SELECT c.*,
    regexp_replace(c.period, '^\s+|\s+$', '', 'g') AS p,
    regexp_replace(c.value, '^\s+|\s+$', '', 'g') AS v,
    lower(regexp_replace(c.indicator, '^\s+|\s+$', '', 'g')) AS ind
  FROM cells c
),
parsed AS (
  SELECT t.*, k.indicator AS indicator_norm,
    CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}') AND CAST(substr(p, 1, 4) AS INTEGER) >= 1 THEN try_cast(p || '-01' AS DATE)
         WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND CAST(substr(p, 1, 4) AS INTEGER) >= 1 THEN CAST(date_trunc('month', try_cast(p AS DATE)) AS DATE)
    END AS month,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END AS number
  FROM typed t LEFT JOIN indicator_catalog k ON k.indicator = t.ind
),
flags AS (
  SELECT *, indicator_norm IS NOT NULL AS ind_ok, month IS NOT NULL AS month_ok,
    indicator_norm IS NOT NULL AND month IS NOT NULL AS valid
  FROM parsed
),
win AS (
  SELECT series_id, indicator_norm AS indicator, month, arg_max(cell_id, (received_at, cell_id)) AS cell_id
  FROM flags WHERE valid GROUP BY series_id, indicator_norm, month
),
latest AS (
  SELECT w.series_id, w.indicator, w.month, f.number AS value, f.received_at, w.cell_id
  FROM win w JOIN flags f ON f.cell_id = w.cell_id
),
realised AS (
  SELECT a.series_id, a.indicator || '_mom' AS target, a.month, 100.0 * (a.value / nullif(b.value, 0) - 1.0) AS realised
  FROM latest a JOIN latest b ON b.series_id = a.series_id AND b.indicator = a.indicator AND b.month = a.month - INTERVAL 1 MONTH
),
fc AS (SELECT DISTINCT ON (series_id, model, target, origin, step) * FROM model_forecasts)
SELECT f.series_id, f.model, f.target, f.origin, f.step, f.target_date, f.prediction, r.realised, r.realised - f.prediction AS error,
  CASE WHEN f.lower IS NOT NULL AND f.upper IS NOT NULL THEN r.realised BETWEEN f.lower AND f.upper END AS inside
FROM fc f JOIN realised r ON r.series_id = f.series_id AND r.target = f.target AND r.month = date_trunc('month', f.target_date)
WHERE f.prediction IS NOT NULL AND r.realised IS NOT NULL
