-- Typed values of every distinct feed cell.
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
)
SELECT cell_id, series_id, indicator_norm AS indicator, month, number AS value, valid FROM flags
