-- Months known, late and later revised for each forecast run, by the releases published before its export.
WITH runs AS (
  SELECT series_id, model, target, origin, min(created_at) AS exported_at FROM model_forecasts GROUP BY ALL
),
rel AS (
  SELECT DISTINCT series_id, date, released_at, record_id, CASE WHEN isfinite(overall_index) THEN overall_index END AS level
  FROM indicator_months
),
last AS (SELECT DISTINCT ON (series_id, date) * FROM rel ORDER BY series_id, date, released_at DESC, record_id DESC),
seen AS (
  SELECT DISTINCT ON (r.series_id, r.model, r.target, r.origin, m.date) r.*, m.date, m.level
  FROM runs r JOIN rel m ON m.series_id = r.series_id AND m.date <= r.origin AND m.released_at <= r.exported_at
  ORDER BY r.series_id, r.model, r.target, r.origin, m.date, m.released_at DESC, m.record_id DESC
)
SELECT r.series_id, r.model, r.target, r.origin, r.exported_at, count(l.date) AS n_months, count(s.date) AS n_known,
  count(l.date) - count(s.date) AS n_late, max(s.date) AS last_known, coalesce(bool_or(s.date = r.origin), false) AS origin_known,
  count(*) FILTER (WHERE s.date IS NOT NULL AND s.level IS DISTINCT FROM l.level) AS n_revised
FROM runs r
LEFT JOIN last l ON l.series_id = r.series_id AND l.date <= r.origin
LEFT JOIN seen s ON s.series_id = r.series_id AND s.model = r.model AND s.target = r.target AND s.origin = r.origin AND s.date = l.date
GROUP BY r.series_id, r.model, r.target, r.origin, r.exported_at
