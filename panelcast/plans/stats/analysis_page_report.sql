-- Summary, correlations and calendar patterns of the headline changes per series in the date range.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY released_at DESC, record_id DESC) AS rn
  FROM indicator_months
),
filled AS (
  SELECT series_id, date,
    last_value(CASE WHEN isfinite(overall_index) THEN overall_index END IGNORE NULLS) OVER whole AS overall_index,
    last_value(CASE WHEN isfinite(food_and_beverage) THEN food_and_beverage END IGNORE NULLS) OVER whole AS food_and_beverage,
    last_value(CASE WHEN isfinite(non_food_and_services) THEN non_food_and_services END IGNORE NULLS) OVER whole AS non_food_and_services
  FROM latest WHERE rn = 1
  WINDOW whole AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
changes AS (
  SELECT series_id, date,
    100.0 * (overall_index / nullif(lag(overall_index, 1) OVER s, 0) - 1.0) AS overall_index_mom,
    100.0 * (food_and_beverage / nullif(lag(food_and_beverage, 1) OVER s, 0) - 1.0) AS food_and_beverage_mom,
    100.0 * (non_food_and_services / nullif(lag(non_food_and_services, 1) OVER s, 0) - 1.0) AS non_food_and_services_mom
  FROM filled WINDOW s AS (PARTITION BY series_id ORDER BY date)
),
done AS (
  SELECT series_id, date,
    coalesce(last_value(overall_index_mom IGNORE NULLS) OVER past, first_value(overall_index_mom IGNORE NULLS) OVER whole) AS overall_index_mom,
    coalesce(last_value(food_and_beverage_mom IGNORE NULLS) OVER past, first_value(food_and_beverage_mom IGNORE NULLS) OVER whole) AS food_and_beverage_mom,
    coalesce(last_value(non_food_and_services_mom IGNORE NULLS) OVER past, first_value(non_food_and_services_mom IGNORE NULLS) OVER whole) AS non_food_and_services_mom
  FROM changes
  WINDOW past AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    whole AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
kept AS (SELECT * FROM done WHERE date BETWEEN DATE '2019-01-01' AND DATE '2023-12-01'),
long AS (SELECT series_id, date, variable, value FROM kept UNPIVOT INCLUDE NULLS (value FOR variable IN (overall_index_mom, food_and_beverage_mom, non_food_and_services_mom))),
summary AS (
  SELECT series_id, variable, count(value)::DOUBLE AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
  FROM long GROUP BY series_id, variable
),
pairs AS (
  SELECT a.series_id, a.variable, b.variable AS item, a.value AS x, b.value AS y
  FROM long a JOIN long b USING (series_id, date)
),
head AS (
  SELECT series_id, overall_index_mom AS y, unnest(['monthly', 'quarterly', 'yearly', 'monthly_volatility']) AS section,
    unnest([month(date), quarter(date), year(date), month(date)]) AS item
  FROM kept
)
SELECT series_id, 'summary' AS section, variable, item, value
FROM summary UNPIVOT INCLUDE NULLS (value FOR item IN (count, mean, std, min, q25, q50, q75, max))
UNION ALL
SELECT series_id, 'correlation', variable, item,
  CASE WHEN min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL)
        AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL) THEN corr(y, x) END
FROM pairs GROUP BY series_id, variable, item
UNION ALL
SELECT series_id, section, 'overall_index_mom', item::VARCHAR, CASE WHEN section = 'monthly_volatility' THEN stddev_samp(y) ELSE avg(y) END
FROM head GROUP BY series_id, section, item
