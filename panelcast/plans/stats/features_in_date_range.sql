-- Changes, a lag and rolling terms over the whole history, filled, then cut to the date range.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY released_at DESC, record_id DESC) AS rn
  FROM indicator_months
),
filled AS (
  SELECT series_id, date,
    last_value(CASE WHEN isfinite(overall_index) THEN overall_index END IGNORE NULLS) OVER whole AS overall_index,
    last_value(CASE WHEN isfinite(food_and_beverage) THEN food_and_beverage END IGNORE NULLS) OVER whole AS food_and_beverage,
    last_value(CASE WHEN isfinite(non_food_and_services) THEN non_food_and_services END IGNORE NULLS) OVER whole AS non_food_and_services,
    last_value(CASE WHEN isfinite(wholesale_price_index) THEN wholesale_price_index END IGNORE NULLS) OVER whole AS wholesale_price_index,
    last_value(CASE WHEN isfinite(broad_money_m2) THEN broad_money_m2 END IGNORE NULLS) OVER whole AS broad_money_m2,
    last_value(CASE WHEN isfinite(indian_cpi) THEN indian_cpi END IGNORE NULLS) OVER whole AS indian_cpi
  FROM latest WHERE rn = 1
  WINDOW whole AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
changes AS (
  SELECT series_id, date,
    100.0 * (overall_index / nullif(lag(overall_index, 1) OVER s, 0) - 1.0) AS overall_index_mom,
    100.0 * (food_and_beverage / nullif(lag(food_and_beverage, 1) OVER s, 0) - 1.0) AS food_and_beverage_mom,
    100.0 * (non_food_and_services / nullif(lag(non_food_and_services, 1) OVER s, 0) - 1.0) AS non_food_and_services_mom,
    100.0 * (wholesale_price_index / nullif(lag(wholesale_price_index, 1) OVER s, 0) - 1.0) AS wholesale_price_index_mom,
    100.0 * (broad_money_m2 / nullif(lag(broad_money_m2, 1) OVER s, 0) - 1.0) AS broad_money_m2_mom,
    100.0 * (indian_cpi / nullif(lag(indian_cpi, 1) OVER s, 0) - 1.0) AS indian_cpi_mom,
    100.0 * (overall_index / nullif(lag(overall_index, 12) OVER s, 0) - 1.0) AS overall_index_yoy
  FROM filled WINDOW s AS (PARTITION BY series_id ORDER BY date)
),
terms AS (
  SELECT *, lag(overall_index_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS overall_index_mom_lag_12,
    CASE WHEN count(overall_index_mom) OVER six = 6 THEN avg(overall_index_mom) OVER six END AS overall_index_mom_ma6,
    CASE WHEN count(overall_index_mom) OVER six = 6 THEN stddev_samp(overall_index_mom) OVER six END AS overall_index_mom_vol6
  FROM changes WINDOW six AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
),
done AS (
  SELECT series_id, date,
    coalesce(last_value(overall_index_mom IGNORE NULLS) OVER past, first_value(overall_index_mom IGNORE NULLS) OVER whole) AS overall_index_mom,
    coalesce(last_value(overall_index_yoy IGNORE NULLS) OVER past, first_value(overall_index_yoy IGNORE NULLS) OVER whole) AS overall_index_yoy,
    coalesce(last_value(food_and_beverage_mom IGNORE NULLS) OVER past, first_value(food_and_beverage_mom IGNORE NULLS) OVER whole) AS food_and_beverage_mom,
    coalesce(last_value(non_food_and_services_mom IGNORE NULLS) OVER past, first_value(non_food_and_services_mom IGNORE NULLS) OVER whole) AS non_food_and_services_mom,
    coalesce(last_value(wholesale_price_index_mom IGNORE NULLS) OVER past, first_value(wholesale_price_index_mom IGNORE NULLS) OVER whole) AS wholesale_price_index_mom,
    coalesce(last_value(broad_money_m2_mom IGNORE NULLS) OVER past, first_value(broad_money_m2_mom IGNORE NULLS) OVER whole) AS broad_money_m2_mom,
    coalesce(last_value(indian_cpi_mom IGNORE NULLS) OVER past, first_value(indian_cpi_mom IGNORE NULLS) OVER whole) AS indian_cpi_mom,
    coalesce(last_value(overall_index_mom_lag_12 IGNORE NULLS) OVER past, first_value(overall_index_mom_lag_12 IGNORE NULLS) OVER whole) AS overall_index_mom_lag_12,
    coalesce(last_value(overall_index_mom_ma6 IGNORE NULLS) OVER past, first_value(overall_index_mom_ma6 IGNORE NULLS) OVER whole) AS overall_index_mom_ma6,
    coalesce(last_value(overall_index_mom_vol6 IGNORE NULLS) OVER past, first_value(overall_index_mom_vol6 IGNORE NULLS) OVER whole) AS overall_index_mom_vol6
  FROM terms
  WINDOW past AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    whole AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT * FROM done WHERE date BETWEEN DATE '2019-01-01' AND DATE '2023-12-01'
