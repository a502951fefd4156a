-- Quality report per series and indicator over the values as delivered.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY released_at DESC, record_id DESC) AS rn
  FROM indicator_months
),
panel AS (SELECT * EXCLUDE (rn) FROM latest WHERE rn = 1),
vals AS (SELECT series_id, date, overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index FROM panel),
long AS (SELECT * FROM vals UNPIVOT INCLUDE NULLS (value FOR indicator IN (overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index))),
agg AS (
  SELECT series_id, indicator,
    count(*) AS n_rows,
    count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing,
    count(*) FILTER (WHERE value IS NOT NULL AND isinf(value)) AS n_infinite,
    count(*) FILTER (WHERE isfinite(value)) AS n_finite,
    min(value) FILTER (WHERE isfinite(value)) AS lo,
    max(value) FILTER (WHERE isfinite(value)) AS hi
  FROM long GROUP BY series_id, indicator
)
SELECT series_id, indicator, n_rows, n_missing, n_infinite, n_finite,
  CASE WHEN n_finite > 0 THEN lo = hi END AS is_constant,
  CASE WHEN n_finite = 0 THEN 'empty'
       WHEN n_missing > 0 OR n_infinite > 0 OR (n_finite > 0 AND lo = hi) THEN 'warning'
       ELSE 'ok' END AS status
FROM agg
