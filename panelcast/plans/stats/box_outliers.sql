-- Box statistics of month-on-month changes per series and change indicator.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY released_at DESC, record_id DESC) AS rn
  FROM indicator_months
),
panel AS (
  SELECT series_id, date, economy_code, released_at, record_id,
    CASE WHEN isfinite(overall_index) THEN overall_index END AS overall_index,
    CASE WHEN isfinite(food_and_beverage) THEN food_and_beverage END AS food_and_beverage,
    CASE WHEN isfinite(non_food_and_services) THEN non_food_and_services END AS non_food_and_services,
    CASE WHEN isfinite(wholesale_price_index) THEN wholesale_price_index END AS wholesale_price_index,
    CASE WHEN isfinite(salary_and_wage_rate_index) THEN salary_and_wage_rate_index END AS salary_and_wage_rate_index,
    CASE WHEN isfinite(narrow_money_m1) THEN narrow_money_m1 END AS narrow_money_m1,
    CASE WHEN isfinite(broad_money_m2) THEN broad_money_m2 END AS broad_money_m2,
    CASE WHEN isfinite(domestic_credit) THEN domestic_credit END AS domestic_credit,
    CASE WHEN isfinite(private_sector_credit) THEN private_sector_credit END AS private_sector_credit,
    CASE WHEN isfinite(net_government_credit) THEN net_government_credit END AS net_government_credit,
    CASE WHEN isfinite(government_expenditure) THEN government_expenditure END AS government_expenditure,
    CASE WHEN isfinite(government_revenue) THEN government_revenue END AS government_revenue,
    CASE WHEN isfinite(import_values) THEN import_values END AS import_values,
    CASE WHEN isfinite(export_values) THEN export_values END AS export_values,
    CASE WHEN isfinite(remittance_inflow) THEN remittance_inflow END AS remittance_inflow,
    CASE WHEN isfinite(foreign_exchange_reserve) THEN foreign_exchange_reserve END AS foreign_exchange_reserve,
    CASE WHEN isfinite(indian_cpi) THEN indian_cpi END AS indian_cpi,
    CASE WHEN isfinite(china_cpi) THEN china_cpi END AS china_cpi,
    CASE WHEN isfinite(usa_cpi) THEN usa_cpi END AS usa_cpi,
    CASE WHEN isfinite(policy_rate) THEN policy_rate END AS policy_rate,
    CASE WHEN isfinite(commercial_bank_lending_rates) THEN commercial_bank_lending_rates END AS commercial_bank_lending_rates,
    CASE WHEN isfinite(usd) THEN usd END AS usd,
    CASE WHEN isfinite(inr) THEN inr END AS inr,
    CASE WHEN isfinite(crude_oil_prices) THEN crude_oil_prices END AS crude_oil_prices,
    CASE WHEN isfinite(global_food_price_index) THEN global_food_price_index END AS global_food_price_index,
    CASE WHEN isfinite(agricultural_wages) THEN agricultural_wages END AS agricultural_wages,
    CASE WHEN isfinite(industrial_wages) THEN industrial_wages END AS industrial_wages,
    CASE WHEN isfinite(construction_wages) THEN construction_wages END AS construction_wages,
    CASE WHEN isfinite(fiscal_deficit) THEN fiscal_deficit END AS fiscal_deficit,
    CASE WHEN isfinite(trade_deficit) THEN trade_deficit END AS trade_deficit,
    CASE WHEN isfinite(agricultural_production_index) THEN agricultural_production_index END AS agricultural_production_index,
    CASE WHEN isfinite(industrial_production_index) THEN industrial_production_index END AS industrial_production_index
  FROM latest WHERE rn = 1
),
chg AS (
  SELECT series_id, date,
    100.0 * (last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS overall_index,
    100.0 * (last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS food_and_beverage,
    100.0 * (last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS non_food_and_services,
    100.0 * (last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS wholesale_price_index,
    100.0 * (last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS salary_and_wage_rate_index,
    100.0 * (last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS narrow_money_m1,
    100.0 * (last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS broad_money_m2,
    100.0 * (last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS domestic_credit,
    100.0 * (last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS private_sector_credit,
    100.0 * (last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS net_government_credit,
    100.0 * (last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS government_expenditure,
    100.0 * (last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS government_revenue,
    100.0 * (last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS import_values,
    100.0 * (last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS export_values,
    100.0 * (last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS remittance_inflow,
    100.0 * (last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS foreign_exchange_reserve,
    100.0 * (last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS indian_cpi,
    100.0 * (last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS china_cpi,
    100.0 * (last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS usa_cpi
  FROM panel
),
long AS (SELECT * FROM chg UNPIVOT (value FOR indicator IN (overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi))),
q AS (
  SELECT series_id, indicator, count(value) AS n, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long WHERE value IS NOT NULL GROUP BY series_id, indicator
)
SELECT q.series_id, q.indicator, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN long l ON l.series_id = q.series_id AND l.indicator = q.indicator AND l.value IS NOT NULL
GROUP BY q.series_id, q.indicator, q.n, q.q1, q.median, q.q3
