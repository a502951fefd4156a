-- The full feature table: calendar terms, changes, lags, rolling statistics, interactions and
-- technical terms of every series, then every column filled forward and backward.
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
l1 AS (SELECT series_id, date, overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter, sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos, sin(2 * pi() * quarter(date) / 4.0) AS quarter_sin, cos(2 * pi() * quarter(date) / 4.0) AS quarter_cos, 100.0 * (last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS overall_index_mom, 100.0 * (last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS overall_index_yoy, 100.0 * (last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS food_and_beverage_mom, 100.0 * (last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS food_and_beverage_yoy, 100.0 * (last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS non_food_and_services_mom, 100.0 * (last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS non_food_and_services_yoy, 100.0 * (last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS wholesale_price_index_mom, 100.0 * (last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS wholesale_price_index_yoy, 100.0 * (last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS salary_and_wage_rate_index_mom, 100.0 * (last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS salary_and_wage_rate_index_yoy, 100.0 * (last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS narrow_money_m1_mom, 100.0 * (last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS narrow_money_m1_yoy, 100.0 * (last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS broad_money_m2_mom, 100.0 * (last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS broad_money_m2_yoy, 100.0 * (last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS domestic_credit_mom, 100.0 * (last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS domestic_credit_yoy, 100.0 * (last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS private_sector_credit_mom, 100.0 * (last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS private_sector_credit_yoy, 100.0 * (last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS net_government_credit_mom, 100.0 * (last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS net_government_credit_yoy, 100.0 * (last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS government_expenditure_mom, 100.0 * (last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS government_expenditure_yoy, 100.0 * (last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS government_revenue_mom, 100.0 * (last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS government_revenue_yoy, 100.0 * (last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS import_values_mom, 100.0 * (last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS import_values_yoy, 100.0 * (last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS export_values_mom, 100.0 * (last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS export_values_yoy, 100.0 * (last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS remittance_inflow_mom, 100.0 * (last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS remittance_inflow_yoy, 100.0 * (last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS foreign_exchange_reserve_mom, 100.0 * (last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS foreign_exchange_reserve_yoy, 100.0 * (last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS indian_cpi_mom, 100.0 * (last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS indian_cpi_yoy, 100.0 * (last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS china_cpi_mom, 100.0 * (last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS china_cpi_yoy, 100.0 * (last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS usa_cpi_mom, 100.0 * (last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING), 0) - 1.0) AS usa_cpi_yoy FROM panel),
l2 AS (SELECT *, lag(overall_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS overall_index_mom_lag_1, lag(overall_index_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS overall_index_mom_lag_2, lag(overall_index_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS overall_index_mom_lag_3, lag(overall_index_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS overall_index_mom_lag_6, lag(overall_index_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS overall_index_mom_lag_12, lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_1, lag(food_and_beverage_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_2, lag(food_and_beverage_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_3, lag(food_and_beverage_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_6, lag(food_and_beverage_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_12, lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_1, lag(non_food_and_services_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_2, lag(non_food_and_services_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_3, lag(non_food_and_services_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_6, lag(non_food_and_services_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_12, lag(wholesale_price_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_1, lag(wholesale_price_index_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_2, lag(wholesale_price_index_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_3, lag(wholesale_price_index_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_6, lag(wholesale_price_index_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_12, lag(salary_and_wage_rate_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS salary_and_wage_rate_index_mom_lag_1, lag(salary_and_wage_rate_index_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS salary_and_wage_rate_index_mom_lag_2, lag(salary_and_wage_rate_index_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS salary_and_wage_rate_index_mom_lag_3, lag(salary_and_wage_rate_index_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS salary_and_wage_rate_index_mom_lag_6, lag(salary_and_wage_rate_index_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS salary_and_wage_rate_index_mom_lag_12, lag(narrow_money_m1_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS narrow_money_m1_mom_lag_1, lag(narrow_money_m1_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS narrow_money_m1_mom_lag_2, lag(narrow_money_m1_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS narrow_money_m1_mom_lag_3, lag(narrow_money_m1_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS narrow_money_m1_mom_lag_6, lag(narrow_money_m1_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS narrow_money_m1_mom_lag_12, lag(broad_money_m2_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_1, lag(broad_money_m2_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_2, lag(broad_money_m2_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_3, lag(broad_money_m2_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_6, lag(broad_money_m2_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_12, lag(domestic_credit_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_1, lag(domestic_credit_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_2, lag(domestic_credit_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_3, lag(domestic_credit_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_6, lag(domestic_credit_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_12, lag(private_sector_credit_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_1, lag(private_sector_credit_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_2, lag(private_sector_credit_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_3, lag(private_sector_credit_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_6, lag(private_sector_credit_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_12, lag(net_government_credit_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS net_government_credit_mom_lag_1, lag(net_government_credit_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS net_government_credit_mom_lag_2, lag(net_government_credit_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS net_government_credit_mom_lag_3, lag(net_government_credit_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS net_government_credit_mom_lag_6, lag(net_government_credit_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS net_government_credit_mom_lag_12, lag(government_expenditure_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS government_expenditure_mom_lag_1, lag(government_expenditure_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS government_expenditure_mom_lag_2, lag(government_expenditure_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS government_expenditure_mom_lag_3, lag(government_expenditure_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS government_expenditure_mom_lag_6, lag(government_expenditure_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS government_expenditure_mom_lag_12, lag(government_revenue_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS government_revenue_mom_lag_1, lag(government_revenue_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS government_revenue_mom_lag_2, lag(government_revenue_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS government_revenue_mom_lag_3, lag(government_revenue_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS government_revenue_mom_lag_6, lag(government_revenue_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS government_revenue_mom_lag_12, lag(import_values_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS import_values_mom_lag_1, lag(import_values_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS import_values_mom_lag_2, lag(import_values_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS import_values_mom_lag_3, lag(import_values_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS import_values_mom_lag_6, lag(import_values_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS import_values_mom_lag_12, lag(export_values_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS export_values_mom_lag_1, lag(export_values_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS export_values_mom_lag_2, lag(export_values_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS export_values_mom_lag_3, lag(export_values_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS export_values_mom_lag_6, lag(export_values_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS export_values_mom_lag_12, lag(remittance_inflow_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS remittance_inflow_mom_lag_1, lag(remittance_inflow_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS remittance_inflow_mom_lag_2, lag(remittance_inflow_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS remittance_inflow_mom_lag_3, lag(remittance_inflow_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS remittance_inflow_mom_lag_6, lag(remittance_inflow_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS remittance_inflow_mom_lag_12, lag(foreign_exchange_reserve_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS foreign_exchange_reserve_mom_lag_1, lag(foreign_exchange_reserve_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS foreign_exchange_reserve_mom_lag_2, lag(foreign_exchange_reserve_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS foreign_exchange_reserve_mom_lag_3, lag(foreign_exchange_reserve_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS foreign_exchange_reserve_mom_lag_6, lag(foreign_exchange_reserve_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS foreign_exchange_reserve_mom_lag_12, lag(indian_cpi_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_1, lag(indian_cpi_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_2, lag(indian_cpi_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_3, lag(indian_cpi_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_6, lag(indian_cpi_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_12, lag(china_cpi_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS china_cpi_mom_lag_1, lag(china_cpi_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS china_cpi_mom_lag_2, lag(china_cpi_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS china_cpi_mom_lag_3, lag(china_cpi_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS china_cpi_mom_lag_6, lag(china_cpi_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS china_cpi_mom_lag_12, lag(usa_cpi_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS usa_cpi_mom_lag_1, lag(usa_cpi_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS usa_cpi_mom_lag_2, lag(usa_cpi_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS usa_cpi_mom_lag_3, lag(usa_cpi_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS usa_cpi_mom_lag_6, lag(usa_cpi_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS usa_cpi_mom_lag_12, CASE WHEN count(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS overall_index_mom_ma3, CASE WHEN count(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS overall_index_mom_vol3, CASE WHEN count(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS overall_index_mom_ma6, CASE WHEN count(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS overall_index_mom_vol6, CASE WHEN count(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS food_and_beverage_mom_ma3, CASE WHEN count(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS food_and_beverage_mom_vol3, CASE WHEN count(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS food_and_beverage_mom_ma6, CASE WHEN count(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS food_and_beverage_mom_vol6, CASE WHEN count(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS non_food_and_services_mom_ma3, CASE WHEN count(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS non_food_and_services_mom_vol3, CASE WHEN count(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS non_food_and_services_mom_ma6, CASE WHEN count(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS non_food_and_services_mom_vol6, CASE WHEN count(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS wholesale_price_index_mom_ma3, CASE WHEN count(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS wholesale_price_index_mom_vol3, CASE WHEN count(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS wholesale_price_index_mom_ma6, CASE WHEN count(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS wholesale_price_index_mom_vol6, CASE WHEN count(salary_and_wage_rate_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(salary_and_wage_rate_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS salary_and_wage_rate_index_mom_ma3, CASE WHEN count(salary_and_wage_rate_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(salary_and_wage_rate_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS salary_and_wage_rate_index_mom_vol3, CASE WHEN count(salary_and_wage_rate_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(salary_and_wage_rate_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS salary_and_wage_rate_index_mom_ma6, CASE WHEN count(salary_and_wage_rate_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(salary_and_wage_rate_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS salary_and_wage_rate_index_mom_vol6, CASE WHEN count(narrow_money_m1_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(narrow_money_m1_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS narrow_money_m1_mom_ma3, CASE WHEN count(narrow_money_m1_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(narrow_money_m1_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS narrow_money_m1_mom_vol3, CASE WHEN count(narrow_money_m1_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(narrow_money_m1_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS narrow_money_m1_mom_ma6, CASE WHEN count(narrow_money_m1_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(narrow_money_m1_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS narrow_money_m1_mom_vol6, CASE WHEN count(broad_money_m2_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(broad_money_m2_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS broad_money_m2_mom_ma3, CASE WHEN count(broad_money_m2_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(broad_money_m2_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS broad_money_m2_mom_vol3, CASE WHEN count(broad_money_m2_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(broad_money_m2_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS broad_money_m2_mom_ma6, CASE WHEN count(broad_money_m2_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(broad_money_m2_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS broad_money_m2_mom_vol6, CASE WHEN count(domestic_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(domestic_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS domestic_credit_mom_ma3, CASE WHEN count(domestic_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(domestic_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS domestic_credit_mom_vol3, CASE WHEN count(domestic_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(domestic_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS domestic_credit_mom_ma6, CASE WHEN count(domestic_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(domestic_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS domestic_credit_mom_vol6, CASE WHEN count(private_sector_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(private_sector_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS private_sector_credit_mom_ma3, CASE WHEN count(private_sector_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(private_sector_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS private_sector_credit_mom_vol3, CASE WHEN count(private_sector_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(private_sector_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS private_sector_credit_mom_ma6, CASE WHEN count(private_sector_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(private_sector_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS private_sector_credit_mom_vol6, CASE WHEN count(net_government_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(net_government_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS net_government_credit_mom_ma3, CASE WHEN count(net_government_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(net_government_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS net_government_credit_mom_vol3, CASE WHEN count(net_government_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(net_government_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS net_government_credit_mom_ma6, CASE WHEN count(net_government_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(net_government_credit_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS net_government_credit_mom_vol6, CASE WHEN count(government_expenditure_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(government_expenditure_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS government_expenditure_mom_ma3, CASE WHEN count(government_expenditure_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(government_expenditure_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS government_expenditure_mom_vol3, CASE WHEN count(government_expenditure_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(government_expenditure_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS government_expenditure_mom_ma6, CASE WHEN count(government_expenditure_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(government_expenditure_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS government_expenditure_mom_vol6, CASE WHEN count(government_revenue_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(government_revenue_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS government_revenue_mom_ma3, CASE WHEN count(government_revenue_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(government_revenue_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS government_revenue_mom_vol3, CASE WHEN count(government_revenue_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(government_revenue_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS government_revenue_mom_ma6, CASE WHEN count(government_revenue_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(government_revenue_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS government_revenue_mom_vol6, CASE WHEN count(import_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(import_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS import_values_mom_ma3, CASE WHEN count(import_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(import_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS import_values_mom_vol3, CASE WHEN count(import_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(import_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS import_values_mom_ma6, CASE WHEN count(import_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(import_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS import_values_mom_vol6, CASE WHEN count(export_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(export_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS export_values_mom_ma3, CASE WHEN count(export_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(export_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS export_values_mom_vol3, CASE WHEN count(export_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(export_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS export_values_mom_ma6, CASE WHEN count(export_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(export_values_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS export_values_mom_vol6, CASE WHEN count(remittance_inflow_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(remittance_inflow_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS remittance_inflow_mom_ma3, CASE WHEN count(remittance_inflow_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(remittance_inflow_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS remittance_inflow_mom_vol3, CASE WHEN count(remittance_inflow_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(remittance_inflow_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS remittance_inflow_mom_ma6, CASE WHEN count(remittance_inflow_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(remittance_inflow_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS remittance_inflow_mom_vol6, CASE WHEN count(foreign_exchange_reserve_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(foreign_exchange_reserve_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS foreign_exchange_reserve_mom_ma3, CASE WHEN count(foreign_exchange_reserve_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(foreign_exchange_reserve_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS foreign_exchange_reserve_mom_vol3, CASE WHEN count(foreign_exchange_reserve_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(foreign_exchange_reserve_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS foreign_exchange_reserve_mom_ma6, CASE WHEN count(foreign_exchange_reserve_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(foreign_exchange_reserve_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS foreign_exchange_reserve_mom_vol6, CASE WHEN count(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS indian_cpi_mom_ma3, CASE WHEN count(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS indian_cpi_mom_vol3, CASE WHEN count(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS indian_cpi_mom_ma6, CASE WHEN count(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS indian_cpi_mom_vol6, CASE WHEN count(china_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(china_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS china_cpi_mom_ma3, CASE WHEN count(china_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(china_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS china_cpi_mom_vol3, CASE WHEN count(china_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(china_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS china_cpi_mom_ma6, CASE WHEN count(china_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(china_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS china_cpi_mom_vol6, CASE WHEN count(usa_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(usa_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS usa_cpi_mom_ma3, CASE WHEN count(usa_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(usa_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS usa_cpi_mom_vol3, CASE WHEN count(usa_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(usa_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS usa_cpi_mom_ma6, CASE WHEN count(usa_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(usa_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS usa_cpi_mom_vol6, food_and_beverage_mom * non_food_and_services_mom AS food_non_food_interaction, broad_money_m2_mom * domestic_credit_mom AS money_credit_interaction, overall_index_mom * policy_rate AS price_policy_interaction, overall_index_mom - lag(overall_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS overall_index_mom_momentum, (overall_index_mom - lag(overall_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date)) / nullif(lag(overall_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date), 0) AS overall_index_mom_roc, overall_index_mom - 2 * lag(overall_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date) + lag(overall_index_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS overall_index_mom_acceleration, food_and_beverage_mom - lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_momentum, (food_and_beverage_mom - lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date)) / nullif(lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date), 0) AS food_and_beverage_mom_roc, food_and_beverage_mom - 2 * lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date) + lag(food_and_beverage_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_acceleration, non_food_and_services_mom - lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_momentum, (non_food_and_services_mom - lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date)) / nullif(lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date), 0) AS non_food_and_services_mom_roc, non_food_and_services_mom - 2 * lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date) + lag(non_food_and_services_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_acceleration FROM l1)
SELECT series_id, date, coalesce(last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index, coalesce(last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage, coalesce(last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services, coalesce(last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index, coalesce(last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index, coalesce(last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1, coalesce(last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2, coalesce(last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit, coalesce(last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit, coalesce(last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit, coalesce(last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure, coalesce(last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue, coalesce(last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values, coalesce(last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values, coalesce(last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow, coalesce(last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve, coalesce(last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi, coalesce(last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi, coalesce(last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi, coalesce(last_value(policy_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate, coalesce(last_value(commercial_bank_lending_rates IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(commercial_bank_lending_rates IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS commercial_bank_lending_rates, coalesce(last_value(usd IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usd IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usd, coalesce(last_value(inr IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(inr IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS inr, coalesce(last_value(crude_oil_prices IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(crude_oil_prices IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS crude_oil_prices, coalesce(last_value(global_food_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(global_food_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS global_food_price_index, coalesce(last_value(agricultural_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(agricultural_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS agricultural_wages, coalesce(last_value(industrial_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(industrial_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS industrial_wages, coalesce(last_value(construction_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(construction_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS construction_wages, coalesce(last_value(fiscal_deficit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(fiscal_deficit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS fiscal_deficit, coalesce(last_value(trade_deficit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(trade_deficit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS trade_deficit, coalesce(last_value(agricultural_production_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(agricultural_production_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS agricultural_production_index, coalesce(last_value(industrial_production_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(industrial_production_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS industrial_production_index, coalesce(last_value(month IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(month IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS month, coalesce(last_value(quarter IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(quarter IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS quarter, coalesce(last_value(month_sin IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(month_sin IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS month_sin, coalesce(last_value(month_cos IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(month_cos IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS month_cos, coalesce(last_value(quarter_sin IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(quarter_sin IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS quarter_sin, coalesce(last_value(quarter_cos IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(quarter_cos IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS quarter_cos, coalesce(last_value(overall_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom, coalesce(last_value(overall_index_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_yoy, coalesce(last_value(food_and_beverage_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom, coalesce(last_value(food_and_beverage_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_yoy, coalesce(last_value(non_food_and_services_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom, coalesce(last_value(non_food_and_services_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_yoy, coalesce(last_value(wholesale_price_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom, coalesce(last_value(wholesale_price_index_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_yoy, coalesce(last_value(salary_and_wage_rate_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom, coalesce(last_value(salary_and_wage_rate_index_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_yoy, coalesce(last_value(narrow_money_m1_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom, coalesce(last_value(narrow_money_m1_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_yoy, coalesce(last_value(broad_money_m2_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom, coalesce(last_value(broad_money_m2_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_yoy, coalesce(last_value(domestic_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom, coalesce(last_value(domestic_credit_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_yoy, coalesce(last_value(private_sector_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom, coalesce(last_value(private_sector_credit_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_yoy, coalesce(last_value(net_government_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom, coalesce(last_value(net_government_credit_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_yoy, coalesce(last_value(government_expenditure_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom, coalesce(last_value(government_expenditure_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_yoy, coalesce(last_value(government_revenue_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom, coalesce(last_value(government_revenue_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_yoy, coalesce(last_value(import_values_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom, coalesce(last_value(import_values_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_yoy, coalesce(last_value(export_values_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom, coalesce(last_value(export_values_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_yoy, coalesce(last_value(remittance_inflow_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom, coalesce(last_value(remittance_inflow_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_yoy, coalesce(last_value(foreign_exchange_reserve_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom, coalesce(last_value(foreign_exchange_reserve_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_yoy, coalesce(last_value(indian_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom, coalesce(last_value(indian_cpi_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_yoy, coalesce(last_value(china_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom, coalesce(last_value(china_cpi_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_yoy, coalesce(last_value(usa_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom, coalesce(last_value(usa_cpi_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_yoy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_yoy, coalesce(last_value(overall_index_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_lag_1, coalesce(last_value(overall_index_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_lag_2, coalesce(last_value(overall_index_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_lag_3, coalesce(last_value(overall_index_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_lag_6, coalesce(last_value(overall_index_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_lag_12, coalesce(last_value(food_and_beverage_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_1, coalesce(last_value(food_and_beverage_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_2, coalesce(last_value(food_and_beverage_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_3, coalesce(last_value(food_and_beverage_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_6, coalesce(last_value(food_and_beverage_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_12, coalesce(last_value(non_food_and_services_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_1, coalesce(last_value(non_food_and_services_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_2, coalesce(last_value(non_food_and_services_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_3, coalesce(last_value(non_food_and_services_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_6, coalesce(last_value(non_food_and_services_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_12, coalesce(last_value(wholesale_price_index_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_1, coalesce(last_value(wholesale_price_index_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_2, coalesce(last_value(wholesale_price_index_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_3, coalesce(last_value(wholesale_price_index_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_6, coalesce(last_value(wholesale_price_index_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_12, coalesce(last_value(salary_and_wage_rate_index_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_lag_1, coalesce(last_value(salary_and_wage_rate_index_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_lag_2, coalesce(last_value(salary_and_wage_rate_index_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_lag_3, coalesce(last_value(salary_and_wage_rate_index_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_lag_6, coalesce(last_value(salary_and_wage_rate_index_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_lag_12, coalesce(last_value(narrow_money_m1_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_lag_1, coalesce(last_value(narrow_money_m1_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_lag_2, coalesce(last_value(narrow_money_m1_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_lag_3, coalesce(last_value(narrow_money_m1_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_lag_6, coalesce(last_value(narrow_money_m1_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_lag_12, coalesce(last_value(broad_money_m2_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_1, coalesce(last_value(broad_money_m2_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_2, coalesce(last_value(broad_money_m2_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_3, coalesce(last_value(broad_money_m2_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_6, coalesce(last_value(broad_money_m2_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_12, coalesce(last_value(domestic_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_1, coalesce(last_value(domestic_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_2, coalesce(last_value(domestic_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_3, coalesce(last_value(domestic_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_6, coalesce(last_value(domestic_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_12, coalesce(last_value(private_sector_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_1, coalesce(last_value(private_sector_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_2, coalesce(last_value(private_sector_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_3, coalesce(last_value(private_sector_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_6, coalesce(last_value(private_sector_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_12, coalesce(last_value(net_government_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_lag_1, coalesce(last_value(net_government_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_lag_2, coalesce(last_value(net_government_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_lag_3, coalesce(last_value(net_government_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_lag_6, coalesce(last_value(net_government_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_lag_12, coalesce(last_value(government_expenditure_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_lag_1, coalesce(last_value(government_expenditure_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_lag_2, coalesce(last_value(government_expenditure_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_lag_3, coalesce(last_value(government_expenditure_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_lag_6, coalesce(last_value(government_expenditure_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_lag_12, coalesce(last_value(government_revenue_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_lag_1, coalesce(last_value(government_revenue_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_lag_2, coalesce(last_value(government_revenue_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_lag_3, coalesce(last_value(government_revenue_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_lag_6, coalesce(last_value(government_revenue_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_lag_12, coalesce(last_value(import_values_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_lag_1, coalesce(last_value(import_values_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_lag_2, coalesce(last_value(import_values_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_lag_3, coalesce(last_value(import_values_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_lag_6, coalesce(last_value(import_values_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_lag_12, coalesce(last_value(export_values_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_lag_1, coalesce(last_value(export_values_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_lag_2, coalesce(last_value(export_values_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_lag_3, coalesce(last_value(export_values_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_lag_6, coalesce(last_value(export_values_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_lag_12, coalesce(last_value(remittance_inflow_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_lag_1, coalesce(last_value(remittance_inflow_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_lag_2, coalesce(last_value(remittance_inflow_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_lag_3, coalesce(last_value(remittance_inflow_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_lag_6, coalesce(last_value(remittance_inflow_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_lag_12, coalesce(last_value(foreign_exchange_reserve_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_lag_1, coalesce(last_value(foreign_exchange_reserve_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_lag_2, coalesce(last_value(foreign_exchange_reserve_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_lag_3, coalesce(last_value(foreign_exchange_reserve_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_lag_6, coalesce(last_value(foreign_exchange_reserve_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_lag_12, coalesce(last_value(indian_cpi_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_1, coalesce(last_value(indian_cpi_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_2, coalesce(last_value(indian_cpi_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_3, coalesce(last_value(indian_cpi_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_6, coalesce(last_value(indian_cpi_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_12, coalesce(last_value(china_cpi_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_lag_1, coalesce(last_value(china_cpi_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_lag_2, coalesce(last_value(china_cpi_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_lag_3, coalesce(last_value(china_cpi_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_lag_6, coalesce(last_value(china_cpi_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_lag_12, coalesce(last_value(usa_cpi_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_lag_1, coalesce(last_value(usa_cpi_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_lag_2, coalesce(last_value(usa_cpi_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_lag_3, coalesce(last_value(usa_cpi_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_lag_6, coalesce(last_value(usa_cpi_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_lag_12, coalesce(last_value(overall_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_ma3, coalesce(last_value(overall_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_vol3, coalesce(last_value(overall_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_ma6, coalesce(last_value(overall_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_vol6, coalesce(last_value(food_and_beverage_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_ma3, coalesce(last_value(food_and_beverage_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_vol3, coalesce(last_value(food_and_beverage_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_ma6, coalesce(last_value(food_and_beverage_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_vol6, coalesce(last_value(non_food_and_services_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_ma3, coalesce(last_value(non_food_and_services_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_vol3, coalesce(last_value(non_food_and_services_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_ma6, coalesce(last_value(non_food_and_services_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_vol6, coalesce(last_value(wholesale_price_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_ma3, coalesce(last_value(wholesale_price_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_vol3, coalesce(last_value(wholesale_price_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_ma6, coalesce(last_value(wholesale_price_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_vol6, coalesce(last_value(salary_and_wage_rate_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_ma3, coalesce(last_value(salary_and_wage_rate_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_vol3, coalesce(last_value(salary_and_wage_rate_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_ma6, coalesce(last_value(salary_and_wage_rate_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom_vol6, coalesce(last_value(narrow_money_m1_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_ma3, coalesce(last_value(narrow_money_m1_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_vol3, coalesce(last_value(narrow_money_m1_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_ma6, coalesce(last_value(narrow_money_m1_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom_vol6, coalesce(last_value(broad_money_m2_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_ma3, coalesce(last_value(broad_money_m2_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_vol3, coalesce(last_value(broad_money_m2_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_ma6, coalesce(last_value(broad_money_m2_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_vol6, coalesce(last_value(domestic_credit_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_ma3, coalesce(last_value(domestic_credit_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_vol3, coalesce(last_value(domestic_credit_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_ma6, coalesce(last_value(domestic_credit_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_vol6, coalesce(last_value(private_sector_credit_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_ma3, coalesce(last_value(private_sector_credit_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_vol3, coalesce(last_value(private_sector_credit_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_ma6, coalesce(last_value(private_sector_credit_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_vol6, coalesce(last_value(net_government_credit_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_ma3, coalesce(last_value(net_government_credit_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_vol3, coalesce(last_value(net_government_credit_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_ma6, coalesce(last_value(net_government_credit_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom_vol6, coalesce(last_value(government_expenditure_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_ma3, coalesce(last_value(government_expenditure_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_vol3, coalesce(last_value(government_expenditure_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_ma6, coalesce(last_value(government_expenditure_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom_vol6, coalesce(last_value(government_revenue_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_ma3, coalesce(last_value(government_revenue_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_vol3, coalesce(last_value(government_revenue_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_ma6, coalesce(last_value(government_revenue_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom_vol6, coalesce(last_value(import_values_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_ma3, coalesce(last_value(import_values_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_vol3, coalesce(last_value(import_values_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_ma6, coalesce(last_value(import_values_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom_vol6, coalesce(last_value(export_values_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_ma3, coalesce(last_value(export_values_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_vol3, coalesce(last_value(export_values_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_ma6, coalesce(last_value(export_values_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom_vol6, coalesce(last_value(remittance_inflow_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_ma3, coalesce(last_value(remittance_inflow_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_vol3, coalesce(last_value(remittance_inflow_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_ma6, coalesce(last_value(remittance_inflow_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom_vol6, coalesce(last_value(foreign_exchange_reserve_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_ma3, coalesce(last_value(foreign_exchange_reserve_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_vol3, coalesce(last_value(foreign_exchange_reserve_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_ma6, coalesce(last_value(foreign_exchange_reserve_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom_vol6, coalesce(last_value(indian_cpi_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_ma3, coalesce(last_value(indian_cpi_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_vol3, coalesce(last_value(indian_cpi_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_ma6, coalesce(last_value(indian_cpi_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_vol6, coalesce(last_value(china_cpi_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_ma3, coalesce(last_value(china_cpi_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_vol3, coalesce(last_value(china_cpi_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_ma6, coalesce(last_value(china_cpi_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom_vol6, coalesce(last_value(usa_cpi_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_ma3, coalesce(last_value(usa_cpi_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_vol3, coalesce(last_value(usa_cpi_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_ma6, coalesce(last_value(usa_cpi_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom_vol6, coalesce(last_value(food_non_food_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_non_food_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_non_food_interaction, coalesce(last_value(money_credit_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(money_credit_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS money_credit_interaction, coalesce(last_value(price_policy_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(price_policy_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS price_policy_interaction, coalesce(last_value(overall_index_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_momentum, coalesce(last_value(overall_index_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_roc, coalesce(last_value(overall_index_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_acceleration, coalesce(last_value(food_and_beverage_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_momentum, coalesce(last_value(food_and_beverage_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_roc, coalesce(last_value(food_and_beverage_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_acceleration, coalesce(last_value(non_food_and_services_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_momentum, coalesce(last_value(non_food_and_services_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_roc, coalesce(last_value(non_food_and_services_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_acceleration
FROM l2
