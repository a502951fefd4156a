-- Every filled indicator and change column projected twelve months along its drift over the last 12 rows.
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
chg AS (SELECT series_id, date, overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index, 100.0 * (last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS overall_index_mom, 100.0 * (last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS food_and_beverage_mom, 100.0 * (last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS non_food_and_services_mom, 100.0 * (last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS wholesale_price_index_mom, 100.0 * (last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS salary_and_wage_rate_index_mom, 100.0 * (last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS narrow_money_m1_mom, 100.0 * (last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS broad_money_m2_mom, 100.0 * (last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS domestic_credit_mom, 100.0 * (last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS private_sector_credit_mom, 100.0 * (last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS net_government_credit_mom, 100.0 * (last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS government_expenditure_mom, 100.0 * (last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS government_revenue_mom, 100.0 * (last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS import_values_mom, 100.0 * (last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS export_values_mom, 100.0 * (last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS remittance_inflow_mom, 100.0 * (last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS foreign_exchange_reserve_mom, 100.0 * (last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS indian_cpi_mom, 100.0 * (last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS china_cpi_mom, 100.0 * (last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS usa_cpi_mom FROM panel),
filled AS (SELECT series_id, date, coalesce(last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index, coalesce(last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage, coalesce(last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services, coalesce(last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index, coalesce(last_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index, coalesce(last_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1, coalesce(last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2, coalesce(last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit, coalesce(last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit, coalesce(last_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit, coalesce(last_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure, coalesce(last_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue, coalesce(last_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values, coalesce(last_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values, coalesce(last_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow, coalesce(last_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve, coalesce(last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi, coalesce(last_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi, coalesce(last_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi, coalesce(last_value(policy_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate, coalesce(last_value(commercial_bank_lending_rates IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(commercial_bank_lending_rates IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS commercial_bank_lending_rates, coalesce(last_value(usd IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usd IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usd, coalesce(last_value(inr IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(inr IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS inr, coalesce(last_value(crude_oil_prices IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(crude_oil_prices IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS crude_oil_prices, coalesce(last_value(global_food_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(global_food_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS global_food_price_index, coalesce(last_value(agricultural_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(agricultural_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS agricultural_wages, coalesce(last_value(industrial_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(industrial_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS industrial_wages, coalesce(last_value(construction_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(construction_wages IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS construction_wages, coalesce(last_value(fiscal_deficit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(fiscal_deficit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS fiscal_deficit, coalesce(last_value(trade_deficit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(trade_deficit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS trade_deficit, coalesce(last_value(agricultural_production_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(agricultural_production_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS agricultural_production_index, coalesce(last_value(industrial_production_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(industrial_production_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS industrial_production_index, coalesce(last_value(overall_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom, coalesce(last_value(food_and_beverage_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom, coalesce(last_value(non_food_and_services_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom, coalesce(last_value(wholesale_price_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom, coalesce(last_value(salary_and_wage_rate_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(salary_and_wage_rate_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS salary_and_wage_rate_index_mom, coalesce(last_value(narrow_money_m1_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(narrow_money_m1_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS narrow_money_m1_mom, coalesce(last_value(broad_money_m2_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom, coalesce(last_value(domestic_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom, coalesce(last_value(private_sector_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom, coalesce(last_value(net_government_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(net_government_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS net_government_credit_mom, coalesce(last_value(government_expenditure_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_expenditure_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_expenditure_mom, coalesce(last_value(government_revenue_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(government_revenue_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS government_revenue_mom, coalesce(last_value(import_values_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(import_values_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS import_values_mom, coalesce(last_value(export_values_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(export_values_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS export_values_mom, coalesce(last_value(remittance_inflow_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(remittance_inflow_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS remittance_inflow_mom, coalesce(last_value(foreign_exchange_reserve_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(foreign_exchange_reserve_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS foreign_exchange_reserve_mom, coalesce(last_value(indian_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom, coalesce(last_value(china_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(china_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS china_cpi_mom, coalesce(last_value(usa_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usa_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usa_cpi_mom FROM chg),
pos AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS r FROM filled),
long AS (SELECT * FROM pos UNPIVOT INCLUDE NULLS (value FOR column_name IN (overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index, overall_index_mom, food_and_beverage_mom, non_food_and_services_mom, wholesale_price_index_mom, salary_and_wage_rate_index_mom, narrow_money_m1_mom, broad_money_m2_mom, domestic_credit_mom, private_sector_credit_mom, net_government_credit_mom, government_expenditure_mom, government_revenue_mom, import_values_mom, export_values_mom, remittance_inflow_mom, foreign_exchange_reserve_mom, indian_cpi_mom, china_cpi_mom, usa_cpi_mom))),
ends AS (
  SELECT l.series_id, l.date AS last_date, l.column_name, l.value AS L, e.value AS E
  FROM long l LEFT JOIN long e ON e.series_id = l.series_id AND e.column_name = l.column_name AND e.r = 12
  WHERE l.r = 1
),
steps AS (SELECT ends.*, h, L + h * (L - E) / 12.0 AS v, L + (h - 1) * (L - E) / 12.0 AS v0 FROM ends CROSS JOIN range(1, 13) AS s(h))
SELECT series_id, CAST(h AS INTEGER) AS step,
  CAST(last_day(date_trunc('month', last_date) + to_months(CAST(h AS INTEGER))) AS DATE) AS date, column_name,
  CASE WHEN L IS NULL OR E IS NULL THEN NULL
       WHEN column_name LIKE '%\_mom' ESCAPE '\' THEN CASE WHEN v0 = 0 THEN 0.0 ELSE 100.0 * (v - v0) / abs(v0) END
       ELSE v END AS value
FROM steps
