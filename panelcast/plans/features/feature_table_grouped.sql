-- The grouped feature recipe on the panel's changes, filled forward then backward per series.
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
l0 AS (SELECT series_id, date, 100.0 * (last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS overall_index_mom, 100.0 * (last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS food_and_beverage_mom, 100.0 * (last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS non_food_and_services_mom, 100.0 * (last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS wholesale_price_index_mom, 100.0 * (last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS indian_cpi_mom, 100.0 * (last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS broad_money_m2_mom, 100.0 * (last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS domestic_credit_mom, 100.0 * (last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS private_sector_credit_mom, policy_rate FROM panel),
l1 AS (SELECT series_id, date, overall_index_mom, food_and_beverage_mom, non_food_and_services_mom, wholesale_price_index_mom, indian_cpi_mom, broad_money_m2_mom, domestic_credit_mom, private_sector_credit_mom, policy_rate, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter, sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos, sin(2 * pi() * quarter(date) / 4.0) AS quarter_sin, cos(2 * pi() * quarter(date) / 4.0) AS quarter_cos FROM l0),
l2 AS (SELECT *, lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_1, lag(food_and_beverage_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_2, lag(food_and_beverage_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_3, lag(food_and_beverage_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_6, lag(food_and_beverage_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_lag_12, lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_1, lag(non_food_and_services_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_2, lag(non_food_and_services_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_3, lag(non_food_and_services_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_6, lag(non_food_and_services_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_lag_12, lag(wholesale_price_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_1, lag(wholesale_price_index_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_2, lag(wholesale_price_index_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_3, lag(wholesale_price_index_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_6, lag(wholesale_price_index_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_lag_12, lag(indian_cpi_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_1, lag(indian_cpi_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_2, lag(indian_cpi_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_3, lag(indian_cpi_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_6, lag(indian_cpi_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_lag_12, lag(broad_money_m2_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_1, lag(broad_money_m2_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_2, lag(broad_money_m2_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_3, lag(broad_money_m2_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_6, lag(broad_money_m2_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS broad_money_m2_mom_lag_12, lag(domestic_credit_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_1, lag(domestic_credit_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_2, lag(domestic_credit_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_3, lag(domestic_credit_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_6, lag(domestic_credit_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS domestic_credit_mom_lag_12, lag(private_sector_credit_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_1, lag(private_sector_credit_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_2, lag(private_sector_credit_mom, 3) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_3, lag(private_sector_credit_mom, 6) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_6, lag(private_sector_credit_mom, 12) OVER (PARTITION BY series_id ORDER BY date) AS private_sector_credit_mom_lag_12, lag(policy_rate, 1) OVER (PARTITION BY series_id ORDER BY date) AS policy_rate_lag_1, lag(policy_rate, 2) OVER (PARTITION BY series_id ORDER BY date) AS policy_rate_lag_2, lag(policy_rate, 3) OVER (PARTITION BY series_id ORDER BY date) AS policy_rate_lag_3, lag(policy_rate, 6) OVER (PARTITION BY series_id ORDER BY date) AS policy_rate_lag_6, lag(policy_rate, 12) OVER (PARTITION BY series_id ORDER BY date) AS policy_rate_lag_12, CASE WHEN count(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS overall_index_mom_ma3, CASE WHEN count(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS overall_index_mom_vol3, CASE WHEN count(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS overall_index_mom_ma6, CASE WHEN count(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(overall_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS overall_index_mom_vol6, CASE WHEN count(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS food_and_beverage_mom_ma3, CASE WHEN count(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS food_and_beverage_mom_vol3, CASE WHEN count(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS food_and_beverage_mom_ma6, CASE WHEN count(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(food_and_beverage_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS food_and_beverage_mom_vol6, CASE WHEN count(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS non_food_and_services_mom_ma3, CASE WHEN count(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS non_food_and_services_mom_vol3, CASE WHEN count(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS non_food_and_services_mom_ma6, CASE WHEN count(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(non_food_and_services_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS non_food_and_services_mom_vol6, CASE WHEN count(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS wholesale_price_index_mom_ma3, CASE WHEN count(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS wholesale_price_index_mom_vol3, CASE WHEN count(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS wholesale_price_index_mom_ma6, CASE WHEN count(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(wholesale_price_index_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS wholesale_price_index_mom_vol6, CASE WHEN count(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS indian_cpi_mom_ma3, CASE WHEN count(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS indian_cpi_mom_vol3, CASE WHEN count(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN avg(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS indian_cpi_mom_ma6, CASE WHEN count(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN stddev_samp(indian_cpi_mom) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS indian_cpi_mom_vol6, food_and_beverage_mom * non_food_and_services_mom AS food_non_food_interaction, broad_money_m2_mom * domestic_credit_mom AS money_credit_interaction, overall_index_mom * policy_rate AS price_policy_interaction, food_and_beverage_mom - lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_momentum, (food_and_beverage_mom - lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date)) / nullif(lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date), 0) AS food_and_beverage_mom_roc, food_and_beverage_mom - 2 * lag(food_and_beverage_mom, 1) OVER (PARTITION BY series_id ORDER BY date) + lag(food_and_beverage_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS food_and_beverage_mom_acceleration, non_food_and_services_mom - lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_momentum, (non_food_and_services_mom - lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date)) / nullif(lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date), 0) AS non_food_and_services_mom_roc, non_food_and_services_mom - 2 * lag(non_food_and_services_mom, 1) OVER (PARTITION BY series_id ORDER BY date) + lag(non_food_and_services_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS non_food_and_services_mom_acceleration, wholesale_price_index_mom - lag(wholesale_price_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_momentum, (wholesale_price_index_mom - lag(wholesale_price_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date)) / nullif(lag(wholesale_price_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date), 0) AS wholesale_price_index_mom_roc, wholesale_price_index_mom - 2 * lag(wholesale_price_index_mom, 1) OVER (PARTITION BY series_id ORDER BY date) + lag(wholesale_price_index_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS wholesale_price_index_mom_acceleration, indian_cpi_mom - lag(indian_cpi_mom, 1) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_momentum, (indian_cpi_mom - lag(indian_cpi_mom, 1) OVER (PARTITION BY series_id ORDER BY date)) / nullif(lag(indian_cpi_mom, 1) OVER (PARTITION BY series_id ORDER BY date), 0) AS indian_cpi_mom_roc, indian_cpi_mom - 2 * lag(indian_cpi_mom, 1) OVER (PARTITION BY series_id ORDER BY date) + lag(indian_cpi_mom, 2) OVER (PARTITION BY series_id ORDER BY date) AS indian_cpi_mom_acceleration FROM l1)
SELECT series_id, date, coalesce(last_value(overall_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom, coalesce(last_value(food_and_beverage_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom, coalesce(last_value(non_food_and_services_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom, coalesce(last_value(wholesale_price_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom, coalesce(last_value(indian_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom, coalesce(last_value(broad_money_m2_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom, coalesce(last_value(domestic_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom, coalesce(last_value(private_sector_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom, coalesce(last_value(policy_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate, coalesce(last_value(month IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(month IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS month, coalesce(last_value(quarter IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(quarter IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS quarter, coalesce(last_value(month_sin IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(month_sin IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS month_sin, coalesce(last_value(month_cos IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(month_cos IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS month_cos, coalesce(last_value(quarter_sin IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(quarter_sin IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS quarter_sin, coalesce(last_value(quarter_cos IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(quarter_cos IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS quarter_cos, coalesce(last_value(food_and_beverage_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_1, coalesce(last_value(food_and_beverage_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_2, coalesce(last_value(food_and_beverage_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_3, coalesce(last_value(food_and_beverage_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_6, coalesce(last_value(food_and_beverage_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_lag_12, coalesce(last_value(non_food_and_services_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_1, coalesce(last_value(non_food_and_services_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_2, coalesce(last_value(non_food_and_services_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_3, coalesce(last_value(non_food_and_services_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_6, coalesce(last_value(non_food_and_services_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_lag_12, coalesce(last_value(wholesale_price_index_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_1, coalesce(last_value(wholesale_price_index_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_2, coalesce(last_value(wholesale_price_index_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_3, coalesce(last_value(wholesale_price_index_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_6, coalesce(last_value(wholesale_price_index_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_lag_12, coalesce(last_value(indian_cpi_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_1, coalesce(last_value(indian_cpi_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_2, coalesce(last_value(indian_cpi_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_3, coalesce(last_value(indian_cpi_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_6, coalesce(last_value(indian_cpi_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_lag_12, coalesce(last_value(broad_money_m2_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_1, coalesce(last_value(broad_money_m2_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_2, coalesce(last_value(broad_money_m2_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_3, coalesce(last_value(broad_money_m2_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_6, coalesce(last_value(broad_money_m2_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom_lag_12, coalesce(last_value(domestic_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_1, coalesce(last_value(domestic_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_2, coalesce(last_value(domestic_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_3, coalesce(last_value(domestic_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_6, coalesce(last_value(domestic_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom_lag_12, coalesce(last_value(private_sector_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_1, coalesce(last_value(private_sector_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_2, coalesce(last_value(private_sector_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_3, coalesce(last_value(private_sector_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_6, coalesce(last_value(private_sector_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom_lag_12, coalesce(last_value(policy_rate_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate_lag_1 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate_lag_1, coalesce(last_value(policy_rate_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate_lag_2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate_lag_2, coalesce(last_value(policy_rate_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate_lag_3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate_lag_3, coalesce(last_value(policy_rate_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate_lag_6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate_lag_6, coalesce(last_value(policy_rate_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate_lag_12 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate_lag_12, coalesce(last_value(overall_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_ma3, coalesce(last_value(overall_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_vol3, coalesce(last_value(overall_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_ma6, coalesce(last_value(overall_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(overall_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS overall_index_mom_vol6, coalesce(last_value(food_and_beverage_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_ma3, coalesce(last_value(food_and_beverage_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_vol3, coalesce(last_value(food_and_beverage_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_ma6, coalesce(last_value(food_and_beverage_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_vol6, coalesce(last_value(non_food_and_services_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_ma3, coalesce(last_value(non_food_and_services_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_vol3, coalesce(last_value(non_food_and_services_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_ma6, coalesce(last_value(non_food_and_services_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_vol6, coalesce(last_value(wholesale_price_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_ma3, coalesce(last_value(wholesale_price_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_vol3, coalesce(last_value(wholesale_price_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_ma6, coalesce(last_value(wholesale_price_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_vol6, coalesce(last_value(indian_cpi_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_ma3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_ma3, coalesce(last_value(indian_cpi_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_vol3 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_vol3, coalesce(last_value(indian_cpi_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_ma6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_ma6, coalesce(last_value(indian_cpi_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_vol6 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_vol6, coalesce(last_value(food_non_food_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_non_food_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_non_food_interaction, coalesce(last_value(money_credit_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(money_credit_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS money_credit_interaction, coalesce(last_value(price_policy_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(price_policy_interaction IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS price_policy_interaction, coalesce(last_value(food_and_beverage_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_momentum, coalesce(last_value(food_and_beverage_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_roc, coalesce(last_value(food_and_beverage_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom_acceleration, coalesce(last_value(non_food_and_services_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_momentum, coalesce(last_value(non_food_and_services_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_roc, coalesce(last_value(non_food_and_services_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom_acceleration, coalesce(last_value(wholesale_price_index_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_momentum, coalesce(last_value(wholesale_price_index_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_roc, coalesce(last_value(wholesale_price_index_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom_acceleration, coalesce(last_value(indian_cpi_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_momentum IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_momentum, coalesce(last_value(indian_cpi_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_roc IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_roc, coalesce(last_value(indian_cpi_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom_acceleration IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom_acceleration
FROM l2
