-- Model features scaled by the median and IQR of each series' training rows.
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
raw AS (SELECT series_id, date, 100.0 * (last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(food_and_beverage IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS food_and_beverage_mom, 100.0 * (last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(non_food_and_services IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS non_food_and_services_mom, 100.0 * (last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(wholesale_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS wholesale_price_index_mom, 100.0 * (last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(indian_cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS indian_cpi_mom, 100.0 * (last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(broad_money_m2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS broad_money_m2_mom, 100.0 * (last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(domestic_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS domestic_credit_mom, 100.0 * (last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(private_sector_credit IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS private_sector_credit_mom, policy_rate AS policy_rate, usd AS usd, inr AS inr, crude_oil_prices AS crude_oil_prices, global_food_price_index AS global_food_price_index FROM panel),
filled AS (SELECT series_id, date, coalesce(last_value(food_and_beverage_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(food_and_beverage_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS food_and_beverage_mom, coalesce(last_value(non_food_and_services_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(non_food_and_services_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS non_food_and_services_mom, coalesce(last_value(wholesale_price_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(wholesale_price_index_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS wholesale_price_index_mom, coalesce(last_value(indian_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(indian_cpi_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS indian_cpi_mom, coalesce(last_value(broad_money_m2_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(broad_money_m2_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS broad_money_m2_mom, coalesce(last_value(domestic_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(domestic_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS domestic_credit_mom, coalesce(last_value(private_sector_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(private_sector_credit_mom IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS private_sector_credit_mom, coalesce(last_value(policy_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(policy_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS policy_rate, coalesce(last_value(usd IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(usd IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS usd, coalesce(last_value(inr IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(inr IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS inr, coalesce(last_value(crude_oil_prices IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(crude_oil_prices IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS crude_oil_prices, coalesce(last_value(global_food_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(global_food_price_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS global_food_price_index FROM raw),
fit AS (
  SELECT series_id,
    quantile_cont(food_and_beverage_mom, 0.5) AS med_food_and_beverage_mom, quantile_cont(food_and_beverage_mom, 0.75) - quantile_cont(food_and_beverage_mom, 0.25) AS iqr_food_and_beverage_mom,
    quantile_cont(non_food_and_services_mom, 0.5) AS med_non_food_and_services_mom, quantile_cont(non_food_and_services_mom, 0.75) - quantile_cont(non_food_and_services_mom, 0.25) AS iqr_non_food_and_services_mom,
    quantile_cont(wholesale_price_index_mom, 0.5) AS med_wholesale_price_index_mom, quantile_cont(wholesale_price_index_mom, 0.75) - quantile_cont(wholesale_price_index_mom, 0.25) AS iqr_wholesale_price_index_mom,
    quantile_cont(indian_cpi_mom, 0.5) AS med_indian_cpi_mom, quantile_cont(indian_cpi_mom, 0.75) - quantile_cont(indian_cpi_mom, 0.25) AS iqr_indian_cpi_mom,
    quantile_cont(broad_money_m2_mom, 0.5) AS med_broad_money_m2_mom, quantile_cont(broad_money_m2_mom, 0.75) - quantile_cont(broad_money_m2_mom, 0.25) AS iqr_broad_money_m2_mom,
    quantile_cont(domestic_credit_mom, 0.5) AS med_domestic_credit_mom, quantile_cont(domestic_credit_mom, 0.75) - quantile_cont(domestic_credit_mom, 0.25) AS iqr_domestic_credit_mom,
    quantile_cont(private_sector_credit_mom, 0.5) AS med_private_sector_credit_mom, quantile_cont(private_sector_credit_mom, 0.75) - quantile_cont(private_sector_credit_mom, 0.25) AS iqr_private_sector_credit_mom,
    quantile_cont(policy_rate, 0.5) AS med_policy_rate, quantile_cont(policy_rate, 0.75) - quantile_cont(policy_rate, 0.25) AS iqr_policy_rate,
    quantile_cont(usd, 0.5) AS med_usd, quantile_cont(usd, 0.75) - quantile_cont(usd, 0.25) AS iqr_usd,
    quantile_cont(inr, 0.5) AS med_inr, quantile_cont(inr, 0.75) - quantile_cont(inr, 0.25) AS iqr_inr,
    quantile_cont(crude_oil_prices, 0.5) AS med_crude_oil_prices, quantile_cont(crude_oil_prices, 0.75) - quantile_cont(crude_oil_prices, 0.25) AS iqr_crude_oil_prices,
    quantile_cont(global_food_price_index, 0.5) AS med_global_food_price_index, quantile_cont(global_food_price_index, 0.75) - quantile_cont(global_food_price_index, 0.25) AS iqr_global_food_price_index
  FROM filled WHERE date < DATE '2023-06-01' GROUP BY series_id
)
SELECT f.series_id, f.date, CASE WHEN f.date < DATE '2023-06-01' THEN 'train' ELSE 'test' END AS split,
  (f.food_and_beverage_mom - s.med_food_and_beverage_mom) / CASE WHEN s.iqr_food_and_beverage_mom = 0 THEN 1.0 ELSE s.iqr_food_and_beverage_mom END AS food_and_beverage_mom,
  (f.non_food_and_services_mom - s.med_non_food_and_services_mom) / CASE WHEN s.iqr_non_food_and_services_mom = 0 THEN 1.0 ELSE s.iqr_non_food_and_services_mom END AS non_food_and_services_mom,
  (f.wholesale_price_index_mom - s.med_wholesale_price_index_mom) / CASE WHEN s.iqr_wholesale_price_index_mom = 0 THEN 1.0 ELSE s.iqr_wholesale_price_index_mom END AS wholesale_price_index_mom,
  (f.indian_cpi_mom - s.med_indian_cpi_mom) / CASE WHEN s.iqr_indian_cpi_mom = 0 THEN 1.0 ELSE s.iqr_indian_cpi_mom END AS indian_cpi_mom,
  (f.broad_money_m2_mom - s.med_broad_money_m2_mom) / CASE WHEN s.iqr_broad_money_m2_mom = 0 THEN 1.0 ELSE s.iqr_broad_money_m2_mom END AS broad_money_m2_mom,
  (f.domestic_credit_mom - s.med_domestic_credit_mom) / CASE WHEN s.iqr_domestic_credit_mom = 0 THEN 1.0 ELSE s.iqr_domestic_credit_mom END AS domestic_credit_mom,
  (f.private_sector_credit_mom - s.med_private_sector_credit_mom) / CASE WHEN s.iqr_private_sector_credit_mom = 0 THEN 1.0 ELSE s.iqr_private_sector_credit_mom END AS private_sector_credit_mom,
  (f.policy_rate - s.med_policy_rate) / CASE WHEN s.iqr_policy_rate = 0 THEN 1.0 ELSE s.iqr_policy_rate END AS policy_rate,
  (f.usd - s.med_usd) / CASE WHEN s.iqr_usd = 0 THEN 1.0 ELSE s.iqr_usd END AS usd,
  (f.inr - s.med_inr) / CASE WHEN s.iqr_inr = 0 THEN 1.0 ELSE s.iqr_inr END AS inr,
  (f.crude_oil_prices - s.med_crude_oil_prices) / CASE WHEN s.iqr_crude_oil_prices = 0 THEN 1.0 ELSE s.iqr_crude_oil_prices END AS crude_oil_prices,
  (f.global_food_price_index - s.med_global_food_price_index) / CASE WHEN s.iqr_global_food_price_index = 0 THEN 1.0 ELSE s.iqr_global_food_price_index END AS global_food_price_index
FROM filled f LEFT JOIN fit s USING (series_id)
