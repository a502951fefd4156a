-- Pearson correlation of each indicator pair within each series, by a self-join of the long table.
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
vals AS (SELECT series_id, date, overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index FROM panel),
long AS (SELECT * FROM vals UNPIVOT INCLUDE NULLS (value FOR indicator IN (overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index))),
pairs AS (
  SELECT a.series_id, a.indicator AS indicator_a, b.indicator AS indicator_b, a.value AS xa, b.value AS xb
  FROM long a JOIN long b ON a.series_id = b.series_id AND a.date = b.date AND a.indicator < b.indicator
)
SELECT series_id, indicator_a, indicator_b, count(xa * xb) AS n,
  CASE WHEN min(xa) FILTER (WHERE xb IS NOT NULL) < max(xa) FILTER (WHERE xb IS NOT NULL)
        AND min(xb) FILTER (WHERE xa IS NOT NULL) < max(xb) FILTER (WHERE xa IS NOT NULL)
       THEN greatest(-1.0, least(1.0, regr_sxy(xb, xa) / sqrt(regr_sxx(xb, xa) * regr_syy(xb, xa)))) END AS corr
FROM pairs GROUP BY series_id, indicator_a, indicator_b
