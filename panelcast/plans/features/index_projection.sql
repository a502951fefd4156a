-- Headline index a year ahead from its mean and calendar-month changes, with a widening band.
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
chg AS (SELECT series_id, date, overall_index, 100.0 * (last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(last_value(overall_index IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1.0) AS y FROM panel),
s AS (
  SELECT series_id, arg_max(overall_index, date) FILTER (WHERE overall_index IS NOT NULL) AS L, avg(y) AS m,
    stddev_samp(y) AS sd, max(date) AS last_date
  FROM chg GROUP BY series_id
),
mm AS (SELECT series_id, month(date) AS month, avg(y) AS mm FROM chg GROUP BY series_id, month(date)),
fut AS (
  SELECT s.*, h, CAST(last_day(date_trunc('month', last_date) + to_months(CAST(h AS INTEGER))) AS DATE) AS date
  FROM s CROSS JOIN range(1, 13) AS t(h)
),
fac AS (
  SELECT f.*, 1.0 + (f.m + mm.mm) / 100.0 AS factor
  FROM fut f LEFT JOIN mm ON mm.series_id = f.series_id AND mm.month = month(f.date)
),
lv AS (
  SELECT a.series_id, a.h, a.date, a.L, a.sd,
    CASE WHEN count(*) FILTER (WHERE b.factor IS NULL) = 0 AND a.L IS NOT NULL AND a.sd IS NOT NULL
         THEN a.L * product(b.factor) END AS level
  FROM fac a JOIN fac b ON b.series_id = a.series_id AND b.h <= a.h
  GROUP BY a.series_id, a.h, a.date, a.L, a.sd
)
SELECT series_id, CAST(h AS INTEGER) AS step, date, level,
  level * (1 - sd * sqrt(h / 12.0) / 100.0) AS lower, level * (1 + sd * sqrt(h / 12.0) / 100.0) AS upper,
  100.0 * (max(level) FILTER (WHERE h = 12) OVER (PARTITION BY series_id) / L - 1.0) AS total_change_pct
FROM lv
