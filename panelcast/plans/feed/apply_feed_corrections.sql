-- Panel cells merged with the feed's latest valid cells; the later arrival wins.
WITH cells AS (SELECT DISTINCT ON (cell_id) * FROM feed_cells),
typed AS (
  SELECT c.*,
    regexp_replace(c.period, '^\s+|\s+$', '', 'g') AS p,
    regexp_replace(c.value, '^\s+|\s+$', '', 'g') AS v,
    lower(regexp_replace(c.indicator, '^\s+|\s+$', '', 'g')) AS ind
  FROM cells c
),
parsed AS (
  SELECT t.*, k.indicator AS indicator_norm,
    CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}') AND CAST(substr(p, 1, 4) AS INTEGER) >= 1 THEN try_cast(p || '-01' AS DATE)
         WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND CAST(substr(p, 1, 4) AS INTEGER) >= 1 THEN CAST(date_trunc('month', try_cast(p AS DATE)) AS DATE)
    END AS month,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END AS number
  FROM typed t LEFT JOIN indicator_catalog k ON k.indicator = t.ind
),
flags AS (
  SELECT *, indicator_norm IS NOT NULL AS ind_ok, month IS NOT NULL AS month_ok,
    indicator_norm IS NOT NULL AND month IS NOT NULL AS valid
  FROM parsed
),
win AS (
  SELECT series_id, indicator_norm AS indicator, month, arg_max(cell_id, (received_at, cell_id)) AS cell_id
  FROM flags WHERE valid GROUP BY series_id, indicator_norm, month
),
feed_latest AS (
  SELECT w.series_id, w.indicator, w.month, f.number AS value, f.received_at, w.cell_id
  FROM win w JOIN flags f ON f.cell_id = w.cell_id
),
latest AS (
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
vals AS (SELECT series_id, date, released_at, overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index FROM panel),
pc AS (
  SELECT * FROM vals UNPIVOT INCLUDE NULLS (value FOR indicator IN (overall_index, food_and_beverage, non_food_and_services, wholesale_price_index, salary_and_wage_rate_index, narrow_money_m1, broad_money_m2, domestic_credit, private_sector_credit, net_government_credit, government_expenditure, government_revenue, import_values, export_values, remittance_inflow, foreign_exchange_reserve, indian_cpi, china_cpi, usa_cpi, policy_rate, commercial_bank_lending_rates, usd, inr, crude_oil_prices, global_food_price_index, agricultural_wages, industrial_wages, construction_wages, fiscal_deficit, trade_deficit, agricultural_production_index, industrial_production_index))
  WHERE indicator IN (SELECT indicator FROM indicator_catalog)
),
m AS (
  SELECT coalesce(p.series_id, f.series_id) AS series_id, coalesce(p.date, f.month) AS date,
    coalesce(p.indicator, f.indicator) AS indicator, p.value AS p_value, p.released_at, f.value AS f_value, f.received_at
  FROM pc p FULL JOIN feed_latest f ON f.series_id = p.series_id AND f.month = p.date AND f.indicator = p.indicator
)
SELECT series_id, date, indicator,
  CASE WHEN released_at IS NULL OR received_at > released_at THEN f_value ELSE p_value END AS value,
  CASE WHEN released_at IS NULL OR received_at > released_at THEN 'feed' ELSE 'panel' END AS source,
  CASE WHEN released_at IS NULL OR received_at > released_at THEN received_at ELSE released_at END AS updated_at
FROM m
