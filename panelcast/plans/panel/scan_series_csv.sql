-- Rows of each series' processed file, or of its raw file where no processed one has a header.
WITH lines AS (SELECT DISTINCT folder, series_id, line_no, line FROM series_file_lines),
heads AS (
  SELECT series_id, folder, line AS head, row_number() OVER (PARTITION BY series_id ORDER BY folder) AS choice
  FROM lines WHERE line_no = 1 AND line IS NOT NULL
),
fields AS (
  SELECT l.series_id, l.line_no, l.folder,
    list_transform(regexp_extract_all(',' || h.head, ',(\s*"[^"]*(?:""[^"]*)*"?[^,]*|[^,]*)', 1), lambda f: trim(trim(f), '" ')) AS names,
    list_transform(regexp_extract_all(',' || l.line, ',(\s*"[^"]*(?:""[^"]*)*"?[^,]*|[^,]*)', 1), lambda f: trim(f, E'" \t')) AS vals
  FROM lines l JOIN heads h ON h.series_id = l.series_id AND h.folder = l.folder AND h.choice = 1
  WHERE l.line_no > 1
),
cells AS (
  SELECT series_id, line_no, folder, unnest(names) AS name, unnest(vals[1:len(names)]) AS val FROM fields
),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(val, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(val AS DOUBLE) END AS num,
    CASE WHEN regexp_full_match(val, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(val AS DATE) END AS day
  FROM cells
)
SELECT series_id, line_no, folder, max(day) FILTER (WHERE name = 'date') AS date,
  max(num) FILTER (WHERE name = 'overall_index') AS overall_index,
  max(num) FILTER (WHERE name = 'food_and_beverage') AS food_and_beverage,
  max(num) FILTER (WHERE name = 'non_food_and_services') AS non_food_and_services,
  max(num) FILTER (WHERE name = 'wholesale_price_index') AS wholesale_price_index,
  max(num) FILTER (WHERE name = 'indian_cpi') AS indian_cpi,
  max(num) FILTER (WHERE name = 'broad_money_m2') AS broad_money_m2,
  max(num) FILTER (WHERE name = 'domestic_credit') AS domestic_credit,
  max(num) FILTER (WHERE name = 'private_sector_credit') AS private_sector_credit,
  max(num) FILTER (WHERE name = 'policy_rate') AS policy_rate,
  max(num) FILTER (WHERE name = 'usd') AS usd,
  max(num) FILTER (WHERE name = 'crude_oil_prices') AS crude_oil_prices,
  max(num) FILTER (WHERE name = 'global_food_price_index') AS global_food_price_index
FROM typed GROUP BY series_id, line_no, folder
HAVING max(day) FILTER (WHERE name = 'date') IS NOT NULL
