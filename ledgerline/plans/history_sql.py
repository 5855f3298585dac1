"""Reference SQL for the jobs over catalog deliveries (DuckDB dialect, raw tables as views)."""

# Valid prices of all catalog rows, the chosen row of every product and delivery, and order lines with read dates.
_HISTORY_CTES = r"""
WITH clean AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(price_per_product,
                '^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*\z')
               AND TRY_CAST(trim(price_per_product, E' \t\n\r\f\v') AS DOUBLE) > 0
         THEN TRY_CAST(trim(price_per_product, E' \t\n\r\f\v') AS DOUBLE) END AS price_per_product)
  FROM catalog_refreshes WHERE product_id IS NOT NULL AND trim(product_id, ' ') <> ''
),
chosen AS (
  SELECT * FROM clean QUALIFY row_number() OVER (
    PARTITION BY refreshed_at, product_id
    ORDER BY price_per_product DESC NULLS LAST, category NULLS LAST, sub_category NULLS LAST,
             product_name NULLS LAST, state NULLS LAST) = 1
),
line AS (
  SELECT *, CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z')
                 THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_day
  FROM order_lines
),
delivery AS (
  SELECT refreshed_at, lag(refreshed_at) OVER (ORDER BY refreshed_at) AS previous
  FROM (SELECT DISTINCT refreshed_at FROM catalog_refreshes)
)
"""

ORDERS_AS_OF_CATALOG_SQL = _HISTORY_CTES + """
, placed AS (
  SELECT l.*, (SELECT max(refreshed_at) FROM delivery WHERE CAST(refreshed_at AS DATE) <= l.order_day) AS catalog_at
  FROM line l
)
SELECT row_id, order_id, l.product_id, ingested_at, order_day AS order_date, catalog_at,
       c.price_per_product AS list_price, c.category, c.sub_category
FROM placed l LEFT JOIN chosen c ON c.product_id = l.product_id AND c.refreshed_at = l.catalog_at
"""

PRODUCT_PRICE_HISTORY_SQL = _HISTORY_CTES + """
, priced AS (
  SELECT product_id, refreshed_at, count(*) AS rows,
         coalesce(list_sort(list(price_per_product) FILTER (WHERE price_per_product IS NOT NULL)), []) AS prices,
         max(price_per_product) AS chosen_price
  FROM clean GROUP BY product_id, refreshed_at
)
SELECT *, lag(chosen_price) OVER w AS previous_price,
       CASE WHEN row_number() OVER w = 1 THEN 'new'
            WHEN chosen_price IS NOT DISTINCT FROM lag(chosen_price) OVER w THEN 'same' ELSE 'changed' END AS change
FROM priced WINDOW w AS (PARTITION BY product_id ORDER BY refreshed_at)
"""

PROFIT_RESTATEMENT_SQL = _HISTORY_CTES + """
, report AS (
  SELECT d.refreshed_at, CAST(year(l.order_day) AS INTEGER) AS order_year, c.category,
         coalesce(sum(round(CAST(l.profit AS DECIMAL(18, 4)), 2)), 0) AS total,
         coalesce(sum(round(CAST(l.profit AS DECIMAL(18, 4)), 2))
                  FILTER (WHERE d.previous IS NULL OR l.ingested_at > d.previous), 0) AS new
  FROM delivery d
  JOIN line l ON l.ingested_at <= d.refreshed_at
  JOIN chosen c ON c.refreshed_at = d.refreshed_at AND c.product_id = l.product_id
   AND c.category IS NOT NULL AND c.sub_category IS NOT NULL
  GROUP BY ALL
),
keys AS (
  SELECT refreshed_at, order_year, category FROM report
  UNION
  SELECT d.refreshed_at, r.order_year, r.category FROM delivery d JOIN report r ON r.refreshed_at = d.previous
)
SELECT k.refreshed_at, k.order_year, k.category,
       CAST(coalesce(b.total, 0) AS DOUBLE) AS earlier_profit,
       CAST(coalesce(r.new, 0) AS DOUBLE) AS new_line_profit,
       CAST(coalesce(r.total, 0) - coalesce(b.total, 0) - coalesce(r.new, 0) AS DOUBLE) AS catalog_effect,
       CAST(coalesce(r.total, 0) AS DOUBLE) AS total_profit
FROM keys k
JOIN delivery d ON d.refreshed_at = k.refreshed_at
LEFT JOIN report r ON r.refreshed_at = k.refreshed_at
 AND r.order_year IS NOT DISTINCT FROM k.order_year AND r.category = k.category
LEFT JOIN report b ON b.refreshed_at = d.previous
 AND b.order_year IS NOT DISTINCT FROM k.order_year AND b.category = k.category
"""
