"""Reference SQL for the quality jobs (DuckDB dialect, raw tables as views)."""

from ledgerline.plans.sales_sql import SILVER_CTES

ORDER_LINE_COLUMNS_SQL = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, "
    "quantity, price, discount, profit, ingested_at"
)

ORPHAN_ORDERS_SQL = f"""
SELECT DISTINCT {ORDER_LINE_COLUMNS_SQL}
FROM order_lines o
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)
"""

UNREPORTED_LINES_SQL = SILVER_CTES + """
SELECT o.row_id, o.order_id, o.customer_id, o.product_id, o.ingested_at,
       CASE WHEN trim(o.product_id, ' ') = '' THEN 'blank_product_key'
            ELSE 'uncategorised_product' END AS reason
FROM order_lines o
WHERE EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)
  AND NOT EXISTS (SELECT 1 FROM silver_products s
                  WHERE s.product_id = o.product_id
                    AND s.category IS NOT NULL AND s.sub_category IS NOT NULL)
"""

LAYER_RECONCILIATION_SQL = SILVER_CTES + f"""
, orphan AS (
  SELECT * FROM order_lines o
  WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)
), unreported AS (
  SELECT o.row_id FROM order_lines o
  WHERE EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)
    AND NOT EXISTS (SELECT 1 FROM silver_products s WHERE s.product_id = o.product_id
                    AND s.category IS NOT NULL AND s.sub_category IS NOT NULL)
), counts AS (
  SELECT (SELECT count(*) FROM order_lines) AS source_lines,
         (SELECT count(*) FROM silver_orders) AS silver_lines,
         (SELECT count(*) FROM orphan) AS orphan_lines,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM orphan)) AS orphan_rows,
         (SELECT count(*) FROM unreported) AS unreported,
         (SELECT count(*) FROM silver_orders s
           WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = s.customer_id))
           AS unknown_customer_lines
)
SELECT *, source_lines = silver_lines + orphan_lines + unreported AS balanced FROM counts
"""

KEY_UNIQUENESS_CHECK_SQL = """
SELECT 'customer_sheet' AS table_name, customer_id AS key_value, count(*) AS occurrences,
       count(DISTINCT (customer_id, customer_name, email, phone, address, segment, country, city,
                       state, postal_code, region, source_file, sheet_row)) AS distinct_rows
FROM customer_sheet WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'product_catalog', product_id, count(*),
       count(DISTINCT (product_id, category, sub_category, product_name, price_per_product, state))
FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'order_lines', CAST(row_id AS VARCHAR), count(*),
       count(DISTINCT (row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                       quantity, price, discount, profit, ingested_at))
FROM order_lines WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) >= 2
"""

CUSTOMER_CONTACT_QUALITY_SQL = """
SELECT region, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id, ' ') = '') AS keyless,
       count(*) FILTER (WHERE regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\n?\\z')) AS valid_email,
       count(*) FILTER (WHERE length(regexp_replace(split_part(regexp_replace(phone, 'X', 'x', 'g'), 'x', 1),
                                                    '[^0-9]', '', 'g')) IN (10, 13)) AS valid_phone,
       count(*) FILTER (WHERE strpos(lower(phone), 'x') > 0) AS with_extension,
       count(*) FILTER (WHERE length(postal_code) IN (4, 5)) AS valid_postal
FROM customer_sheet GROUP BY region
"""

DUPLICATE_PRODUCT_PRICES_SQL = """
WITH priced AS (
  SELECT product_id, category,
         CASE WHEN regexp_matches(price_per_product,
                    '^\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\\s*\\z')
                   AND TRY_CAST(trim(price_per_product, E' \\t\\n\\r\\f\\v') AS DOUBLE) > 0
              THEN TRY_CAST(trim(price_per_product, E' \\t\\n\\r\\f\\v') AS DOUBLE) END AS price
  FROM product_catalog
  WHERE product_id IS NOT NULL AND trim(product_id, ' ') <> ''
)
SELECT product_id, count(*) AS rows, count(price) AS valid_prices, min(price) AS min_price,
       max(price) AS max_price, count(DISTINCT category) AS categories
FROM priced GROUP BY product_id HAVING count(*) >= 2
"""

PRODUCT_CATALOG_CONFLICTS_SQL = """
SELECT upper(trim(product_id, ' ')) AS folded_key, count(DISTINCT product_id) AS variants,
       count(DISTINCT category) AS categories, count(DISTINCT sub_category) AS sub_categories,
       count(DISTINCT product_name) AS names
FROM product_catalog
WHERE product_id IS NOT NULL AND upper(trim(product_id, ' ')) <> ''
GROUP BY 1
HAVING count(DISTINCT product_id) > 1 OR count(DISTINCT category) > 1
    OR count(DISTINCT sub_category) > 1 OR count(DISTINCT product_name) > 1
"""

ORDER_LINE_QUALITY_PROFILE_SQL = """
WITH d AS (
  SELECT o.*,
         CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z')
              THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS od,
         CASE WHEN regexp_matches(ship_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z')
              THEN CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE) END AS sd
  FROM order_lines o
)
SELECT count(*) AS lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS exact_repeats,
       count(*) - (SELECT count(DISTINCT row_id) FROM order_lines) AS repeated_row_ids,
       count(*) FILTER (WHERE order_date IS NOT NULL AND od IS NULL) AS unreadable_order_date,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
       count(*) FILTER (WHERE od IS NOT NULL AND sd IS NOT NULL AND sd < od) AS ship_before_order,
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
                        (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)) AS unknown_product,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
                        (SELECT customer_id FROM customer_sheet WHERE customer_id IS NOT NULL)) AS unknown_customer,
       count(*) FILTER (WHERE quantity IS NULL OR price IS NULL OR discount IS NULL OR profit IS NULL
                        OR isnan(price)) AS missing_measure,
       count(*) FILTER (WHERE od IS NOT NULL AND
                        epoch_us(ingested_at) >= epoch_us(CAST(od AS TIMESTAMP)) + 30 * 86400000000) AS late_landing
FROM d
"""
