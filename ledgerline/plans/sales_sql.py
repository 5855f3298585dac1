"""Reference SQL for the silver, gold and report jobs.

Each constant states in plain SQL (DuckDB dialect, over the raw tables
registered as views under their own names) what the matching job returns. The
tests run both and compare. Money is summed as decimals and profits are rounded
from their decimal form, as the jobs do.
"""

# The silver layer as common table expressions: silver_customers, silver_products
# and silver_orders (with row_id and ingested_at kept for tracing).
SILVER_CTES = r"""
WITH customer_pick AS (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id
           ORDER BY source_file, sheet_row, customer_name, email, phone, address, segment,
                    country, city, state, postal_code, region) AS pick
  FROM customer_sheet
  WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
),
silver_customers AS (
  SELECT customer_id,
         regexp_replace(regexp_replace(trim(customer_name, ' '), '\s+', ' ', 'g'),
                        '[^a-zA-Z\s'']', '', 'g') AS customer_name,
         CASE WHEN regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z')
              THEN email END AS email,
         CASE WHEN length(regexp_replace(split_part(regexp_replace(phone, 'X', 'x', 'g'), 'x', 1), '[^0-9]', '', 'g')) IN (10, 13)
              THEN regexp_replace(split_part(regexp_replace(phone, 'X', 'x', 'g'), 'x', 1), '[^0-9]', '', 'g') END AS phone,
         CASE WHEN strpos(regexp_replace(phone, 'X', 'x', 'g'), 'x') > 0
              THEN split_part(regexp_replace(phone, 'X', 'x', 'g'), 'x', 2) END AS phone_ext,
         address, segment, country, city, state,
         CASE WHEN length(postal_code) = 4 THEN '0' || postal_code
              WHEN length(postal_code) = 5 THEN postal_code END AS postal_code,
         region
  FROM customer_pick WHERE pick = 1
),
product_clean AS (
  SELECT product_id, category, sub_category, product_name,
         CASE WHEN regexp_matches(price_per_product,
                    '^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*\z')
                   AND TRY_CAST(trim(price_per_product, E' \t\n\r\f\v') AS DOUBLE) > 0
              THEN TRY_CAST(trim(price_per_product, E' \t\n\r\f\v') AS DOUBLE) END AS price_per_product,
         state
  FROM product_catalog
  WHERE product_id IS NOT NULL AND trim(product_id, ' ') <> ''
),
silver_products AS (
  SELECT product_id, category, sub_category, product_name, price_per_product, state FROM (
    SELECT *, row_number() OVER (
             PARTITION BY product_id
             ORDER BY price_per_product DESC NULLS LAST, category NULLS LAST,
                      sub_category NULLS LAST, product_name NULLS LAST, state NULLS LAST) AS pick
    FROM product_clean) WHERE pick = 1
),
dated AS (
  SELECT l.*,
         CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z')
              THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_day,
         CASE WHEN regexp_matches(ship_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z')
              THEN CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE) END AS ship_day
  FROM order_lines l
),
silver_orders AS (
  SELECT o.row_id, o.ingested_at,
         o.order_id, o.order_day AS order_date, CAST(year(o.order_day) AS INTEGER) AS order_year,
         o.ship_day AS ship_date, o.ship_mode, o.customer_id, c.customer_name, c.country,
         o.product_id, p.category, p.sub_category, o.quantity, o.price, o.discount,
         CAST(round(CAST(o.profit AS DECIMAL(18, 4)), 2) AS DOUBLE) AS profit_rounded
  FROM dated o
  JOIN silver_products p
    ON o.product_id = p.product_id AND p.category IS NOT NULL AND p.sub_category IS NOT NULL
  LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
)
"""

SILVER_ORDER_COLUMNS_SQL = (
    "order_id, order_date, order_year, ship_date, ship_mode, customer_id, customer_name, "
    "country, product_id, category, sub_category, quantity, price, discount, profit_rounded"
)


def money(expr: str) -> str:
    """Exact sum of a money expression rounded to cents, NaN-propagating."""
    return (
        f"CASE WHEN bool_or(isnan({expr})) THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(round(sum(TRY_CAST({expr} AS DECIMAL(38, 10))), 2) AS DOUBLE) END"
    )


SILVER_CUSTOMERS_SQL = SILVER_CTES + "SELECT * FROM silver_customers"

SILVER_PRODUCTS_SQL = SILVER_CTES + "SELECT * FROM silver_products"

SILVER_ORDERS_SQL = SILVER_CTES + f"SELECT {SILVER_ORDER_COLUMNS_SQL} FROM silver_orders"

_GOLD_COLUMNS = f"""
       order_year AS "Year", category, sub_category, customer_id,
       {money('profit_rounded')} AS total_profit,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {money('price')} AS total_sales"""

GOLD_SALES_SQL = SILVER_CTES + f"SELECT {_GOLD_COLUMNS} FROM silver_orders GROUP BY 1, 2, 3, 4"

# Gold with the latest year in which each group gained a line.
GOLD_WITH_LAST_RUN_SQL = SILVER_CTES + f"""
SELECT {_GOLD_COLUMNS}, CAST(max(year(ingested_at)) AS INTEGER) AS last_run
FROM silver_orders GROUP BY 1, 2, 3, 4
"""

PROFIT_BY_YEAR_SQL = SILVER_CTES + f"""
SELECT order_year, {money('profit_rounded')} AS total_profit
FROM silver_orders GROUP BY order_year ORDER BY order_year DESC NULLS LAST
"""

PROFIT_BY_YEAR_CATEGORY_SQL = SILVER_CTES + f"""
SELECT order_year, category, {money('profit_rounded')} AS total_profit
FROM silver_orders GROUP BY order_year, category
ORDER BY order_year ASC NULLS FIRST, category ASC NULLS FIRST
"""

PROFIT_BY_CUSTOMER_SQL = SILVER_CTES + f"""
SELECT customer_id, customer_name, {money('profit_rounded')} AS total_profit
FROM silver_orders GROUP BY customer_id, customer_name
ORDER BY total_profit DESC NULLS LAST
"""

PROFIT_BY_CUSTOMER_YEAR_SQL = SILVER_CTES + f"""
SELECT order_year, customer_id, customer_name, {money('profit_rounded')} AS total_profit
FROM silver_orders GROUP BY order_year, customer_id, customer_name
ORDER BY order_year DESC NULLS LAST, total_profit DESC NULLS LAST
"""

GOLD_ROLLUP_SQL = SILVER_CTES + f"""
SELECT CASE GROUPING(order_year, category, sub_category)
            WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       order_year AS "Year", category, sub_category,
       {money('profit_rounded')} AS total_profit,
       {money('price')} AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_id) AS order_count
FROM silver_orders
GROUP BY ROLLUP (order_year, category, sub_category)
"""


def _report_sql(name: str, keys: list[str]) -> str:
    columns = ("order_year", "category", "customer_id", "customer_name")
    shown = ", ".join(c if c in keys else f"NULL AS {c}" for c in columns)
    return f"SELECT '{name}' AS report, {shown}, {money('profit_rounded')} FROM silver_orders GROUP BY {', '.join(keys)}"


ALL_PROFIT_REPORTS_SQL = SILVER_CTES + " UNION ALL ".join(
    [
        _report_sql("profit_by_year", ["order_year"]),
        _report_sql("profit_by_year_category", ["order_year", "category"]),
        _report_sql("profit_by_customer", ["customer_id", "customer_name"]),
        _report_sql("profit_by_customer_year", ["order_year", "customer_id", "customer_name"]),
    ]
)
