"""Reference SQL for the analytics jobs (DuckDB dialect, raw tables as views).

Each constant opens with the silver layer as common table expressions and states
what the matching job returns. Money is summed as decimals, as the jobs do.
"""

from ledgerline.plans.sales_sql import SILVER_CTES, money

# Exact sum of prices with NULL and NaN skipped, as a double.
_FINITE_SALES = (
    "CAST(sum(CASE WHEN NOT isnan(price) THEN TRY_CAST(price AS DECIMAL(38, 10)) END) AS DOUBLE)"
)

CUSTOMER_CONCENTRATION_SQL = SILVER_CTES + f"""
, per AS (
  SELECT customer_id, {_FINITE_SALES} AS total_sales
  FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id,
       row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_id) AS rank,
       total_sales,
       sum(total_sales) OVER (ORDER BY total_sales DESC NULLS LAST, customer_id
                              ROWS UNBOUNDED PRECEDING) / sum(total_sales) OVER () AS cum_share
FROM per
"""

CUSTOMER_RFM_SCORES_SQL = SILVER_CTES + f"""
, per AS (
  SELECT customer_id,
         CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency,
         coalesce({_FINITE_SALES}, 0.0) AS monetary
  FROM silver_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM per
"""

COHORT_RETENTION_SQL = SILVER_CTES + """
, active AS (
  SELECT DISTINCT customer_id, order_year FROM silver_orders
  WHERE customer_id IS NOT NULL AND order_year IS NOT NULL
), cohort AS (
  SELECT customer_id, min(order_year) AS cohort_year FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_year, count(*) AS cohort_size FROM cohort GROUP BY cohort_year
)
SELECT c.cohort_year, a.order_year, s.cohort_size, count(*) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM active a JOIN cohort c USING (customer_id) JOIN sizes s USING (cohort_year)
GROUP BY c.cohort_year, a.order_year, s.cohort_size
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = SILVER_CTES + f"""
SELECT customer_id, max(customer_name) AS customer_name,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS order_count, count(DISTINCT order_year) AS active_years,
       {money('price')} AS total_sales, {money('profit_rounded')} AS total_profit
FROM silver_orders GROUP BY customer_id
"""

SALES_BY_REGION_SEGMENT_SQL = SILVER_CTES + f"""
SELECT c.region, c.segment, count(*) AS lines, count(DISTINCT o.customer_id) AS customers,
       {money('o.price')} AS total_sales, {money('o.profit_rounded')} AS total_profit
FROM silver_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
GROUP BY c.region, c.segment
"""

SHIP_LEAD_TIME_SQL = SILVER_CTES + """
SELECT ship_mode, order_year, count(*) AS lines,
       avg(ship_date - order_date) AS avg_days,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE ship_date < order_date) AS early,
       count(*) FILTER (WHERE ship_date = order_date) AS same_day
FROM silver_orders
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
GROUP BY ship_mode, order_year
"""

LOSS_MAKING_SUBCATEGORIES_SQL = SILVER_CTES + """
SELECT order_year, category, sub_category, count(*) AS lines,
       count(*) FILTER (WHERE profit_rounded < 0) AS loss_lines,
       coalesce(CAST(round(sum(CASE WHEN profit_rounded < 0
                                    THEN TRY_CAST(profit_rounded AS DECIMAL(38, 10)) END), 2)
                     AS DOUBLE), 0.0) AS loss_amount,
       count(*) FILTER (WHERE profit_rounded < 0) / count(*) AS loss_share
FROM silver_orders GROUP BY order_year, category, sub_category
"""

DISCOUNT_PROFIT_BANDS_SQL = SILVER_CTES + f"""
, banded AS (
  SELECT *, CASE WHEN discount IS NULL OR isnan(discount) OR discount < 0 THEN NULL
                 WHEN discount = 0 THEN 'none' WHEN discount <= 0.2 THEN 'low'
                 WHEN discount <= 0.4 THEN 'mid' ELSE 'high' END AS band
  FROM silver_orders
), grouped AS (
  SELECT band, count(*) AS lines, {money('price')} AS total_sales,
         {money('profit_rounded')} AS total_profit
  FROM banded GROUP BY band
)
SELECT *, CASE WHEN total_sales <> 0 THEN total_profit / total_sales END AS margin FROM grouped
"""

PRODUCT_PERFORMANCE_SQL = SILVER_CTES + f"""
, per AS (
  SELECT product_id, category, sub_category, CAST(sum(quantity) AS BIGINT) AS units,
         {money('price')} AS total_sales, {money('profit_rounded')} AS total_profit
  FROM silver_orders GROUP BY product_id, category, sub_category
)
SELECT *, CAST(rank() OVER (PARTITION BY category, sub_category
                            ORDER BY total_profit DESC NULLS LAST) AS INTEGER) AS profit_rank
FROM per
"""

TOP_CUSTOMERS_BY_YEAR_SQL = SILVER_CTES + f"""
, per AS (
  SELECT order_year, customer_id, {money('profit_rounded')} AS total_profit,
         max(customer_name) AS customer_name
  FROM silver_orders WHERE order_year IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY order_year, customer_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY total_profit DESC, customer_id) AS r
  FROM per WHERE total_profit IS NOT NULL
)
SELECT order_year, CAST(r AS INTEGER) AS rank, customer_id, customer_name, total_profit
FROM ranked WHERE r <= 10
"""

YEAR_OVER_YEAR_PROFIT_SQL = SILVER_CTES + f"""
, per AS (
  SELECT category, order_year, {money('profit_rounded')} AS total_profit
  FROM silver_orders WHERE order_year IS NOT NULL GROUP BY category, order_year
)
SELECT a.category, a.order_year, a.total_profit, b.total_profit AS prior_profit,
       a.total_profit - b.total_profit AS change,
       CASE WHEN b.total_profit <> 0
            THEN (a.total_profit - b.total_profit) / abs(b.total_profit) END AS change_pct
FROM per a LEFT JOIN per b
  ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
"""

MONTHLY_PROFIT_TREND_SQL = SILVER_CTES + f"""
, m AS (
  SELECT date_trunc('month', order_date) AS month, count(*) AS lines,
         count(DISTINCT order_id) AS orders, {money('price')} AS total_sales,
         {money('profit_rounded')} AS total_profit,
         sum(TRY_CAST(profit_rounded AS DECIMAL(38, 10))) AS exact_profit
  FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT CAST(month AS DATE) AS month, lines, orders, total_sales, total_profit,
       CAST(round(sum(exact_profit) OVER (PARTITION BY year(month) ORDER BY month
                                          ROWS UNBOUNDED PRECEDING), 2) AS DOUBLE) AS ytd_profit
FROM m
"""

LATE_LINE_IMPACT_SQL = SILVER_CTES + f"""
, t AS (
  SELECT *, epoch_us(ingested_at) >= epoch_us(CAST(order_date + INTERVAL 31 DAY AS TIMESTAMP)) AS late
  FROM silver_orders WHERE order_date IS NOT NULL
), g AS (
  SELECT order_date,
         count(*) FILTER (WHERE NOT late) AS on_time_lines,
         count(*) FILTER (WHERE late) AS late_lines,
         {money('CASE WHEN NOT late THEN profit_rounded END')} AS on_time_profit,
         {money('CASE WHEN late THEN profit_rounded END')} AS late_profit
  FROM t GROUP BY order_date
)
SELECT *, late_lines / (on_time_lines + late_lines) AS late_line_share
FROM g
"""

PROFIT_BRIDGE_SQL = SILVER_CTES + """
, yearly AS (
  SELECT category, product_id, order_year,
         coalesce(CAST(sum(TRY_CAST(profit_rounded AS DECIMAL(38, 10))) AS DOUBLE), 0) AS profit,
         coalesce(sum(quantity), 0) AS units
  FROM silver_orders WHERE order_year IS NOT NULL GROUP BY ALL
),
pair AS (
  SELECT coalesce(n.category, b.category) AS category, coalesce(n.order_year, b.order_year + 1) AS order_year,
         n.profit AS p, b.profit AS q,
         CASE WHEN n.units > 0 AND b.units > 0 THEN (n.units - b.units) * b.profit / b.units ELSE 0 END AS volume
  FROM yearly n FULL JOIN yearly b ON n.product_id = b.product_id AND n.order_year = b.order_year + 1
)
SELECT order_year, category, coalesce(sum(q), 0) AS previous_profit,
       coalesce(sum(p) FILTER (WHERE q IS NULL), 0) AS new_products,
       coalesce(-sum(q) FILTER (WHERE p IS NULL), 0) AS dropped_products,
       sum(volume) AS volume_effect,
       coalesce(sum(p - q - volume), 0) AS margin_effect, coalesce(sum(p), 0) AS total_profit
FROM pair GROUP BY order_year, category HAVING count(p) > 0 AND count(q) > 0
"""

REPEATED_LINE_PROFIT_SQL = SILVER_CTES + """
, line AS (
  SELECT order_day, product_id, any_value(CAST(round(CAST(profit AS DECIMAL(18, 4)), 2) AS DECIMAL(38, 2))) AS amount,
         count(*) AS copies
  FROM dated
  GROUP BY row_id, order_id, order_date, order_day, ship_date, ship_mode, customer_id, product_id, quantity, price,
           discount, profit
)
SELECT CAST(year(order_day) AS INTEGER) AS order_year, p.category,
       CAST(sum(copies) AS BIGINT) AS lines, CAST(sum(copies - 1) AS BIGINT) AS repeated_lines,
       CAST(coalesce(sum(amount * copies), 0) AS DOUBLE) AS total_profit,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS single_profit,
       CAST(coalesce(sum(amount * (copies - 1)), 0) AS DOUBLE) AS overstated_profit
FROM line JOIN silver_products p USING (product_id)
WHERE p.category IS NOT NULL AND p.sub_category IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_RECOMMENDATIONS_SQL = SILVER_CTES + """
, bought AS (
  SELECT DISTINCT customer_id, order_id, product_id FROM silver_orders
  WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
),
owned AS (SELECT DISTINCT customer_id, product_id FROM bought),
common AS (
  SELECT a.product_id AS owned_id, b.product_id AS product_id, count(DISTINCT a.order_id) AS orders
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL
),
scores AS (
  SELECT o.customer_id, c.product_id, CAST(sum(c.orders) AS BIGINT) AS score
  FROM owned o JOIN common c ON o.product_id = c.owned_id
  WHERE (o.customer_id, c.product_id) NOT IN (SELECT (customer_id, product_id) FROM owned)
  GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM scores QUALIFY rank <= 10
"""
