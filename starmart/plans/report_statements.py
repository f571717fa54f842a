"""DuckDB statements of the star reports, over the feeds registered as views."""

from __future__ import annotations

from starmart.plans.facts import FIRST_LOAD_FACT_SQL

_REVENUE = "CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2))"
_ORDERS = "count(DISTINCT sales_order_id)"
#: The fact's rows that have an order day, with the day, its year, month and quarter.
_DATED = FIRST_LOAD_FACT_SQL + """,
dated AS (
  SELECT *, year(day) AS year, month(day) AS month, quarter(day) AS quarter
  FROM (SELECT *, CAST(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fact WHERE order_date_key IS NOT NULL)
)
"""

SALES_TREND_QUARTERLY_SQL = _DATED + f""",
quarters AS (SELECT year, quarter, {_REVENUE} AS revenue, sum(order_qty) AS units, {_ORDERS} AS orders FROM dated GROUP BY ALL)
SELECT *, lag(revenue) OVER w AS prev_revenue, revenue - lag(revenue) OVER w AS revenue_change,
       100.0 * (revenue - lag(revenue) OVER w) / nullif(lag(revenue) OVER w, 0) AS change_pct
FROM quarters WINDOW w AS (ORDER BY year, quarter)
"""

SALES_PERFORMANCE_BY_PERSON_SQL = FIRST_LOAD_FACT_SQL + f""",
people AS (
  SELECT p.business_entity_id AS sales_person_id, coalesce(CAST(p.territory_id AS VARCHAR), '-1') AS territory_id,
         {_REVENUE} AS revenue, {_ORDERS} AS orders, coalesce(p.sales_quota, 0) AS quota
  FROM sales_person p LEFT JOIN fact f ON f.sales_person_id = p.business_entity_id GROUP BY ALL
)
SELECT *, CAST(revenue AS DOUBLE) / nullif(quota, 0) AS attainment, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM people
"""

SALES_PERFORMANCE_BY_TERRITORY_SQL = FIRST_LOAD_FACT_SQL + f""",
territories AS (SELECT territory_id, trim(name, ' ') AS territory_name FROM sales_territory UNION ALL SELECT NULL, NULL),
totals AS (
  SELECT t.territory_id, t.territory_name, {_REVENUE} AS revenue, {_ORDERS} AS orders
  FROM territories t LEFT JOIN fact f ON f.territory_id IS NOT DISTINCT FROM t.territory_id GROUP BY ALL
)
SELECT *, CAST(revenue AS DOUBLE) / sum(revenue) OVER () AS share, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM totals
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = FIRST_LOAD_FACT_SQL + f""",
products AS (
  SELECT category_name, product_id, product_name, {_REVENUE} AS revenue, sum(order_qty) AS units
  FROM fact JOIN product_names USING (product_id) GROUP BY ALL
)
SELECT category_name, row_number() OVER w AS rank_in_category, product_id, product_name, revenue, units
FROM products WINDOW w AS (PARTITION BY category_name ORDER BY revenue DESC, product_id) QUALIFY rank_in_category <= 3
"""

YEAR_OVER_YEAR_BY_CATEGORY_SQL = _DATED + f""",
years AS (SELECT category_name, year, {_REVENUE} AS revenue FROM dated JOIN product_names USING (product_id) GROUP BY ALL)
SELECT a.category_name, a.year, a.revenue, b.revenue AS prior_year_revenue, 100.0 * (a.revenue - b.revenue) / nullif(b.revenue, 0) AS growth_pct
FROM years a LEFT JOIN years b ON b.category_name = a.category_name AND b.year = a.year - 1
"""

ORDER_AMOUNTS_PER_MONTH_SQL = _DATED + f""",
orders AS (SELECT DISTINCT year, month, sales_order_id, freight, tax_amt, total_due FROM dated)
SELECT *, (SELECT {_REVENUE} FROM dated d WHERE d.year = o.year AND d.month = o.month) AS line_revenue
FROM (SELECT year, month, count(*) AS orders, sum(freight) AS freight, sum(tax_amt) AS tax_amt, sum(total_due) AS total_due
      FROM orders GROUP BY ALL) o
"""

SALESPERSON_COMMISSION_SQL = _DATED + f""",
years AS (SELECT sales_person_id, year, {_REVENUE} AS revenue FROM dated WHERE sales_person_id IS NOT NULL GROUP BY ALL),
paid AS (
  SELECT y.*, CAST(round(revenue * commission_pct, 2) AS DECIMAL(28,2)) AS commission, coalesce(bonus, 0) AS bonus
  FROM years y JOIN sales_person p ON p.business_entity_id = y.sales_person_id
)
SELECT *, commission + bonus AS total_pay FROM paid
"""

WEEKDAY_WEEKEND_REVENUE_SQL = _DATED + f"""
SELECT year, isodow(day) <= 5 AS is_weekday, count(DISTINCT day) AS days, {_REVENUE} AS revenue, {_ORDERS} AS orders,
       CAST({_REVENUE} AS DOUBLE) / count(DISTINCT day) AS revenue_per_day
FROM dated GROUP BY ALL
"""

PRODUCT_MARGIN_BY_SUBCATEGORY_SQL = FIRST_LOAD_FACT_SQL + f""",
margins AS (
  SELECT category_name, sub_category_name, {_REVENUE} AS revenue, coalesce(sum(standard_cost * order_qty), 0) AS cost,
         count(*) FILTER (standard_cost IS NULL OR order_qty IS NULL) AS lines_without_cost
  FROM fact JOIN product_names USING (product_id) GROUP BY ALL
)
SELECT *, revenue - cost AS margin, 100 * CAST(revenue - cost AS DOUBLE) / nullif(revenue, 0) AS margin_pct FROM margins
"""

CUSTOMER_COHORT_RETENTION_SQL = _DATED + """,
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', day) AS DATE) AS month_start FROM dated),
cohorts AS (SELECT customer_id, min(month_start) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
grid AS (
  SELECT *, unnest(range(0, datediff('month', cohort_month, (SELECT max(month_start) FROM months)) + 1)) AS month_offset FROM sizes
),
active AS (
  SELECT cohort_month, datediff('month', cohort_month, month_start) AS month_offset, count(*) AS n FROM months JOIN cohorts USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, month_offset, cohort_size, coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_month, month_offset)
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = _DATED + """,
firsts AS (SELECT customer_id, date_trunc('month', min(day)) AS first_month FROM dated GROUP BY 1),
tagged AS (SELECT *, date_trunc('month', day) = first_month AS is_new FROM dated JOIN firsts USING (customer_id))
SELECT year, month, count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
       coalesce(sum(line_total) FILTER (is_new), 0) AS new_revenue, coalesce(sum(line_total) FILTER (NOT is_new), 0) AS returning_revenue
FROM tagged GROUP BY ALL
"""

RFM_SEGMENTS_SQL = _DATED + """,
last_day AS (SELECT max(day) + 1 AS as_of FROM dated),
customers AS (
  SELECT f.customer_id, CAST((SELECT as_of FROM last_day) - max(d.day) AS INTEGER) AS recency_days, count(DISTINCT f.sales_order_id) AS frequency
  FROM fact f LEFT JOIN (SELECT DISTINCT customer_id, day FROM dated) d USING (customer_id) GROUP BY 1
),
valued AS (SELECT c.*, v.monetary FROM customers c
           JOIN (SELECT customer_id, coalesce(sum(line_total), 0) AS monetary FROM fact GROUP BY 1) v USING (customer_id)),
scored AS (
  SELECT *, CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
  FROM valued
)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored
"""
