"""Sales ranking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import sales as ops
from shopscope.plans import sqlparts as q
from shopscope.sources.tables import ShopTables


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 12 categories by revenue with their order rows."""
    t = ShopTables(spark, data_dir)
    return ops.category_revenue(t.orders, t.products)


def category_revenue_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 12 categories by revenue, unknown products under a placeholder."""
    t = ShopTables(spark, data_dir)
    return ops.category_revenue_all(t.orders, t.products)


def category_revenue_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """All category revenue groups, tidied for charting."""
    t = ShopTables(spark, data_dir)
    return ops.category_revenue_tidy(ops.category_revenue_groups(t.orders, t.products))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 products by revenue, with the inflation of a direct three-way join."""
    t = ShopTables(spark, data_dir)
    return ops.product_popularity(t.products, t.orders, t.behaviors, fanout=True)


def product_popularity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 products by revenue with true totals."""
    t = ShopTables(spark, data_dir)
    return ops.product_popularity(t.products, t.orders, t.behaviors, fanout=False)


def product_sales_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 products by revenue with distinct orders and four action counts."""
    t = ShopTables(spark, data_dir)
    return ops.product_sales_exposure(t.products, t.orders, t.behaviors)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users who spent most."""
    t = ShopTables(spark, data_dir)
    return ops.top_spenders(t.users, t.orders)


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 cities by revenue."""
    t = ShopTables(spark, data_dir)
    return ops.city_revenue(t.users, t.orders)


def user_behavior_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 users by spend with actions and purchases on the same products."""
    t = ShopTables(spark, data_dir)
    return ops.user_behavior_to_order(t.behaviors, t.orders)


def behavior_volume_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action volume next to spend for the 12 leading users."""
    t = ShopTables(spark, data_dir)
    return ops.behavior_volume_vs_spend(t.behaviors, t.orders)


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders take to be shipped and to arrive, by month and province."""
    t = ShopTables(spark, data_dir)
    return ops.delivery_times(t.orders, t.users)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How views turn into purchases at different discounts, by category."""
    return ops.discount_response(ShopTables(spark, data_dir).behavior_log)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, province and category with all subtotals."""
    t = ShopTables(spark, data_dir)
    return ops.sales_rollup(t.orders, t.users, t.products)


_CATEGORY_GROUPS = f"""
SELECT p.category, count(*) AS order_cnt, CAST(sum(o.pay) AS DECIMAL(22,2)) AS revenue
FROM (SELECT product_id, {q.payment()} AS pay FROM shop_orders) o
JOIN shop_products p ON p.product_id = o.product_id
WHERE o.pay IS NOT NULL AND p.category IS NOT NULL
GROUP BY p.category
"""

CATEGORY_REVENUE_SQL = f"""
SELECT * FROM ({_CATEGORY_GROUPS}) ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST LIMIT 12
"""

CATEGORY_REVENUE_ALL_SQL = f"""
WITH o AS (
  SELECT {q.strip('product_id')} AS pkey, {q.payment()} AS pay FROM shop_orders WHERE {q.strip('actual_payment')} <> ''
),
p AS (SELECT {q.strip('product_id')} AS pkey, category FROM shop_products)
SELECT coalesce(p.category, '未关联商品表') AS category, count(*) AS order_cnt,
       CAST(coalesce(sum(o.pay), 0) AS DECIMAL(22,2)) AS revenue
FROM o LEFT JOIN p ON o.pkey = p.pkey
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST LIMIT 12
"""

CATEGORY_REVENUE_TIDY_SQL = f"""
WITH g AS ({_CATEGORY_GROUPS}),
t AS (
  SELECT CASE WHEN {q.strip('category')} IS NULL OR {q.strip('category')} IN ('', 'nan', 'none', '<na>') THEN '未命名'
              ELSE {q.strip('category')} END AS category,
         CASE WHEN revenue IS NULL OR revenue < 0 THEN 0 ELSE revenue END AS revenue
  FROM g
)
SELECT category, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM t GROUP BY category HAVING sum(revenue) > 0
"""

# Literal three-way join: its row multiplication is the intended inflation.
_PRODUCT_JOIN = f"""
FROM shop_products p
LEFT JOIN (SELECT product_id, order_id, {q.payment()} AS pay FROM shop_orders) o ON o.product_id = p.product_id
LEFT JOIN (SELECT product_id, {q.action()} AS a FROM user_behaviors) b ON b.product_id = p.product_id
"""

PRODUCT_POPULARITY_SQL = f"""
SELECT p.product_id, p.product_name, count(o.product_id) AS order_count,
       CAST(sum(o.pay) AS DECIMAL(38,2)) AS total_revenue,
       count(*) FILTER (WHERE b.a = 'pv') AS pv_count, count(*) FILTER (WHERE b.a = 'cart') AS cart_count,
       count(*) FILTER (WHERE b.a = 'buy') AS buy_count
{_PRODUCT_JOIN}
GROUP BY p.product_id, p.product_name
ORDER BY total_revenue DESC NULLS LAST, p.product_id ASC LIMIT 20
"""

PRODUCT_POPULARITY_DEDUP_SQL = f"""
WITH o AS (SELECT product_id, count(*) AS n, sum({q.payment()}) AS rev FROM shop_orders GROUP BY 1),
b AS (
  SELECT product_id, count(*) FILTER (WHERE a = 'pv') AS pv, count(*) FILTER (WHERE a = 'cart') AS cart,
         count(*) FILTER (WHERE a = 'buy') AS buy
  FROM (SELECT product_id, {q.action()} AS a FROM user_behaviors) GROUP BY 1
)
SELECT p.product_id, p.product_name, coalesce(o.n, 0) AS order_count, CAST(o.rev AS DECIMAL(22,2)) AS total_revenue,
       coalesce(b.pv, 0) AS pv_count, coalesce(b.cart, 0) AS cart_count, coalesce(b.buy, 0) AS buy_count
FROM shop_products p LEFT JOIN o ON o.product_id = p.product_id LEFT JOIN b ON b.product_id = p.product_id
ORDER BY total_revenue DESC NULLS LAST, p.product_id ASC LIMIT 20
"""

PRODUCT_SALES_EXPOSURE_SQL = f"""
SELECT p.product_id, p.product_name, p.category, count(DISTINCT o.order_id) AS order_count,
       CAST(round(sum(o.pay), 2) AS DECIMAL(38,2)) AS total_revenue,
       count(*) FILTER (WHERE b.a = 'pv') AS browse_count, count(*) FILTER (WHERE b.a = 'click') AS click_count,
       count(*) FILTER (WHERE b.a = 'fav') AS favorite_count, count(*) FILTER (WHERE b.a = 'cart') AS cart_count
{_PRODUCT_JOIN}
GROUP BY p.product_id, p.product_name, p.category
ORDER BY total_revenue DESC NULLS LAST, p.product_id ASC LIMIT 20
"""

TOP_SPENDERS_SQL = f"""
WITH j AS (
  SELECT u.user_id, u.gender, u.city, u.member_level, {q.payment('o.actual_payment')} AS pay
  FROM shop_orders o JOIN shop_users u ON u.user_id = o.user_id
)
SELECT user_id, gender, city, member_level, count(*) AS order_count,
       CAST(round(sum(pay), 2) AS DECIMAL(22,2)) AS total_spent, {q.mean_money('sum(pay)', 'count(pay)')} AS avg_order_value
FROM j GROUP BY user_id, gender, city, member_level
ORDER BY total_spent DESC NULLS LAST, user_id ASC LIMIT 20
"""

CITY_REVENUE_SQL = f"""
WITH j AS (
  SELECT u.city, u.user_id, {q.payment('o.actual_payment')} AS pay
  FROM shop_orders o JOIN shop_users u ON u.user_id = o.user_id
)
SELECT city, count(DISTINCT user_id) AS user_count, count(*) AS order_count,
       CAST(round(sum(pay), 2) AS DECIMAL(22,2)) AS total_revenue, {q.mean_money('sum(pay)', 'count(pay)')} AS avg_order_value
FROM j GROUP BY city
ORDER BY total_revenue DESC NULLS LAST, city ASC NULLS FIRST LIMIT 20
"""

_USER_BEHAVIOR_TO_ORDER = f"""
SELECT b.user_id,
       count(*) FILTER (WHERE b.a = 'pv') AS browse_count, count(*) FILTER (WHERE b.a = 'click') AS click_count,
       count(*) FILTER (WHERE b.a = 'fav') AS favorite_count, count(*) FILTER (WHERE b.a = 'cart') AS cart_count,
       count(DISTINCT o.order_id) AS purchase_count, CAST(round(sum(o.pay), 2) AS DECIMAL(38,2)) AS total_spent
FROM (SELECT user_id, product_id, {q.action()} AS a FROM user_behaviors WHERE user_id IS NOT NULL AND product_id IS NOT NULL) b
LEFT JOIN (SELECT user_id, product_id, order_id, {q.payment()} AS pay FROM shop_orders) o
  ON o.user_id = b.user_id AND o.product_id = b.product_id
GROUP BY b.user_id
ORDER BY total_spent DESC NULLS LAST, purchase_count DESC, b.user_id ASC
"""

USER_BEHAVIOR_TO_ORDER_SQL = f"{_USER_BEHAVIOR_TO_ORDER} LIMIT 20"

BEHAVIOR_VOLUME_VS_SPEND_SQL = f"""
SELECT *, browse_count + click_count + favorite_count + cart_count AS behavior_total
FROM ({_USER_BEHAVIOR_TO_ORDER} LIMIT 12)
"""

SALES_ROLLUP_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
j AS (
  SELECT strftime(order_date, '%Y-%m') AS month, u.province, p.category, nullif({q.strip('o.user_id')}, '') AS buyer,
         coalesce(quantity, 0) AS units, coalesce({q.payment()}, 0) AS pay, order_status
  FROM o LEFT JOIN shop_users u ON u.user_id = {q.strip('o.user_id')} LEFT JOIN shop_products p ON p.product_id = {q.strip('o.product_id')}
)
SELECT grouping(month) = 0 AS by_month, grouping(province) = 0 AS by_province, grouping(category) = 0 AS by_category,
       month, province, category, count(*) AS orders, count(DISTINCT buyer) AS buyers, sum(units) AS units,
       sum(pay) AS revenue, coalesce(sum(pay) FILTER (WHERE order_status = '已退款'), 0) AS refunded
FROM j GROUP BY CUBE (month, province, category)
"""

_HOURS = "CASE WHEN {1} >= {0} THEN (epoch_us({1}) - epoch_us({0})) // 3600000000 END"

DELIVERY_TIMES_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS month, {q.strip('user_id')} AS buyer, delivery_date, receive_date,
         {_HOURS.format('order_date', 'delivery_date')} AS to_ship, {_HOURS.format('delivery_date', 'receive_date')} AS on_the_way,
         {_HOURS.format('order_date', 'receive_date')} AS in_all
  FROM shop_orders
)
SELECT month, province, count(*) AS orders, count(delivery_date) AS shipped, count(receive_date) AS received,
       quantile_cont(to_ship, 0.5) AS hours_to_ship, quantile_cont(on_the_way, 0.5) AS hours_on_the_way,
       quantile_cont(in_all, 0.9) AS nine_of_ten_within
FROM o LEFT JOIN shop_users u ON u.user_id = buyer GROUP BY 1, 2
"""

DISCOUNT_RESPONSE_SQL = f"""
WITH l AS (
  SELECT category, price, max(price) OVER (PARTITION BY product_id) AS highest, {q.log_action()} AS action
  FROM behavior_log WHERE product_id IS NOT NULL AND price > 0
),
g AS (
  SELECT category, CAST(ceil((highest - price) / highest * 10) * 10 AS INTEGER) AS discount,
         count(*) FILTER (WHERE action = 'pv') AS views, count(*) FILTER (WHERE action = 'buy') AS purchases
  FROM l GROUP BY 1, 2
)
SELECT *, CASE WHEN views > 0 THEN purchases / views END AS purchases_per_view FROM g
"""
