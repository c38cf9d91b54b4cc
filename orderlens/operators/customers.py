"""Order-status rates and customer-level reports.

Customer aggregates are computed per ``customer_id`` with partial aggregation
first, so the wholesale accounts that place a large share of all orders send
one pre-aggregated row per map task. Customer attributes (name, state) are
joined after aggregating, to the already id-partitioned result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import COMPLETED, money, month_label, month_start, pct
from orderlens.functions.reference_sql import month, pct_of, with_shop
from orderlens.operators.sales import completed_order_totals
from orderlens.sources.tables import ShopTables, distinct_orders


def _share_within(count_col: str, *group: str) -> Column:
    """Percentage of ``count_col`` within its group, over already grouped (small) rows."""
    return pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy(*group)))


def status_breakdown(t: ShopTables) -> DataFrame:
    """Number and percentage of distinct orders per status value as stored (null is one row).

    Each order has one status, so the total is the sum of the per-status
    counts, taken over the few grouped rows.
    """
    counts = distinct_orders(t, "status").groupBy("status").agg(F.count("*").alias("order_count"))
    return (counts.select("status", F.col("order_count").cast("long").alias("order_count"),
                          _share_within("order_count").alias("pct_of_all_orders"))
            .orderBy(F.desc("order_count"), F.asc_nulls_last("status")))


def status_breakdown_by_month(t: ShopTables) -> DataFrame:
    """Distinct order counts and shares per status within each calendar month."""
    orders = distinct_orders(t, "order_date", "status").where(F.col("order_date").isNotNull())
    counts = (orders.groupBy(month_start("order_date").alias("month_start"), "status")
              .agg(F.count("*").alias("order_count")))
    return counts.select(month_label("month_start").alias("month"), "status",
                         F.col("order_count").cast("long").alias("order_count"),
                         _share_within("order_count", "month_start").alias("pct_of_month_orders"))


def status_breakdown_by_state(t: ShopTables) -> DataFrame:
    """Distinct order counts and shares per status within each customer state (known customers)."""
    per_customer = (distinct_orders(t, "customer_id", "status")
                    .groupBy("customer_id", "status").agg(F.count("*").alias("n")))
    customers = t.customers.select("customer_id", "state")
    counts = (per_customer.join(customers, "customer_id")
              .groupBy("state", "status").agg(F.sum("n").alias("order_count")))
    return counts.select("state", "status", F.col("order_count").cast("long").alias("order_count"),
                         _share_within("order_count", "state").alias("pct_of_state_orders"))


def orders_per_customer(t: ShopTables) -> DataFrame:
    """Distinct orders per ordering customer id, of all statuses and of completed ones."""
    return (distinct_orders(t, "customer_id", "status").groupBy("customer_id")
            .agg(F.count("*").alias("orders"),
                 F.count(F.when(F.col("status") == COMPLETED, 1)).alias("completed_orders"))
            .select("customer_id", F.col("orders").cast("long").alias("orders"),
                    F.col("completed_orders").cast("long").alias("completed_orders")))


def repeat_purchase_rate(t: ShopTables) -> DataFrame:
    """Share of ordering customers with more than one distinct order, of any status.

    Always one row; with no orders it is ``(0, null, null)``.
    """
    per_customer = distinct_orders(t, "customer_id").groupBy("customer_id").agg(F.count("*").alias("n"))
    summary = per_customer.agg(F.count("*").alias("total_customers"),
                               F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("repeat_customers"))
    return summary.select(F.col("total_customers").cast("long").alias("total_customers"),
                          F.col("repeat_customers").cast("long").alias("repeat_customers"),
                          pct(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_rate_pct"))


def customer_spend(t: ShopTables) -> DataFrame:
    """Exact lifetime completed spend and orders with lines per known customer.

    Columns: ``customer_id, customer_name, state, completed_orders, spend``.
    """
    per_customer = (completed_order_totals(t).groupBy("customer_id")
                    .agg(F.count("*").alias("completed_orders"), F.sum("amount").alias("spend")))
    customers = t.customers.select("customer_id", "customer_name", "state")
    return per_customer.join(customers, "customer_id")


def customer_lifetime_spend(t: ShopTables) -> DataFrame:
    """Lifetime completed spend per known customer with name and state."""
    return customer_spend(t).select("customer_id", "customer_name", "state",
                                    F.col("completed_orders").cast("long").alias("completed_orders"),
                                    money(F.col("spend")).alias("lifetime_spend"))


def top_customers_by_state(t: ShopTables, k: int = 3) -> DataFrame:
    """The ``k`` highest lifetime spenders per state, rank ties kept (so possibly more than ``k``).

    The rank filter against a literal becomes a partial top-k per state
    before the shuffle, so a state holding most customers never moves whole.
    """
    w = Window.partitionBy("state").orderBy(F.desc_nulls_last("spend"))
    ranked = customer_spend(t).withColumn("rank_in_state", F.rank().over(w))
    return (ranked.where(F.col("rank_in_state") <= k)
            .select("state", "customer_name", money(F.col("spend")).alias("lifetime_spend"),
                    F.col("rank_in_state").cast("long").alias("rank_in_state"))
            .orderBy("state", "rank_in_state"))


def last_completed_order(t: ShopTables) -> DataFrame:
    """Date of each customer id's latest dated completed order, with or without lines."""
    return (t.orders.where((F.col("status") == COMPLETED) & F.col("order_date").isNotNull())
            .groupBy("customer_id").agg(F.max("order_date").alias("last_order_date")))


def customer_first_order_profile(t: ShopTables) -> DataFrame:
    """Each known customer's first dated completed order: its size, value and delay after signup.

    The first order is the earliest ``order_date``, ties broken by the lowest
    ``order_id``; orders without lines count (0 lines, null units and value).
    ``completed_orders`` counts all of the customer's distinct completed orders.
    The minimum over an (order date, order id, ...) struct is a partial
    aggregate, so an account with a large share of all orders reaches its
    reducer as one row per map task instead of being sorted whole by a window.
    """
    orders = completed_order_totals(t, keep_orders_without_lines=True)
    dated = F.col("order_date").isNotNull()
    first = F.struct("order_date", "order_id", "lines", "units", "amount")
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.count("*").alias("completed_orders"), F.min(F.when(dated, first)).alias("first"))
                    .where(F.col("first").isNotNull()))
    customers = t.customers.select("customer_id", "customer_name", "state", "signup_date")
    return (per_customer.join(customers, "customer_id")
            .select("customer_id", "customer_name", "state", "signup_date",
                    F.col("first.order_id").alias("first_order_id"),
                    F.col("first.order_date").alias("first_order_date"),
                    F.datediff("first.order_date", "signup_date").cast("long").alias("days_to_first_order"),
                    F.col("first.lines").cast("long").alias("first_order_lines"),
                    F.col("first.units").cast("long").alias("first_order_units"),
                    money(F.col("first.amount")).alias("first_order_value"),
                    F.col("completed_orders").cast("long").alias("completed_orders")))


def inactive_customers(t: ShopTables) -> DataFrame:
    """Customers whose id appears in no order header, whatever its status."""
    buyers = t.orders.select("customer_id").distinct()
    return (t.customers.select("customer_id", "customer_name", "signup_date")
            .join(buyers, "customer_id", "left_anti"))


def customer_order_gaps(t: ShopTables) -> DataFrame:
    """Time between consecutive dated completed orders per repeat customer.

    Orders are first counted per customer and day, so the neighbour window
    runs over distinct order days (bounded by the calendar), never over all
    orders of a very active account.
    """
    orders = distinct_orders(t, "customer_id", "order_date", "status")
    days = (orders.where((F.col("status") == COMPLETED) & F.col("order_date").isNotNull())
            .groupBy("customer_id", "order_date").agg(F.count("*").alias("n")))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("completed_orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"), F.max("gap").alias("max_gap"))
    n = F.col("completed_orders")
    return (per_customer.where(n >= 2)
            .select("customer_id", n.cast("long").alias("completed_orders"), "first_order_date", "last_order_date",
                    (F.datediff("last_order_date", "first_order_date").cast("double") / (n - 1).cast("double"))
                    .alias("mean_gap_days"),
                    F.coalesce(F.col("max_gap"), F.lit(0)).cast("long").alias("max_gap_days")))


def reactivated_customers(t: ShopTables, days: int = 90) -> DataFrame:
    """Per month, the customers who completed an order ``days`` or more after their previous one."""
    dated = t.orders.where((F.col("status") == COMPLETED) & F.col("order_date").isNotNull())
    order_days = dated.select("customer_id", "order_date").distinct()
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    returns = order_days.withColumn("gap", F.datediff("order_date", before)).where(F.col("gap") >= days)
    return (returns.select("customer_id", F.date_format("order_date", "yyyy-MM").alias("month")).distinct()
            .groupBy("month").agg(F.count("*").alias("reactivated_customers")).orderBy("month"))


def basket_size_distribution(t: ShopTables) -> DataFrame:
    """How many completed orders have zero, one, two or more distinct lines."""
    per_order = completed_order_totals(t, keep_orders_without_lines=True)
    counts = per_order.groupBy("lines").agg(F.count("*").alias("orders"))
    return counts.select(F.col("lines").cast("long").alias("lines"), F.col("orders").cast("long").alias("orders"),
                         _share_within("orders").alias("pct_of_orders"))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
REACTIVATED_CUSTOMERS_SQL = """
WITH days AS (SELECT DISTINCT customer_id, order_date FROM order_headers
              WHERE status = 'completed' AND order_date IS NOT NULL),
gaps AS (SELECT customer_id, order_date,
                order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days)
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS reactivated_customers
FROM gaps WHERE gap >= 90 GROUP BY 1"""

STATUS_BREAKDOWN_SQL = with_shop(f"""
SELECT status, count(*) AS order_count,
       {pct_of('count(*)', '(SELECT count(DISTINCT order_id) FROM order_headers)')} AS pct_of_all_orders
FROM oh GROUP BY status ORDER BY order_count DESC""")

STATUS_BREAKDOWN_BY_MONTH_SQL = with_shop(f""",
g AS (SELECT {month('order_date')} AS month, status, count(*) AS order_count
      FROM oh WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, status, order_count,
       {pct_of('order_count', 'sum(order_count) OVER (PARTITION BY month)')} AS pct_of_month_orders
FROM g""")

STATUS_BREAKDOWN_BY_STATE_SQL = with_shop(f""",
g AS (SELECT c.state, oh.status, count(DISTINCT oh.order_id) AS order_count
      FROM oh JOIN customers c USING (customer_id) GROUP BY 1, 2)
SELECT state, status, order_count,
       {pct_of('order_count', 'sum(order_count) OVER (PARTITION BY state)')} AS pct_of_state_orders
FROM g""")

ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'completed') AS completed_orders
FROM order_headers GROUP BY customer_id"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH n AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM order_headers GROUP BY 1)
SELECT count(*) AS total_customers, CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers,
       {pct_of('sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)', 'count(*)')} AS repeat_rate_pct
FROM n"""

_SPEND = """,
sp AS (SELECT c.customer_id, c.customer_name, c.state, count(DISTINCT cl.order_id) AS completed_orders,
              sum(cl.amount) AS spend
       FROM cl JOIN customers c USING (customer_id)
       GROUP BY c.customer_id, c.customer_name, c.state)
"""

CUSTOMER_LIFETIME_SPEND_SQL = with_shop(_SPEND + """
SELECT customer_id, customer_name, state, completed_orders, CAST(spend AS DOUBLE) AS lifetime_spend FROM sp""")

TOP_CUSTOMERS_BY_STATE_SQL = with_shop(_SPEND + """,
r AS (SELECT *, rank() OVER (PARTITION BY state ORDER BY spend DESC NULLS LAST) AS rk FROM sp)
SELECT state, customer_name, CAST(spend AS DOUBLE) AS lifetime_spend, CAST(rk AS BIGINT) AS rank_in_state
FROM r WHERE rk <= 3 ORDER BY state, rk""")

LAST_COMPLETED_ORDER_SQL = """
SELECT customer_id, max(order_date) AS last_order_date FROM order_headers
WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY customer_id"""

CUSTOMER_FIRST_ORDER_PROFILE_SQL = with_shop(""",
co AS (SELECT DISTINCT order_id, customer_id, order_date FROM oh WHERE status = 'completed'),
tot AS (SELECT co.order_id, co.customer_id, co.order_date, count(ol.order_item_id) AS lines,
               sum(ol.quantity) AS units, sum(ol.quantity * ol.unit_price) AS amount
        FROM co LEFT JOIN ol USING (order_id) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id) AS rn,
             count(*) OVER (PARTITION BY customer_id) AS n
      FROM tot)
SELECT c.customer_id, c.customer_name, c.state, c.signup_date, r.order_id AS first_order_id,
       r.order_date AS first_order_date, CAST(r.order_date - c.signup_date AS BIGINT) AS days_to_first_order,
       CAST(r.lines AS BIGINT) AS first_order_lines, CAST(r.units AS BIGINT) AS first_order_units,
       CAST(r.amount AS DOUBLE) AS first_order_value, CAST(r.n AS BIGINT) AS completed_orders
FROM r JOIN customers c USING (customer_id)
WHERE r.rn = 1 AND r.order_date IS NOT NULL""")

INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, signup_date FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = c.customer_id)"""

CUSTOMER_ORDER_GAPS_SQL = with_shop(""",
d AS (SELECT customer_id, order_date FROM oh WHERE status = 'completed' AND order_date IS NOT NULL),
g AS (SELECT customer_id, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, count(*) AS completed_orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2""")

BASKET_SIZE_DISTRIBUTION_SQL = with_shop(f""",
n AS (SELECT o.order_id, count(ol.order_item_id) AS lines
      FROM (SELECT DISTINCT order_id FROM oh WHERE status = 'completed') o LEFT JOIN ol USING (order_id)
      GROUP BY o.order_id)
SELECT lines, count(*) AS orders, {pct_of('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_orders
FROM n GROUP BY lines""")
