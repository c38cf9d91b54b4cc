"""Monthly revenue series: totals, running totals, growth and their splits.

Months are grouped on the month's first day (a date, cheap to hash and sort)
and formatted as ``yyyy-MM`` on output. The series has one row per month, so
the running-total and previous-month windows run over a few dozen rows: an
unpartitioned window is the right tool here and its size does not grow with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import month_label, month_start, money, pct, rounded_ratio
from orderlens.functions.reference_sql import cents, hundredths, month, pct_of, with_shop
from orderlens.operators.sales import completed_lines, completed_order_totals, order_line_totals
from orderlens.sources.tables import ShopTables


def _by_month() -> Window:
    return Window.orderBy("month_start")


def monthly_totals(t: ShopTables) -> DataFrame:
    """Exact completed revenue and orders with lines per month: ``month_start, revenue, orders``.

    Lines of orders without a date are left out; a completed order without
    lines is not counted.
    """
    per_order = completed_order_totals(t).where(F.col("order_date").isNotNull())
    return (per_order.groupBy(month_start("order_date").alias("month_start"))
            .agg(F.sum("amount").alias("revenue"), F.count("*").alias("orders")))


def monthly_revenue(t: ShopTables) -> DataFrame:
    """Revenue and number of completed orders per calendar month, ordered by month."""
    return (monthly_totals(t)
            .select(month_label("month_start").alias("month"), money(F.col("revenue")).alias("revenue"),
                    F.col("orders").cast("long").alias("orders"), "month_start")
            .orderBy("month_start").drop("month_start"))


def cumulative_revenue(t: ShopTables) -> DataFrame:
    """Monthly completed revenue with its running total over the months present."""
    m = monthly_totals(t)
    return (m.select(month_label("month_start").alias("month"), money(F.col("revenue")).alias("revenue"),
                     money(F.sum("revenue").over(_by_month())).alias("cumulative_revenue"), "month_start")
            .orderBy("month_start").drop("month_start"))


def revenue_growth(t: ShopTables) -> DataFrame:
    """Month-over-month change in completed revenue, absolute and in percent.

    The previous month is the previous month present, so gaps are skipped.
    The percentage is null when the previous revenue is 0.
    """
    m = monthly_totals(t).withColumn("prev", F.lag("revenue").over(_by_month()))
    change = F.col("revenue") - F.col("prev")
    return (m.select(month_label("month_start").alias("month"), money(F.col("revenue")).alias("revenue"),
                     money(change).alias("change_vs_prev_month"),
                     pct(change, F.col("prev")).alias("pct_change_vs_prev_month"), "month_start")
            .orderBy("month_start").drop("month_start"))


def revenue_overview(t: ShopTables) -> DataFrame:
    """Dashboard revenue table: revenue, orders, running total and change, unrounded.

    Sums are exact to the cent because every amount has two decimals.
    """
    m = monthly_totals(t)
    return (m.select(month_label("month_start").alias("month"), money(F.col("revenue")).alias("revenue"),
                     F.col("orders").cast("long").alias("orders"),
                     money(F.sum("revenue").over(_by_month())).alias("cumulative_revenue"),
                     money(F.col("revenue") - F.lag("revenue").over(_by_month())).alias("change_vs_prev_month"),
                     "month_start")
            .orderBy("month_start").drop("month_start"))


def average_order_value_by_month(t: ShopTables) -> DataFrame:
    """Average completed order value per month: revenue / orders, rounded half away from zero."""
    m = monthly_totals(t)
    return (m.select(month_label("month_start").alias("month"), money(F.col("revenue")).alias("revenue"),
                     F.col("orders").cast("long").alias("orders"),
                     rounded_ratio(F.col("revenue"), F.col("orders") * 100).alias("avg_order_value"), "month_start")
            .orderBy("month_start").drop("month_start"))


def lost_revenue_by_month(t: ShopTables) -> DataFrame:
    """Value of cancelled and returned orders per month and status: revenue the shop did not keep."""
    per_order = order_line_totals(t, ["cancelled", "returned"]).where(F.col("order_date").isNotNull())
    return (per_order.groupBy(month_start("order_date").alias("month_start"), "status")
            .agg(F.sum("amount").alias("lost_revenue"), F.count("*").alias("orders"))
            .select(month_label("month_start").alias("month"), "status",
                    money(F.col("lost_revenue")).alias("lost_revenue"), F.col("orders").cast("long").alias("orders")))


def category_monthly_revenue(t: ShopTables) -> DataFrame:
    """Completed revenue and orders per month and product category (known products only).

    An order with lines in two categories counts in both. Lines are rolled up
    per order and category first, where the join left them partitioned.
    """
    lines = completed_lines(t).where(F.col("order_date").isNotNull())
    products = t.products.select("product_id", "category")
    per_order = (lines.join(products, "product_id")
                 .groupBy("order_id", month_start("order_date").alias("month_start"), "category")
                 .agg(F.sum("cents").alias("amount")))
    return (per_order.groupBy("month_start", "category")
            .agg(F.sum("amount").alias("revenue"), F.count("*").alias("orders"))
            .select(month_label("month_start").alias("month"), "category", money(F.col("revenue")).alias("revenue"),
                    F.col("orders").cast("long").alias("orders")))


def state_monthly_revenue(t: ShopTables) -> DataFrame:
    """Completed revenue and distinct buying customers per customer state and month.

    Orders are rolled up per customer and month before meeting the customer
    table, so a customer with many orders sends one row per month.
    """
    per_order = completed_order_totals(t).where(F.col("order_date").isNotNull())
    per_customer = (per_order.groupBy("customer_id", month_start("order_date").alias("month_start"))
                    .agg(F.sum("amount").alias("amount")))
    customers = t.customers.select("customer_id", "state")
    return (per_customer.join(customers, "customer_id")
            .groupBy("state", "month_start")
            .agg(F.sum("amount").alias("revenue"), F.count("*").alias("buyers"))
            .select("state", month_label("month_start").alias("month"), money(F.col("revenue")).alias("revenue"),
                    F.col("buyers").cast("long").alias("buyers")))


def new_vs_returning_revenue(t: ShopTables) -> DataFrame:
    """Monthly completed revenue split between first-time and returning buyers.

    A buyer's first month is the month of their earliest dated completed
    order, with or without lines.
    """
    first = (t.orders.where((F.col("status") == "completed") & F.col("order_date").isNotNull())
             .groupBy("customer_id").agg(month_start(F.min("order_date")).alias("first_month")))
    per_order = completed_order_totals(t).where(F.col("order_date").isNotNull())
    per_customer = (per_order.groupBy("customer_id", month_start("order_date").alias("month_start"))
                    .agg(F.sum("amount").alias("amount")))
    is_new = F.col("month_start") == F.col("first_month")
    zero = F.lit(0).cast("long")
    return (per_customer.join(first, "customer_id")
            .groupBy("month_start")
            .agg(F.coalesce(F.sum(F.when(is_new, F.col("amount"))), zero).alias("new_revenue"),
                 F.coalesce(F.sum(F.when(~is_new, F.col("amount"))), zero).alias("returning_revenue"),
                 F.count(F.when(is_new, 1)).alias("new_buyers"),
                 F.count(F.when(~is_new, 1)).alias("returning_buyers"))
            .select(month_label("month_start").alias("month"), money(F.col("new_revenue")).alias("new_revenue"),
                    money(F.col("returning_revenue")).alias("returning_revenue"),
                    F.col("new_buyers").cast("long").alias("new_buyers"),
                    F.col("returning_buyers").cast("long").alias("returning_buyers"), "month_start")
            .orderBy("month_start").drop("month_start"))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
_MONTHLY = """,
m AS (SELECT date_trunc('month', order_date) AS ms, sum(amount) AS revenue, count(DISTINCT order_id) AS orders
      FROM cl WHERE order_date IS NOT NULL GROUP BY 1)
"""

MONTHLY_REVENUE_SQL = with_shop(_MONTHLY + f"""
SELECT {month('ms')} AS month, CAST(revenue AS DOUBLE) AS revenue, orders FROM m ORDER BY ms""")

CUMULATIVE_REVENUE_SQL = with_shop(_MONTHLY + f"""
SELECT {month('ms')} AS month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY ms) AS DOUBLE) AS cumulative_revenue
FROM m ORDER BY ms""")

REVENUE_GROWTH_SQL = with_shop(_MONTHLY + f""",
g AS (SELECT ms, revenue, lag(revenue) OVER (ORDER BY ms) AS prev FROM m)
SELECT {month('ms')} AS month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue - prev AS DOUBLE) AS change_vs_prev_month,
       {pct_of(cents('revenue - prev'), cents('prev'))} AS pct_change_vs_prev_month
FROM g ORDER BY ms""")

REVENUE_OVERVIEW_SQL = with_shop(_MONTHLY + f"""
SELECT {month('ms')} AS month, CAST(revenue AS DOUBLE) AS revenue, orders,
       CAST(sum(revenue) OVER (ORDER BY ms) AS DOUBLE) AS cumulative_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY ms) AS DOUBLE) AS change_vs_prev_month
FROM m ORDER BY ms""")

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = with_shop(_MONTHLY + f"""
SELECT {month('ms')} AS month, CAST(revenue AS DOUBLE) AS revenue, orders,
       {hundredths(cents('revenue'), 'orders')} AS avg_order_value
FROM m ORDER BY ms""")

LOST_REVENUE_BY_MONTH_SQL = with_shop(f"""
SELECT {month('oh.order_date')} AS month, oh.status,
       CAST(sum(ol.quantity * ol.unit_price) AS DOUBLE) AS lost_revenue, count(DISTINCT oh.order_id) AS orders
FROM ol JOIN oh USING (order_id)
WHERE oh.status IN ('cancelled', 'returned') AND oh.order_date IS NOT NULL
GROUP BY 1, 2""")

CATEGORY_MONTHLY_REVENUE_SQL = with_shop(f"""
SELECT {month('cl.order_date')} AS month, p.category, CAST(sum(cl.amount) AS DOUBLE) AS revenue,
       count(DISTINCT cl.order_id) AS orders
FROM cl JOIN products p USING (product_id)
WHERE cl.order_date IS NOT NULL
GROUP BY 1, 2""")

STATE_MONTHLY_REVENUE_SQL = with_shop(f"""
SELECT c.state, {month('cl.order_date')} AS month, CAST(sum(cl.amount) AS DOUBLE) AS revenue,
       count(DISTINCT cl.customer_id) AS buyers
FROM cl JOIN customers c USING (customer_id)
WHERE cl.order_date IS NOT NULL
GROUP BY 1, 2""")

NEW_VS_RETURNING_REVENUE_SQL = with_shop(f""",
firsts AS (SELECT customer_id, {month('min(order_date)')} AS first_month
           FROM oh WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1),
x AS (SELECT {month('cl.order_date')} AS month, cl.customer_id, cl.amount, f.first_month
      FROM cl JOIN firsts f USING (customer_id) WHERE cl.order_date IS NOT NULL)
SELECT month,
       CAST(coalesce(sum(amount) FILTER (WHERE month = first_month), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE month > first_month), 0) AS DOUBLE) AS returning_revenue,
       count(DISTINCT customer_id) FILTER (WHERE month = first_month) AS new_buyers,
       count(DISTINCT customer_id) FILTER (WHERE month > first_month) AS returning_buyers
FROM x GROUP BY month ORDER BY month""")
