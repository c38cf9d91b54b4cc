"""Product and category reports.

Sales are aggregated by ``product_id`` (partial aggregation absorbs the very
popular products) before meeting the catalog. The catalog is a dimension that
Spark broadcasts when its size estimate is small and sort-merge joins
otherwise; adaptive execution revisits that choice with run-time sizes.
Rankings over products use windows sized by the catalog, not by the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import ALLOWED_STATUSES, money, pct, price_cents, rounded_ratio
from orderlens.functions.reference_sql import cents, hundredths, pct_of, with_shop
from orderlens.operators.sales import completed_lines, orders_with_status
from orderlens.sources.tables import ShopTables


def product_sales(t: ShopTables) -> DataFrame:
    """Units and exact revenue (cents) per sold product id, known to the catalog or not."""
    if t.product_totals is not None:
        return t.product_totals
    return (completed_lines(t).groupBy("product_id")
            .agg(F.sum("quantity").alias("units_sold"), F.sum("cents").alias("revenue")))


def _known_product_sales(t: ShopTables) -> DataFrame:
    products = t.products.select("product_id", "product_name", "category")
    return product_sales(t).join(products, "product_id")


def top_products(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` known products with the highest completed revenue, ties broken by product id."""
    top = (_known_product_sales(t)
           .orderBy(F.desc_nulls_last("revenue"), F.asc("product_id")).limit(n))
    return top.select("product_name", "category", F.col("units_sold").cast("long").alias("units_sold"),
                      money(F.col("revenue")).alias("revenue"))


def product_revenue_ranking(t: ShopTables) -> DataFrame:
    """Every sold known product ranked by completed revenue; ties share a rank and leave a gap."""
    w = Window.orderBy(F.desc_nulls_last("revenue"))
    return (_known_product_sales(t)
            .withColumn("revenue_rank", F.rank().over(w))
            .select("product_id", "product_name", "category", F.col("units_sold").cast("long").alias("units_sold"),
                    money(F.col("revenue")).alias("revenue"), F.col("revenue_rank").cast("long").alias("revenue_rank")))


def category_top_products(t: ShopTables, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category, ties kept.

    Filtering the rank against a literal lets Spark insert a partial top-k per
    category before the shuffle, so a large category never moves whole.
    """
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"))
    ranked = _known_product_sales(t).withColumn("rank_in_category", F.rank().over(w))
    return (ranked.where(F.col("rank_in_category") <= k)
            .select("category", "product_id", "product_name", money(F.col("revenue")).alias("revenue"),
                    F.col("rank_in_category").cast("long").alias("rank_in_category")))


def category_share(t: ShopTables) -> DataFrame:
    """Completed revenue per category and its percentage of all completed revenue.

    The total includes lines whose product is unknown, so the shares may add
    up to less than 100. One pass: sales per product are matched to the
    catalog with a left join and the total is taken over the category rows.
    """
    products = t.products.select("product_id", "category", F.lit(True).alias("known"))
    by_category = (product_sales(t).join(products, "product_id", "left")
                   .groupBy("known", "category").agg(F.sum("revenue").alias("category_revenue")))
    total = F.sum("category_revenue").over(Window.partitionBy())
    return (by_category.withColumn("total", total)
            .where(F.col("known"))
            .select("category", money(F.col("category_revenue")).alias("category_revenue"),
                    pct(F.col("category_revenue"), F.col("total")).alias("pct_of_total_revenue"),
                    F.col("category_revenue").alias("_sort"))
            .orderBy(F.desc("_sort")).drop("_sort"))


def sale_price_discount_by_product(t: ShopTables) -> DataFrame:
    """Average sale price of each product against its list price, and the discount given."""
    lines = completed_lines(t).where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    sales = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum("cents").alias("sales"))
    products = t.products.select("product_id", "product_name", F.col("unit_price").alias("list_price"))
    units, list_price, amount = F.col("units"), F.col("list_price"), F.col("sales")
    listed = units * price_cents(list_price)
    return (sales.join(products, "product_id")
            .select("product_id", "product_name", list_price.cast("double").alias("list_price"),
                    units.cast("long").alias("units"), money(amount).alias("sales"),
                    F.when(units > 0, rounded_ratio(amount, units * 100)).alias("avg_sale_price"),
                    F.when((units > 0) & (list_price != 0), pct(listed - amount, listed)).alias("discount_pct")))


def return_rate_by_product(t: ShopTables) -> DataFrame:
    """Per known product, the share of its orders that were returned or cancelled."""
    orders = orders_with_status(t, ALLOWED_STATUSES).select("order_id", "status")
    order_products = t.order_lines.select("order_id", "product_id").distinct()
    pairs = orders.join(order_products, "order_id")
    per_product = (pairs.groupBy("product_id")
                   .agg(F.count("*").alias("orders"),
                        F.count(F.when(F.col("status") == "returned", 1)).alias("returned_orders"),
                        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled_orders")))
    products = t.products.select("product_id", "product_name")
    o = F.col("orders")
    return (per_product.join(products, "product_id")
            .select("product_id", "product_name", o.cast("long").alias("orders"),
                    F.col("returned_orders").cast("long").alias("returned_orders"),
                    F.col("cancelled_orders").cast("long").alias("cancelled_orders"),
                    pct(F.col("returned_orders"), o).alias("return_rate_pct"),
                    pct(F.col("cancelled_orders"), o).alias("cancel_rate_pct")))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
_PRODUCT_SALES = """,
ps AS (SELECT p.product_id, p.product_name, p.category, sum(cl.quantity) AS units_sold, sum(cl.amount) AS revenue
       FROM cl JOIN products p USING (product_id)
       GROUP BY p.product_id, p.product_name, p.category)
"""

TOP_PRODUCTS_SQL = with_shop(_PRODUCT_SALES + """
SELECT product_name, category, CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DOUBLE) AS revenue
FROM ps ORDER BY ps.revenue DESC NULLS LAST, product_id LIMIT 10""")

PRODUCT_REVENUE_RANKING_SQL = with_shop(_PRODUCT_SALES + """
SELECT product_id, product_name, category, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(revenue AS DOUBLE) AS revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank
FROM ps""")

CATEGORY_TOP_PRODUCTS_SQL = with_shop(_PRODUCT_SALES + """,
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS rk FROM ps)
SELECT category, product_id, product_name, CAST(revenue AS DOUBLE) AS revenue, CAST(rk AS BIGINT) AS rank_in_category
FROM r WHERE rk <= 3""")

CATEGORY_SHARE_SQL = with_shop(f"""
SELECT p.category, CAST(sum(cl.amount) AS DOUBLE) AS category_revenue,
       {pct_of(cents('sum(cl.amount)'), cents('(SELECT sum(amount) FROM cl)'))} AS pct_of_total_revenue
FROM cl JOIN products p USING (product_id)
GROUP BY p.category
ORDER BY sum(cl.amount) DESC""")

SALE_PRICE_DISCOUNT_BY_PRODUCT_SQL = with_shop(f""",
s AS (SELECT product_id, sum(quantity) AS units, sum(amount) AS sales FROM cl
      WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1),
j AS (SELECT s.*, p.product_name, CAST(p.unit_price AS DECIMAL(12,2)) AS list_price
      FROM s JOIN products p USING (product_id))
SELECT product_id, product_name, CAST(list_price AS DOUBLE) AS list_price, CAST(units AS BIGINT) AS units,
       CAST(sales AS DOUBLE) AS sales,
       CASE WHEN units > 0 THEN {hundredths(cents('sales'), 'units')} END AS avg_sale_price,
       CASE WHEN units > 0 AND list_price <> 0 THEN
            {pct_of(f"units * {cents('list_price')} - {cents('sales')}", f"units * {cents('list_price')}")} END
            AS discount_pct
FROM j""")

RETURN_RATE_BY_PRODUCT_SQL = with_shop(f""",
pairs AS (SELECT DISTINCT ol.product_id, oh.order_id, oh.status FROM ol JOIN oh USING (order_id)
          WHERE oh.status IN ('completed', 'cancelled', 'returned')),
g AS (SELECT product_id, count(*) AS orders, count(*) FILTER (WHERE status = 'returned') AS returned_orders,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
      FROM pairs GROUP BY 1)
SELECT g.product_id, p.product_name, orders, returned_orders, cancelled_orders,
       {pct_of('returned_orders', 'orders')} AS return_rate_pct,
       {pct_of('cancelled_orders', 'orders')} AS cancel_rate_pct
FROM g JOIN products p USING (product_id)""")
