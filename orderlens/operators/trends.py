"""Reports that look back from a row: price jumps between sales, buyers of the last weeks, and every revenue subtotal.

None of them needs a window over all rows of a product or customer:

* A sale finds its predecessor among the sales of its own day, or else takes what was
  carried over from the product's last earlier day. So a product on a tenth
  of all lines is spread over as many tasks as there are days.
* A buyer's active days merge into spans of activity. Only the starts and ends of
  spans are counted, not each day that a buyer is active.
* Revenue is summed by state, category and month before any subtotal is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import COMPLETED, money, month_label, month_start, price_cents, rounded_ratio
from orderlens.functions.reference_sql import cents, hundredths, month, pct_of, with_shop
from orderlens.operators.sales import completed_lines
from orderlens.sources.tables import ShopTables


def price_change_since_last_sale(t: ShopTables) -> DataFrame:
    """Each dated completed line with the price of the product's last earlier sale, and the change.

    Orders rank by date, then id. The previous sale is the priced line with the
    highest id in the latest order before the line's own, so lines of one order
    never precede each other. Prices are compared to the cent. A line without a
    price has a previous sale but no change; a change from a price of 0 has no percentage.
    """
    lines = completed_lines(t).filter("order_date is not null").select(
        "order_item_id", "order_id", "product_id", "order_date", price_cents(F.col("unit_price")).alias("price"))
    sale = F.when(F.col("price").isNotNull(), F.struct("order_id", "order_item_id", "price", "order_date"))
    same_day = Window.partitionBy("product_id", "order_date").orderBy("order_id").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("product_id", "order_date").agg(F.max(sale).alias("last"))
    carried = days.select("product_id", "order_date", F.last("last", ignorenulls=True).over(earlier_days).alias("carried"))
    previous = F.coalesce(F.max(sale).over(same_day), "carried")
    found = lines.join(carried, ["product_id", "order_date"]).withColumn("previous", previous)
    change = F.col("price") - F.col("previous.price")
    return found.select(
        "order_item_id", "product_id", "order_date", money(F.col("price")).alias("unit_price"),
        F.col("previous.order_date").alias("prev_order_date"), money(F.col("previous.price")).alias("prev_unit_price"),
        money(change).alias("price_change"), rounded_ratio(100 * change, F.col("previous.price")).alias("pct_change"))


def buyers_in_last_days(t: ShopTables, days: int = 28) -> DataFrame:
    """Per calendar day, the exact number of customers with a completed order on it or in the ``days - 1`` days before.

    Covers every day from the first to the last completed order. A customer's order
    days less than ``days`` apart form one span; the number of buyers changes only
    where spans start and end.
    """
    orders = t.orders.filter((F.col("status") == COMPLETED) & F.col("order_date").isNotNull())
    active = orders.select("customer_id", "order_date").distinct()
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    spans = active.select("order_date", F.lag("order_date").over(by_customer).alias("before"),
                          F.lead("order_date").over(by_customer).alias("after"))
    starts = F.when(F.col("before").isNull() | (F.datediff("order_date", "before") >= days), F.struct(
        F.col("order_date").alias("day"), F.lit(1).alias("change")))
    ends = F.when(F.col("after").isNull() | (F.datediff("after", "order_date") >= days), F.struct(
        F.date_add("order_date", days).alias("day"), F.lit(-1).alias("change")))
    changes = spans.select(F.inline(F.array_compact(F.array(starts, ends)))).groupBy("day").agg(F.sum("change").alias("change"))
    # From here on there is one row for each calendar day, so a single window over all of them stays small.
    calendar = (orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).filter("first is not null")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    return calendar.join(changes, "day", "left").select(
        "day", F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day")).alias("buyers"))


def revenue_cube(t: ShopTables) -> DataFrame:
    """Completed revenue and orders for each state, category and month, and for all subtotals over them.

    ``all_states``, ``all_categories`` and ``all_months`` tell a subtotal from a
    missing state or category, which is a group of its own. An order has one state and
    month, but may have several categories. So orders are counted once with
    their categories and once without, and only states and months are summed up.
    """
    lines = (completed_lines(t).filter("order_date is not null")
             .join(t.products.select("product_id", "category"), "product_id")
             .groupBy("order_id", "customer_id", "order_date", "category").agg(F.sum("cents").alias("cents")))
    lines = lines.join(t.customers.select("customer_id", "state"), "customer_id").withColumn("month", month_start("order_date"))
    sums = [F.sum("cents").alias("cents"), F.sum("orders").alias("orders")]
    by_category = lines.withColumns({"orders": F.lit(1), "all_categories": F.lit(False)})
    orders = lines.groupBy("order_id", "state", "month").agg(F.sum("cents").alias("cents")).withColumns(
        {"orders": F.lit(1), "all_categories": F.lit(True), "category": F.lit(None).cast("string")})
    keys = ["all_categories", "state", "category", "month"]
    base = by_category.groupBy(*keys).agg(*sums).unionByName(orders.groupBy(*keys).agg(*sums))
    own = [F.col("all_categories"), F.col("category")]
    state, by_month = F.col("state"), F.col("month")
    cube = base.groupingSets([[*own, state, by_month], [*own, state], [*own, by_month], own], *own, state, by_month).agg(
        F.grouping("state").cast("boolean").alias("all_states"), F.grouping("month").cast("boolean").alias("all_months"), *sums)
    return cube.select("all_states", "all_categories", "all_months", "state", "category", month_label("month").alias("month"),
                       money(F.col("cents")).alias("revenue"), "orders")


# Reference SQL: what each report holds, stated without its way of computing it.
PRICE_CHANGE_SINCE_LAST_SALE_SQL = with_shop(f""",
s AS (SELECT *, dense_rank() OVER (ORDER BY order_date, order_id) AS place FROM cl WHERE order_date IS NOT NULL),
p AS (SELECT a.order_item_id, max(struct_pack(place := b.place, item := b.order_item_id, day := b.order_date, price := b.unit_price)) AS b
      FROM s a JOIN s b ON a.product_id = b.product_id AND b.place < a.place AND b.unit_price IS NOT NULL GROUP BY 1)
SELECT order_item_id, product_id, order_date, unit_price::DOUBLE AS unit_price, p.b.day AS prev_order_date,
       p.b.price::DOUBLE AS prev_unit_price, (unit_price - p.b.price)::DOUBLE AS price_change,
       {pct_of(cents("unit_price - p.b.price"), cents("p.b.price"))} AS pct_change
FROM s LEFT JOIN p USING (order_item_id)""")

BUYERS_IN_LAST_28_DAYS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_date FROM order_headers WHERE status = 'completed' AND order_date IS NOT NULL),
d AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, count(DISTINCT customer_id) AS buyers
FROM d LEFT JOIN o ON order_date BETWEEN day - 27 AND day GROUP BY day"""

REVENUE_CUBE_SQL = with_shop(f""",
x AS (SELECT state, category, {month("order_date")} AS month, amount, order_id
      FROM cl JOIN customers USING (customer_id) JOIN products USING (product_id) WHERE order_date IS NOT NULL)
SELECT grouping(state) = 1 AS all_states, grouping(category) = 1 AS all_categories, grouping(month) = 1 AS all_months,
       state, category, month, {hundredths(cents("sum(amount)"), "1")} AS revenue, count(DISTINCT order_id) AS orders
FROM x GROUP BY CUBE (state, category, month)""")
