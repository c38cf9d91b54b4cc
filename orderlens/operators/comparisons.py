"""What changed between two months or two loads, and how soon customers come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import COMPLETED, money, month_label, month_start
from orderlens.functions.reference_sql import month, with_shop
from orderlens.operators.sales import completed_lines, line_totals_by_order
from orderlens.operators.status import apply_status_changes
from orderlens.sources.store import TableStore
from orderlens.sources.tables import ShopTables, orders_by_id


def revenue_change_drivers(t: ShopTables) -> DataFrame:
    """Each month's change in revenue from the previous month with sales, split into its causes.

    For a product sold in both months, ``price_effect`` is what this month's
    units brought in beyond the earlier average price, and ``volume_effect`` the rest.
    Without a positive number of units in both months there is no average price, and all of the change
    is volume. Sales are summed by product and month before the months meet, and
    each sum is sent once as its own month and once as the next month's past.
    """
    sold = (completed_lines(t).where("order_date is not null and cents is not null")
            .groupBy("product_id", month_start("order_date").alias("month"))
            .agg(F.sum("quantity").alias("units"), F.sum("cents").alias("cents")))
    in_order = Window.orderBy("month")  # one row per month
    months = sold.select("month").distinct().select(
        "month", F.lead("month").over(in_order).alias("next"), F.lag("month").over(in_order).isNull().alias("first"))
    own = F.when(~F.col("first"), F.struct("month", F.lit(True).alias("now"), "units", "cents"))
    past = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("month"), F.lit(False).alias("now"), "units", "cents"))
    pairs = sold.join(months, "month").select("product_id", F.inline(F.array_compact(F.array(own, past))))
    units, cents, old_units, old_cents = (
        F.max(F.when(F.col("now") == now, F.col(value))).alias(name) for name, now, value in (
            ("units", True, "units"), ("cents", True, "cents"), ("old_units", False, "units"), ("old_cents", False, "cents")))
    pairs = pairs.groupBy("product_id", "month").agg(units, cents, old_units, old_cents)

    both = F.col("cents").isNotNull() & F.col("old_cents").isNotNull()
    priced = (F.col("units") > 0) & (F.col("old_units") > 0)
    at_old_price = F.when(priced, F.col("units").cast("double") * F.col("old_cents") / F.col("old_units")).otherwise(F.col("cents"))

    def total(condition, value):
        return F.coalesce(F.sum(F.when(condition, value)) / 100, F.lit(0.0))

    change = F.coalesce(F.sum("cents"), F.lit(0)) - F.coalesce(F.sum("old_cents"), F.lit(0))
    return pairs.groupBy("month").agg(
        money(change).alias("change_vs_prev_month"),
        total(both, F.col("cents") - at_old_price).alias("price_effect"),
        total(both, at_old_price - F.col("old_cents")).alias("volume_effect"),
        total(F.col("old_cents").isNull(), F.col("cents")).alias("started_products"),
        total(F.col("cents").isNull(), -F.col("old_cents")).alias("stopped_products"),
    ).orderBy("month").withColumn("month", month_label("month"))


def time_to_second_order(t: ShopTables) -> DataFrame:
    """After how many days customers place their second order, as a share that is fair to recent customers.

    A customer with one order so far counts only for the days since then (a
    Kaplan-Meier estimate). ``at_risk`` are those who could still come back after
    so many ``days``, ``pct_came_back`` is the estimated share who have by then.
    """
    dated = orders_by_id(t.orders.where("order_date is not null").select("order_id", "customer_id", "order_date"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    days = dated.groupBy("customer_id", "order_date").agg(F.count("*").alias("orders"))
    first = days.select("order_date", "orders", F.lead("order_date").over(by_day).alias("next"),
                        F.row_number().over(by_day).alias("place")).where("place = 1")
    returned = F.when(F.col("orders") > 1, 0).otherwise(F.datediff("next", "order_date"))
    latest = t.orders.agg(F.max("order_date")).scalar()
    lengths = (first.select(returned.alias("returned"), F.coalesce(returned, F.datediff(latest, F.col("order_date"))).alias("days"))
               .groupBy("days").agg(F.count("*").alias("customers"), F.count("returned").alias("came_back")))
    # From here on there is one row for each number of days.
    counted = lengths.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.desc("days")))).where("came_back > 0")
    stayed_away = F.product(1 - F.col("came_back") / F.col("at_risk")).over(Window.orderBy("days"))
    return counted.select(F.col("days").cast("long").alias("days"), "at_risk", "came_back",
                          (100 * (1 - stayed_away)).alias("pct_came_back")).orderBy("days")


def customer_totals_at(t: ShopTables, moment: dt.datetime) -> DataFrame:
    """``customer_id, orders, cents`` of completed orders, from the rows that had arrived before ``moment``."""
    known = t.with_frames(orders=t.orders.where(F.col("loaded_at") < F.lit(moment)),
                          status_changes=t.status_changes.where(F.col("received_at") < F.lit(moment)))
    return (apply_status_changes(known).where(F.col("status") == COMPLETED)
            .join(line_totals_by_order(t).select("order_id", "amount"), "order_id", "left")
            .groupBy("customer_id").agg(F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("cents")))


def changes_between_loads(t: ShopTables, store: TableStore, earlier: dt.datetime, later: dt.datetime) -> DataFrame:
    """Customers whose totals differ between two moments, each with its old and new totals.

    Writes the totals of both moments and the differences, and returns the latter.
    ``change`` is ``added``, ``removed`` or ``changed``; a system that holds the
    earlier totals has the later ones once it has applied these rows.
    """
    old, new = (
        store.read_snapshot(store.write(customer_totals_at(t, moment), name)).select(
            "customer_id", F.col("orders").alias(f"{side}_orders"), F.col("cents").alias(f"{side}_cents"))
        for side, name, moment in (("old", "earlier_totals", earlier), ("new", "later_totals", later)))
    gone, came = F.col("new_orders").isNull(), F.col("old_orders").isNull()
    same = F.col("old_orders").eqNullSafe(F.col("new_orders")) & F.col("old_cents").eqNullSafe(F.col("new_cents"))
    found = old.join(new, "customer_id", "full").where(~same).select(
        "customer_id", F.when(came, "added").when(gone, "removed").otherwise("changed").alias("change"), "old_orders", "new_orders",
        money(F.col("old_cents")).alias("old_spend"), money(F.col("new_cents")).alias("new_spend"))
    return store.read_snapshot(store.write(found, "differences"))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
REVENUE_CHANGE_DRIVERS_SQL = with_shop(f""",
s AS (SELECT product_id, {month("order_date")} AS month, sum(quantity) AS u, sum(amount)::DOUBLE AS s
      FROM cl WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM s)),
p AS (SELECT m.month, product_id, n.u, n.s, o.u AS ou, o.s AS os
      FROM m CROSS JOIN (SELECT DISTINCT product_id FROM s) LEFT JOIN s n USING (month, product_id)
      LEFT JOIN s o ON o.month = m.previous AND o.product_id = product_id WHERE m.previous IS NOT NULL),
e AS (SELECT *, CASE WHEN u > 0 AND ou > 0 THEN s - u * os / ou ELSE 0 END AS price FROM p)
SELECT month, coalesce(sum(s), 0) - coalesce(sum(os), 0) AS change_vs_prev_month,
       coalesce(sum(price) FILTER (WHERE s IS NOT NULL AND os IS NOT NULL), 0) AS price_effect,
       coalesce(sum(s - os - price) FILTER (WHERE s IS NOT NULL AND os IS NOT NULL), 0) AS volume_effect,
       coalesce(sum(s) FILTER (WHERE os IS NULL), 0) AS started_products,
       coalesce(-sum(os) FILTER (WHERE s IS NULL), 0) AS stopped_products
FROM e GROUP BY month ORDER BY month""")

TIME_TO_SECOND_ORDER_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers WHERE order_date IS NOT NULL),
r AS (SELECT *, row_number() OVER w AS place, lead(order_date) OVER w - order_date AS gap FROM o
      WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
f AS (SELECT gap, coalesce(gap, (SELECT max(order_date) FROM o) - order_date) AS days FROM r WHERE place = 1),
d AS (SELECT a.days, count(*) AS at_risk, count(*) FILTER (WHERE f.gap = a.days) AS came_back
      FROM (SELECT DISTINCT gap AS days FROM f WHERE gap IS NOT NULL) a JOIN f ON f.days >= a.days GROUP BY 1)
SELECT days, at_risk, came_back, 100 * (1 - product(1 - came_back / at_risk) OVER (ORDER BY days)) AS pct_came_back
FROM d ORDER BY days"""


def _totals_sql(moment: str) -> str:
    return f"""
SELECT customer_id, count(*) AS orders, coalesce(sum(amount), 0) AS spend FROM (
  SELECT o.order_id, any_value(o.customer_id) AS customer_id, any_value(v.amount) AS amount,
         coalesce(arg_max(c.status, (c.changed_at, c.change_id)), any_value(o.status)) AS status
  FROM order_headers o LEFT JOIN v USING (order_id)
  LEFT JOIN order_status_changes c ON c.order_id = o.order_id AND c.status IN ('completed', 'cancelled', 'returned')
       AND epoch_us(c.received_at) < epoch_us(TIMESTAMP '{moment}')
  WHERE epoch_us(o.loaded_at) < epoch_us(TIMESTAMP '{moment}') GROUP BY 1)
WHERE status = 'completed' GROUP BY 1"""


CHANGES_BETWEEN_LOADS_SQL = with_shop(f""",
v AS (SELECT order_id, sum(quantity * unit_price) AS amount FROM ol GROUP BY 1),
a AS ({_totals_sql("2025-12-01")}),
b AS ({_totals_sql("2026-01-01")})
SELECT customer_id, CASE WHEN a.orders IS NULL THEN 'added' WHEN b.orders IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.orders AS old_orders, b.orders AS new_orders, a.spend::DOUBLE AS old_spend, b.spend::DOUBLE AS new_spend
FROM a FULL JOIN b USING (customer_id) WHERE a.orders IS DISTINCT FROM b.orders OR a.spend IS DISTINCT FROM b.spend""")
