"""Customers who had several orders in status returned at the same time.

The starts and ends of all return periods are counted along each customer's
time line. A running count needs the customer's events in order, but not in one
task: events are added up within each day, and only one row per day carries
the count on to the next. So an account with a large share of all orders is spread
over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import utc_date, utc_midnight_micros
from orderlens.operators.history import ORDER_STATUS_HISTORY_SQL, order_status_history
from orderlens.session import checkpoint_root
from orderlens.sources.tables import ShopTables, orders_by_id

RETURNED = "returned"
_NEVER = "9999-12-31"


def return_periods(t: ShopTables) -> DataFrame:
    """``customer_id, order_id, start, end`` of each period in which a dated order was returned.

    A status that holds from the beginning counts from 00:00 UTC of the order's
    date. ``end`` is null while the order is still returned; empty periods are left out.
    """
    periods = order_status_history(t).where(F.col("status") == RETURNED)
    orders = orders_by_id(t.orders.where("order_date is not null").select("order_id", "customer_id", "order_date"))
    placed = F.timestamp_micros(utc_midnight_micros(F.col("order_date")))
    return (periods.join(orders, "order_id")
            .select("customer_id", "order_id", F.coalesce("valid_from", placed).alias("start"), F.col("valid_to").alias("end"))
            .where("end is null or end > start"))


def _carried(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` with the running sum of ``value`` per customer in order of ``at``, as ``<value>_so_far``."""
    within = Window.partitionBy("customer_id", "day").orderBy("at")
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("customer_id", "day").agg(F.sum(value).alias("_total"))
    days = days.select("customer_id", "day", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    return (rows.join(days, ["customer_id", "day"])
            .withColumn(f"{value}_so_far", F.col("_before") + F.sum(value).over(within)).drop("_before"))


def overlapping_return_periods(t: ShopTables) -> DataFrame:
    """Each longest span during which at least two orders of a customer were returned at every moment.

    ``orders`` counts the orders returned at some moment of the span,
    ``most_at_once`` those at its busiest moment; ``overlap_to`` is null if the
    span never ends. An order that is returned, changed and returned again
    within one span counts once.
    """
    checkpoint_root(t.orders.sparkSession)
    periods = return_periods(t).checkpoint()
    starts = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started"))
    ends = F.when(F.col("end").isNotNull(),
                  F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))
    moments = (periods.select("customer_id", F.inline(F.array_compact(F.array(starts, ends)))).groupBy("customer_id", "at")
               .agg(F.sum("change").alias("change"), F.sum("started").alias("started")).withColumn("day", utc_date(F.col("at"))))
    counted = _carried(moments, "change").withColumnRenamed("change_so_far", "count")
    counted = counted.withColumn("count_before", F.col("count") - F.col("change"))
    opens = (F.col("count") >= 2) & (F.col("count_before") < 2)
    counted = _carried(counted.withColumn("opened", opens.cast("int")), "opened").withColumnRenamed("opened_so_far", "span")

    opened = F.col("opened") == 1
    spans = counted.where("count >= 2 or count_before >= 2").groupBy("customer_id", "span").agg(
        F.min(F.when(opened, F.col("at"))).alias("overlap_from"),
        F.max(F.when(F.col("count") < 2, F.col("at"))).alias("overlap_to"),
        F.sum(F.when(opened, F.col("count")).when(F.col("count") >= 2, F.col("started"))).alias("periods"),
        F.max("count").alias("most_at_once"))

    # An order's next period is in the same span as the one before if the span lasts through the time between them.
    by_order = Window.partitionBy("customer_id", "order_id").orderBy("start")
    again = periods.select("customer_id", F.col("start").alias("resumed"), F.lag("end").over(by_order).alias("paused"))
    again = again.where("paused is not null")
    paused = counted.where("count_before >= 2").select("customer_id", F.col("at").alias("paused"), "span")
    resumed = counted.where("count >= 2").select("customer_id", F.col("at").alias("resumed"), "span")
    repeats = (again.join(paused, ["customer_id", "paused"]).join(resumed, ["customer_id", "resumed", "span"])
               .groupBy("customer_id", "span").agg(F.count("*").alias("repeats")))
    return spans.join(repeats, ["customer_id", "span"], "left").select(
        "customer_id", "overlap_from", "overlap_to", (F.col("periods") - F.coalesce("repeats", F.lit(0))).alias("orders"),
        "most_at_once")


# Reference SQL (DuckDB over the raw tables): every instant is compared with all periods of the customer.
OVERLAPPING_RETURN_PERIODS_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, order_id, coalesce(valid_from, CAST(order_date AS TIMESTAMP)) AS a,
                  coalesce(valid_to, TIMESTAMP '{_NEVER}') AS b
           FROM ({ORDER_STATUS_HISTORY_SQL}) h JOIN order_headers USING (order_id)
           WHERE h.status = 'returned' AND order_date IS NOT NULL),
q AS (SELECT * FROM p WHERE b > a),
m AS (SELECT customer_id, a AS instant FROM q UNION SELECT customer_id, b FROM q),
c AS (SELECT m.customer_id, instant, count(order_id) AS n FROM m LEFT JOIN q ON q.customer_id = m.customer_id AND a <= instant AND instant < b GROUP BY ALL),
g AS (SELECT *, lead(instant) OVER w AS until, n >= 2 AND coalesce(lag(n) OVER w, 0) < 2 AS opens FROM c
      WINDOW w AS (PARTITION BY customer_id ORDER BY instant)),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY instant) AS span FROM g),
r AS (SELECT customer_id, min(instant) AS overlap_from, max(until) AS ending, max(n) AS most_at_once
      FROM s WHERE n >= 2 GROUP BY customer_id, span)
SELECT r.customer_id, overlap_from, nullif(ending, TIMESTAMP '{_NEVER}') AS overlap_to,
       count(DISTINCT order_id) AS orders, any_value(most_at_once) AS most_at_once
FROM r JOIN q ON q.customer_id = r.customer_id AND a < ending AND b > overlap_from GROUP BY ALL"""
