"""Looking back: each order's status over time, and how closed months changed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import COMPLETED, money, month_label, month_start, utc_date
from orderlens.functions.reference_sql import month
from orderlens.operators.sales import line_totals_by_order
from orderlens.operators.status import valid_changes
from orderlens.sources.tables import ShopTables, orders_by_id

_BEFORE_ALL_DAYS = -1_000_000


def order_status_history(t: ShopTables) -> DataFrame:
    """Each order's status as periods without gaps: ``order_id, version, status, valid_from, valid_to``.

    The stored status holds first, then that of each valid change by
    ``changed_at`` (at equal times the largest ``change_id`` counts). A change to
    the status that already holds starts no period. Most orders have no change and
    keep their one period, so only the others are put in order. Changes are put in
    order within each day, and only one row per day meets the order's other days, so
    an order with very many changes is spread over several tasks.
    """
    orders = orders_by_id(t.orders.select("order_id", "status"))
    changed = valid_changes(t).select("order_id").distinct()
    unchanged = orders.join(changed, "order_id", "left_anti").select(
        "order_id", F.lit(1).cast("long").alias("version"), "status",
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return unchanged.unionByName(_periods(t, orders.join(changed, "order_id", "left_semi")))


def _periods(t: ShopTables, orders: DataFrame) -> DataFrame:
    """The periods of the given ``orders``, one row per order with its stored status."""
    changes = (valid_changes(t).groupBy("order_id", "changed_at")
               .agg(F.max(F.struct("change_id", "status")).alias("_last"))
               .select("order_id", F.col("_last.status").alias("status"), F.col("changed_at").alias("valid_from"))
               .join(orders.select("order_id"), "order_id", "left_semi"))
    events = orders.withColumn("valid_from", F.lit(None).cast("timestamp")).unionByName(changes)

    in_day = Window.partitionBy("order_id", "day").orderBy("valid_from")
    events = events.withColumn("day", F.coalesce(F.unix_date(utc_date(F.col("valid_from"))), F.lit(_BEFORE_ALL_DAYS)))
    events = events.withColumns({
        "first": F.row_number().over(in_day) == 1,
        "starts": ~F.col("status").eqNullSafe(F.lag("status").over(in_day))})
    later = ~F.col("first") & F.col("starts")

    by_day = Window.partitionBy("order_id").orderBy("day")
    backwards = Window.partitionBy("order_id").orderBy(F.desc("day"))
    days = events.groupBy("order_id", "day").agg(
        F.max(F.when(F.col("first"), F.col("status"))).alias("first_status"),
        F.max(F.struct("valid_from", "status")).alias("last"),
        F.min("valid_from").alias("first_at"),
        F.min(F.when(later, F.col("valid_from"))).alias("later_at"),
        F.count_if(later).alias("later"))
    days = days.withColumn("opens", (F.row_number().over(by_day) == 1)
                           | ~F.col("first_status").eqNullSafe(F.lag("last.status").over(by_day)))
    days = days.select(
        "order_id", "day", "opens",
        F.coalesce(F.sum(F.col("later") + F.col("opens").cast("long"))
                   .over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.min(F.when(F.col("opens"), F.col("first_at")).otherwise(F.col("later_at")))
        .over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("next_at"))

    periods = events.join(days, ["order_id", "day"]).where(F.when(F.col("first"), F.col("opens")).otherwise(F.col("starts")))
    return periods.select(
        "order_id", (F.col("earlier") + F.row_number().over(in_day)).cast("long").alias("version"), "status", "valid_from",
        F.coalesce(F.lead("valid_from").over(in_day), F.col("next_at")).alias("valid_to"))


def revenue_restatement_by_month(t: ShopTables) -> DataFrame:
    """Completed revenue per order month as known when the month closed, and what changed it since.

    A month closes at 00:00 UTC on the next month's first day. ``late_revenue``
    comes from orders that arrived after that, ``status_change_revenue`` from
    status changes that did. The changes are reduced to the latest one per order
    and month of arrival before they meet the orders.
    """
    headers = t.orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date", "status", "loaded_at")
    orders = (orders_by_id(headers).join(line_totals_by_order(t).select("order_id", "amount"), "order_id")
              .select("order_id", month_start("order_date").alias("month_start"), "status", "amount",
                      (month_start(utc_date(F.col("loaded_at"))) > month_start("order_date")).alias("late")))
    changes = (valid_changes(t).groupBy("order_id", month_start(utc_date(F.col("received_at"))).alias("received"))
               .agg(F.max(F.struct("changed_at", "change_id", "status")).alias("change")))
    in_time = F.col("received") <= F.col("month_start")
    known = orders.join(changes, "order_id", "left").groupBy("order_id", "month_start", "status", "amount", "late").agg(
        F.max(F.when(in_time, F.col("change"))).alias("at_close"), F.max("change").alias("current"))

    now = F.coalesce("current.status", "status") == COMPLETED
    then = F.coalesce("at_close.status", "status") == COMPLETED

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0))

    months = known.groupBy("month_start").agg(
        total(~F.col("late") & then).alias("reported"), total(F.col("late") & now).alias("late"), total(now).alias("current"))
    return months.orderBy("month_start").select(
        month_label("month_start").alias("month"), money(F.col("reported")).alias("reported_revenue"),
        money(F.col("late")).alias("late_revenue"),
        money(F.col("current") - F.col("reported") - F.col("late")).alias("status_change_revenue"),
        money(F.col("current")).alias("current_revenue"))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
_VALID_CHANGES = """
WITH ch AS (SELECT DISTINCT * FROM order_status_changes WHERE status IN ('completed', 'cancelled', 'returned')),
"""

ORDER_STATUS_HISTORY_SQL = _VALID_CHANGES + """
ev AS (SELECT DISTINCT order_id, status, NULL AS valid_from FROM order_headers
       UNION ALL
       SELECT order_id, arg_max(status, change_id), changed_at FROM ch
       WHERE order_id IN (SELECT order_id FROM order_headers) GROUP BY order_id, changed_at),
st AS (SELECT *, lag(status) OVER w AS previous, row_number() OVER w AS place FROM ev
       WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST))
SELECT order_id, row_number() OVER w AS version, status, valid_from, lead(valid_from) OVER w AS valid_to
FROM st WHERE place = 1 OR status IS DISTINCT FROM previous
WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)"""

REVENUE_RESTATEMENT_BY_MONTH_SQL = _VALID_CHANGES + f"""
v AS (SELECT order_id, coalesce(sum(quantity * CAST(unit_price AS DECIMAL(12,2))), 0) AS amount
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
o AS (SELECT DISTINCT order_id, {month('order_date')} AS month, status, amount, loaded_at,
             CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH AS TIMESTAMP) AS closed
      FROM order_headers JOIN v USING (order_id) WHERE order_date IS NOT NULL),
s AS (SELECT o.order_id, o.month, o.amount, any_value(epoch_us(o.loaded_at) >= epoch_us(o.closed)) AS late,
             coalesce(arg_max(ch.status, (ch.changed_at, ch.change_id)), any_value(o.status)) AS now,
             coalesce(arg_max(ch.status, (ch.changed_at, ch.change_id)) FILTER (WHERE epoch_us(ch.received_at) < epoch_us(o.closed)),
                      any_value(o.status)) AS at_close
      FROM o LEFT JOIN ch USING (order_id) GROUP BY ALL),
m AS (SELECT month, coalesce(sum(amount) FILTER (WHERE NOT late AND at_close = 'completed'), 0) AS reported,
             coalesce(sum(amount) FILTER (WHERE late AND now = 'completed'), 0) AS late,
             coalesce(sum(amount) FILTER (WHERE now = 'completed'), 0) AS latest
      FROM s GROUP BY 1)
SELECT month, reported::DOUBLE AS reported_revenue, late::DOUBLE AS late_revenue,
       (latest - reported - late)::DOUBLE AS status_change_revenue, latest::DOUBLE AS current_revenue
FROM m ORDER BY month"""
