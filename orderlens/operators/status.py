"""Applying the order status change feed to the order headers.

A change is valid when its status is exactly an allowed value and its order
exists. The current status of an order is that of its valid change with the
latest ``changed_at`` (ties: larger ``change_id``), whatever order the
changes arrived in; an order without valid changes keeps its stored status.
The latest change per order is a ``max`` over a ``(changed_at, change_id,
status)`` struct: an ordinary aggregate with partial aggregation, no sort and
no window over an order's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import ALLOWED_STATUSES, pct
from orderlens.functions.reference_sql import pct_of
from orderlens.sources.store import TableStore
from orderlens.sources.tables import ShopTables, distinct_changes, orders_by_id


def rejected_status_changes(t: ShopTables) -> DataFrame:
    """Distinct changes that cannot be applied, with ``invalid_status`` and ``unknown_order``; both can be true.

    The ids of unknown orders are found first, on distinct ids. The changes then
    meet only those few ids, so an order with very many changes is never gathered.
    """
    changes = distinct_changes(t)
    unknown = (t.status_changes.select("order_id").distinct()
               .join(t.orders.select("order_id").distinct(), "order_id", "left_anti").withColumn("_unknown", F.lit(True)))
    status = F.col("status")
    flagged = changes.join(unknown, "order_id", "left").withColumns({
        "invalid_status": status.isNull() | ~status.isin(*ALLOWED_STATUSES),
        "unknown_order": F.coalesce("_unknown", F.lit(False))})
    return flagged.where("invalid_status or unknown_order").select(*changes.columns, "invalid_status", "unknown_order").select(
        "change_id", "order_id", "status", "changed_at", "received_at", "invalid_status", "unknown_order")


def valid_changes(t: ShopTables) -> DataFrame:
    """Distinct changes to an allowed status, of known orders or not."""
    status = F.col("status")
    return distinct_changes(t).where(status.isNotNull() & status.isin(*ALLOWED_STATUSES))


def latest_valid_change(changes: DataFrame) -> DataFrame:
    """Per order, the status and time of its latest change, and the number of changes.

    ``changes`` must already be distinct and valid.
    """
    latest = F.max(F.struct("changed_at", "change_id", "status"))
    return (changes.groupBy("order_id")
            .agg(latest.alias("_latest"), F.count("*").alias("changes"))
            .select("order_id", F.col("_latest.status").alias("status"),
                    F.col("_latest.changed_at").alias("changed_at"), F.col("changes").cast("long").alias("changes")))


def apply_status_changes(t: ShopTables) -> DataFrame:
    """One row per distinct order with its current status after the valid changes.

    Changes with a valid status are reduced to the latest one per order before
    they meet the orders (a partial aggregate, so an order with very many
    changes sends one row per map task); changes of unknown orders find no
    order in the left join and drop out, as their classification says.
    """
    latest = latest_valid_change(valid_changes(t)).select("order_id", F.col("status").alias("_new"),
                                                          F.col("changed_at").alias("status_changed_at"))
    orders = orders_by_id(t.orders.select("order_id", "customer_id", "order_date", "status"))
    return (orders.join(latest, "order_id", "left")
            .select("order_id", "customer_id", "order_date",
                    F.when(F.col("status_changed_at").isNotNull(), F.col("_new")).otherwise(F.col("status"))
                    .alias("status"), "status_changed_at"))


def merge_status_changes(t: ShopTables, store: TableStore) -> DataFrame:
    """Replace ``orders`` in the store by the orders with their current status, and ``rejected_changes`` by the changes set aside.

    Returns the orders as written.
    """
    orders = store.write(apply_status_changes(t), "orders")
    store.write(rejected_status_changes(t), "rejected_changes")
    return store.read_snapshot(orders)


def current_status_breakdown(t: ShopTables) -> DataFrame:
    """Completion, cancellation and return rates after applying the status change feed."""
    counts = apply_status_changes(t).groupBy("status").agg(F.count("*").alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return (counts.select("status", F.col("order_count").cast("long").alias("order_count"),
                          pct(F.col("order_count"), total).alias("pct_of_all_orders"))
            .orderBy(F.desc("order_count"), F.asc_nulls_last("status")))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
_CURRENT = """
WITH oh AS (SELECT DISTINCT order_id, customer_id, order_date, status FROM order_headers),
ch AS (SELECT DISTINCT * FROM order_status_changes
       WHERE status IN ('completed', 'cancelled', 'returned')
         AND order_id IN (SELECT order_id FROM order_headers)),
latest AS (SELECT order_id, status, changed_at FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
             FROM ch) WHERE rn = 1),
cur AS (SELECT oh.order_id, oh.customer_id, oh.order_date, coalesce(l.status, oh.status) AS status,
               l.changed_at AS status_changed_at
        FROM oh LEFT JOIN latest l USING (order_id))
"""

APPLY_STATUS_CHANGES_SQL = _CURRENT + "SELECT * FROM cur"

REJECTED_STATUS_CHANGES_SQL = """
SELECT * FROM (
  SELECT DISTINCT change_id, order_id, status, changed_at, received_at,
         coalesce(status NOT IN ('completed', 'cancelled', 'returned'), true) AS invalid_status,
         order_id NOT IN (SELECT order_id FROM order_headers) AS unknown_order
  FROM order_status_changes)
WHERE invalid_status OR unknown_order"""

CURRENT_STATUS_BREAKDOWN_SQL = _CURRENT + f"""
SELECT status, count(*) AS order_count, {pct_of('count(*)', '(SELECT count(*) FROM cur)')} AS pct_of_all_orders
FROM cur GROUP BY status ORDER BY order_count DESC"""
