"""The sales facts every revenue analysis starts from.

Plan shape: copies are removed before anything is joined, by aggregates
that run partially inside each map task before their shuffle, so re-delivered
copies collapse where they are read. Per-order rollups reduce the headers to
one row per ``order_id`` by an aggregate on that key (landing partitioned for
the join) and aggregate the lines per order *before* the join, so even an
order holding a large share of all lines reaches the join as one row. The
line-level fact joins distinct lines to distinct headers that each come
straight from a shuffle on ``order_id``, which lets adaptive execution split a
hot order over several tasks. Every later aggregate is partial (map-side)
first, so hot customers or products never land whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import COMPLETED, line_amount, line_cents
from orderlens.functions.reference_sql import with_shop
from orderlens.sources.tables import ShopTables, distinct_lines, orders_by_id


def orders_with_status(t: ShopTables, statuses: Iterable[str]) -> DataFrame:
    """One row per order whose status is exactly one of ``statuses``, partitioned on ``order_id``.

    Columns: ``order_id, customer_id, order_date, status``. The status filter
    reaches the scan before copies are collapsed. With a single status the
    string column is added back after the aggregate, which keeps it a
    code-generated hash aggregate.
    """
    statuses = tuple(statuses)
    status = F.col("status")
    if len(statuses) == 1:
        headers = t.orders.where(status == statuses[0]).select("order_id", "customer_id", "order_date")
        return (headers if t.unique else orders_by_id(headers)).withColumn("status", F.lit(statuses[0]))
    headers = t.orders.where(status.isin(*statuses)).select("order_id", "customer_id", "order_date", "status")
    return headers if t.unique else orders_by_id(headers)


def completed_lines(t: ShopTables) -> DataFrame:
    """Distinct order lines of completed orders with order date, customer and ``cents``.

    ``cents`` is the exact line amount in whole cents (null when quantity or
    price is null); the other columns are those of the sales fact.
    The headers are deduplicated with a plain ``distinct`` here, so both join
    inputs come straight from a shuffle on ``order_id``. Adaptive execution can
    then split the lines of an order holding a large share of all lines over
    several tasks (a skew join), each of them meeting the order's one header.
    """
    headers = t.orders.where(F.col("status") == COMPLETED).select("order_id", "customer_id", "order_date")
    orders = headers if t.unique else headers.distinct()
    lines = distinct_lines(t, "order_id", "product_id", "quantity", "unit_price")
    return (lines.join(orders, "order_id")
            .select("order_item_id", "order_id", "customer_id", "order_date", "product_id", "quantity",
                    "unit_price", line_cents(F.col("quantity"), F.col("unit_price")).alias("cents")))


def completed_line_amounts(t: ShopTables) -> DataFrame:
    """Distinct order lines of completed orders with their amount, order date and customer.

    A completed order has status exactly ``'completed'``. Lines of other orders,
    lines of unknown orders and completed orders without lines give no row;
    unknown products are kept. ``amount = quantity x unit_price``, exact, null
    when either is null.
    """
    return (completed_lines(t).drop("cents")
            .withColumn("amount", line_amount(F.col("quantity"), F.col("unit_price"))))


def line_totals_by_order(t: ShopTables) -> DataFrame:
    """Per ``order_id`` of the line table: distinct lines, units and exact amount in cents.

    The per-order sums are partial aggregates, so an order with very many
    lines sends one row per map task.
    """
    lines = distinct_lines(t, "order_id", "quantity", "unit_price")
    return (lines.groupBy("order_id")
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"),
                 F.sum(line_cents(F.col("quantity"), F.col("unit_price"))).alias("amount")))


def order_line_totals(t: ShopTables, statuses: Iterable[str] = (COMPLETED,),
                      keep_orders_without_lines: bool = False) -> DataFrame:
    """One row per distinct order with one of ``statuses``, rolled up over its distinct lines.

    Columns: ``order_id, customer_id, order_date, status, lines, units, amount``.
    ``lines`` counts distinct lines (0 for orders without lines when they are
    kept), ``amount`` is the exact sum of line amounts in cents (null if none
    is known). Lines are rolled up per order before they meet the headers, so
    the join matches one row per order on each side.
    """
    how = "left" if keep_orders_without_lines else "inner"
    joined = orders_with_status(t, statuses).join(line_totals_by_order(t), "order_id", how)
    return joined.select("order_id", "customer_id", "order_date", "status",
                         F.coalesce(F.col("lines"), F.lit(0)).alias("lines"), "units", "amount")


def completed_order_totals(t: ShopTables, keep_orders_without_lines: bool = False) -> DataFrame:
    """:func:`order_line_totals` for completed orders, as computed earlier if ``t`` has them."""
    if t.order_totals is not None:
        return t.order_totals if keep_orders_without_lines else t.order_totals.where("lines > 0")
    return order_line_totals(t, [COMPLETED], keep_orders_without_lines)


# Reference SQL (DuckDB over the raw tables) stating what the sales fact holds.
COMPLETED_LINE_AMOUNTS_SQL = with_shop("""
SELECT order_item_id, order_id, customer_id, order_date, product_id, quantity, unit_price,
       CAST(amount AS DECIMAL(23,2)) AS amount
FROM cl""")
