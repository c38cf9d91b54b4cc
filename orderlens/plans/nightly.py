"""The nightly run: from raw exports to clean tables and every report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from orderlens.operators import status
from orderlens.plans import reports
from orderlens.sources import loading, spellings
from orderlens.sources import schema as S
from orderlens.sources.store import TableStore
from orderlens.sources.tables import ShopTables


def nightly_refresh(raw: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Clean the raw tables, write all fourteen analyses over them and return the revenue overview.

    Under the store's root, ``spelled`` holds the tables with one spelling per state,
    category and status, ``clean`` the valid distinct rows and, as ``<table>_rejected``, the
    rows set aside with their reason. ``rejected_changes`` are the status changes that
    cannot be applied, ``reports`` the analyses. Each step replaces what the last
    run left, so a run that was stopped is simply run again.
    """
    spelled, clean, written = (TableStore(store.spark, f"{store.root}/{part}") for part in ("spelled", "clean", "reports"))
    spellings.standardize_spellings(raw, spelled)
    shop = ShopTables.from_frames(*(spelled.read(name) if name in spellings.SPELLED_COLUMNS else raw[name] for name in (
        S.CUSTOMERS, S.PRODUCTS, S.ORDER_HEADERS, S.ORDER_LINES, S.STATUS_CHANGES)))
    current = status.merge_status_changes(shop, store)
    loading.load_shop_tables(shop.frames() | {S.ORDER_HEADERS: current}, clean)
    loaded = ShopTables.from_frames(*(clean.read(name) for name in (S.CUSTOMERS, S.PRODUCTS, S.ORDER_HEADERS, S.ORDER_LINES)))
    reports.write_reports(replace(loaded, unique=True), written)  # the load has removed all copies
    return written.read("revenue_overview")


# Reference SQL (DuckDB over the raw tables) stating the revenue overview of the clean tables.
def _spelled(column: str) -> str:
    form = f"lower(trim({column}, E' \\t\\r\\n'))"
    return f"CASE WHEN {form} IN ('completed', 'cancelled', 'returned') THEN {form} END"


NIGHTLY_REFRESH_SQL = f"""
WITH c AS (SELECT order_id, arg_max({_spelled("status")}, (changed_at, change_id)) AS status
           FROM order_status_changes WHERE {_spelled("status")} IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT h.order_id, strftime(order_date, '%Y-%m') AS month FROM order_headers h LEFT JOIN c USING (order_id)
      WHERE order_date IS NOT NULL AND coalesce(c.status, {_spelled("h.status")}) = 'completed'),
l AS (SELECT DISTINCT order_item_id, order_id, quantity * CAST(unit_price AS DECIMAL(12,2)) AS amount
      FROM order_lines WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND product_id IS NOT NULL),
m AS (SELECT month, sum(amount) AS revenue, count(DISTINCT order_id) AS orders FROM o JOIN l USING (order_id) GROUP BY 1)
SELECT month, revenue::DOUBLE AS revenue, orders, (sum(revenue) OVER w)::DOUBLE AS cumulative_revenue,
       (revenue - lag(revenue) OVER w)::DOUBLE AS change_vs_prev_month
FROM m WINDOW w AS (ORDER BY month) ORDER BY month"""
