"""Report batches: compute a set of analyses and save each as its own table.

The batch report holds the ten core analyses, the dashboard refresh the seven
tables its pages show, and the full export all fourteen. Each result is
written as a new snapshot in a :class:`~orderlens.sources.store.TableStore`,
replacing the previous run's result in full; the returned
``report_name, row_count`` rows are read back from what was written.
Analyses that share an expensive stage (the totals per order and product, the
RFM scores, the cohort retention cells) compute it once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import cohorts, customers, products, revenue, rfm, sales
from orderlens.session import checkpoint_root, materialize
from orderlens.sources import schema as S
from orderlens.sources.store import TableStore
from orderlens.sources.tables import ShopTables

Analysis = Callable[[ShopTables], DataFrame]

# The ten analyses of the batch report, in report order.
REPORT_BATCH = ("monthly_revenue", "top_products", "category_share", "status_breakdown", "repeat_purchase_rate",
                "cumulative_revenue", "top_customers_by_state", "revenue_growth", "rfm_top_customers",
                "cohort_retention")
# The tables behind the dashboard's pages.
DASHBOARD = ("revenue_overview", "status_breakdown", "top_products", "category_share", "rfm_segments",
             "segment_counts", "cohort_matrix")
# Every analysis: the batch report plus the dashboard-only tables.
ALL_REPORTS = REPORT_BATCH + ("revenue_overview", "rfm_segments", "segment_counts", "cohort_matrix")


class _Shared:
    """Stages several reports reuse, computed at most once per batch."""

    def __init__(self, t: ShopTables):
        self.t = t
        self._scores: DataFrame | None = None
        self._retention: DataFrame | None = None

    def scores(self) -> DataFrame:
        if self._scores is None:
            self._scores = materialize(rfm.rfm_scores(self.t), "scores")
        return self._scores

    def retention(self) -> DataFrame:
        if self._retention is None:
            checkpoint_root(self.t.orders.sparkSession)
            self._retention = cohorts.cohort_retention(self.t).checkpoint()
        return self._retention


def _builders(shared: _Shared) -> dict[str, Callable[[], DataFrame]]:
    t = shared.t

    return {
        "monthly_revenue": lambda: revenue.monthly_revenue(t),
        "top_products": lambda: products.top_products(t),
        "category_share": lambda: products.category_share(t),
        "status_breakdown": lambda: customers.status_breakdown(t),
        "repeat_purchase_rate": lambda: customers.repeat_purchase_rate(t),
        "cumulative_revenue": lambda: revenue.cumulative_revenue(t),
        "top_customers_by_state": lambda: customers.top_customers_by_state(t),
        "revenue_growth": lambda: revenue.revenue_growth(t),
        "rfm_top_customers": lambda: rfm.top_customers_of(shared.scores()),
        "cohort_retention": shared.retention,
        "revenue_overview": lambda: revenue.revenue_overview(t),
        "rfm_segments": lambda: rfm.segments_of(shared.scores()),
        "segment_counts": lambda: rfm.segment_counts_of(shared.scores()),
        "cohort_matrix": lambda: cohorts.cohort_matrix_of(shared.retention()),
    }


def _with_totals(t: ShopTables) -> ShopTables:
    """The tables with the totals of each completed order and each product, so a batch moves the lines for these two only."""
    return replace(t, order_totals=materialize(sales.completed_order_totals(t, keep_orders_without_lines=True), "order-totals"),
                   product_totals=materialize(products.product_sales(t), "product-totals"))


def write_report_tables(t: ShopTables, store: TableStore, names: Iterable[str]) -> DataFrame:
    """Compute the named analyses over ``t`` and write each as its own table.

    Returns ``report_name, row_count`` read back from the written tables.
    """
    builders = _builders(_Shared(_with_totals(t)))
    counts = []
    for name in names:
        path = store.write(builders[name](), name)
        counts.append(store.read_snapshot(path).agg(F.count("*").cast("long").alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def query_report_batch(t: ShopTables, store: TableStore) -> DataFrame:
    """The batch report: the ten core analyses, each written as its own table."""
    return write_report_tables(t, store, REPORT_BATCH)


def dashboard_refresh(t: ShopTables, store: TableStore) -> DataFrame:
    """Refresh the dashboard's seven tables from the shop tables, replacing the previous refresh."""
    return write_report_tables(t, store, DASHBOARD)


def write_reports(t: ShopTables, store: TableStore) -> DataFrame:
    """Save all fourteen analyses, each as its own table, in one run."""
    return write_report_tables(t, store, ALL_REPORTS)


def run_sql(t: ShopTables, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the shop tables registered as views under their stored names.

    Temporary views of those names that the session already has are replaced.
    """
    for name, df in t.frames().items():
        df.createOrReplaceTempView(name)
    return t.orders.sparkSession.sql(statement)


# A sample ad-hoc statement: order and line volume per stored status. Lines are counted
# per order before they meet the orders, so the join holds one row for each order.
SAMPLE_STATEMENT = f"""
SELECT o.status, count(*) AS orders, coalesce(sum(l.lines), 0) AS lines
FROM (SELECT DISTINCT order_id, status FROM {S.ORDER_HEADERS}) o
LEFT JOIN (SELECT order_id, count(DISTINCT order_item_id) AS lines FROM {S.ORDER_LINES} GROUP BY order_id) l
       ON l.order_id = o.order_id
GROUP BY o.status
"""


# Reference SQL (DuckDB over the raw tables): the row count each batch writes.
def _report_sql() -> dict[str, str]:
    return {
        "monthly_revenue": revenue.MONTHLY_REVENUE_SQL, "top_products": products.TOP_PRODUCTS_SQL,
        "category_share": products.CATEGORY_SHARE_SQL, "status_breakdown": customers.STATUS_BREAKDOWN_SQL,
        "repeat_purchase_rate": customers.REPEAT_PURCHASE_RATE_SQL,
        "cumulative_revenue": revenue.CUMULATIVE_REVENUE_SQL,
        "top_customers_by_state": customers.TOP_CUSTOMERS_BY_STATE_SQL,
        "revenue_growth": revenue.REVENUE_GROWTH_SQL, "rfm_top_customers": rfm.RFM_TOP_CUSTOMERS_SQL,
        "cohort_retention": cohorts.COHORT_RETENTION_SQL, "revenue_overview": revenue.REVENUE_OVERVIEW_SQL,
        "rfm_segments": rfm.RFM_SEGMENTS_SQL, "segment_counts": rfm.SEGMENT_COUNTS_SQL,
        "cohort_matrix": f"SELECT DISTINCT cohort_month FROM ({cohorts.COHORT_RETENTION_SQL})",
    }


def _counts_sql(names: Iterable[str]) -> str:
    texts = _report_sql()
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS report_name, (SELECT count(*) FROM ({texts[n]})) AS row_count"
                                for n in names)


QUERY_REPORT_BATCH_SQL = _counts_sql(REPORT_BATCH)
DASHBOARD_REFRESH_SQL = _counts_sql(DASHBOARD)
WRITE_REPORTS_SQL = _counts_sql(ALL_REPORTS)
