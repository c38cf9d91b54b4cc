"""Runnable jobs: each analysis bound to a table folder, as ``job(spark, path) -> DataFrame``.

``path`` is a folder holding ``<table>.parquet`` for each shop table. Every
job scans the tables afresh with their explicit schemas and returns a lazy
DataFrame; nothing runs until the caller acts on it (the exact RFM scores
checkpoint their sort positions while the plan is built).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (approx, audiences, baskets, cohorts, comparisons, customers, duplicates, history, models,
                                 products, quality, returns, revenue, rfm, sales, status, trends)
from orderlens.plans import nightly, reports
from orderlens.session import shared_path
from orderlens.sources import loading, spellings, writers
from orderlens.sources import schema as S
from orderlens.sources.store import TableStore
from orderlens.sources.tables import describe_tables, read_raw_table, read_shop_tables

Job = Callable[[SparkSession, str], DataFrame]


def on_tables(analysis: Callable[..., DataFrame]) -> Job:
    """Bind an analysis of a ShopTables bundle to the tables stored under a folder."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return analysis(read_shop_tables(spark, path))

    job.__name__ = analysis.__name__
    job.__qualname__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


completed_line_amounts = on_tables(sales.completed_line_amounts)

monthly_revenue = on_tables(revenue.monthly_revenue)
cumulative_revenue = on_tables(revenue.cumulative_revenue)
revenue_growth = on_tables(revenue.revenue_growth)
revenue_overview = on_tables(revenue.revenue_overview)
average_order_value_by_month = on_tables(revenue.average_order_value_by_month)
lost_revenue_by_month = on_tables(revenue.lost_revenue_by_month)
category_monthly_revenue = on_tables(revenue.category_monthly_revenue)
state_monthly_revenue = on_tables(revenue.state_monthly_revenue)
new_vs_returning_revenue = on_tables(revenue.new_vs_returning_revenue)

price_change_since_last_sale = on_tables(trends.price_change_since_last_sale)
buyers_in_last_28_days = on_tables(trends.buyers_in_last_days)
revenue_cube = on_tables(trends.revenue_cube)

top_products = on_tables(products.top_products)
product_revenue_ranking = on_tables(products.product_revenue_ranking)
category_top_products = on_tables(products.category_top_products)
category_share = on_tables(products.category_share)
sale_price_discount_by_product = on_tables(products.sale_price_discount_by_product)
return_rate_by_product = on_tables(products.return_rate_by_product)
products_bought_together = on_tables(baskets.products_bought_together)
product_recommendations = on_tables(baskets.product_recommendations)

status_breakdown = on_tables(customers.status_breakdown)
status_breakdown_by_month = on_tables(customers.status_breakdown_by_month)
status_breakdown_by_state = on_tables(customers.status_breakdown_by_state)
orders_per_customer = on_tables(customers.orders_per_customer)
repeat_purchase_rate = on_tables(customers.repeat_purchase_rate)
customer_lifetime_spend = on_tables(customers.customer_lifetime_spend)
top_customers_by_state = on_tables(customers.top_customers_by_state)
last_completed_order = on_tables(customers.last_completed_order)
customer_first_order_profile = on_tables(customers.customer_first_order_profile)
inactive_customers = on_tables(customers.inactive_customers)
possible_duplicate_customers = on_tables(duplicates.possible_duplicate_customers)
customer_order_gaps = on_tables(customers.customer_order_gaps)
reactivated_customers = on_tables(customers.reactivated_customers)
basket_size_distribution = on_tables(customers.basket_size_distribution)

rfm_metrics = on_tables(rfm.rfm_metrics)
rfm_scores_by_customer = on_tables(rfm.rfm_scores_by_customer)
rfm_segments = on_tables(rfm.rfm_segments)
rfm_top_customers = on_tables(rfm.rfm_top_customers)
segment_counts = on_tables(rfm.segment_counts)
rfm_segment_by_state = on_tables(rfm.rfm_segment_by_state)
rfm_segment_migration = on_tables(rfm.rfm_segment_migration)

signup_cohort_sizes = on_tables(cohorts.signup_cohort_sizes)
customer_active_months = on_tables(cohorts.customer_active_months)
monthly_active_customers = on_tables(cohorts.monthly_active_customers)
cohort_retention = on_tables(cohorts.cohort_retention)
cohort_matrix = on_tables(cohorts.cohort_matrix)
cohort_revenue = on_tables(cohorts.cohort_revenue)
repeat_rate_by_cohort = on_tables(cohorts.repeat_rate_by_cohort)

check_not_null = on_tables(quality.check_not_null)
check_primary_keys = on_tables(quality.check_primary_keys)
check_status_domain = on_tables(quality.check_status_domain)
check_foreign_keys = on_tables(quality.check_foreign_keys)
duplicate_key_report = on_tables(quality.duplicate_key_report)
orphan_order_lines = on_tables(quality.orphan_order_lines)
table_counts = on_tables(quality.table_counts)
late_arrivals_by_month = on_tables(quality.late_arrivals_by_month)

rejected_status_changes = on_tables(status.rejected_status_changes)
current_status_breakdown = on_tables(status.current_status_breakdown)
order_status_history = on_tables(history.order_status_history)
revenue_restatement_by_month = on_tables(history.revenue_restatement_by_month)
overlapping_return_periods = on_tables(returns.overlapping_return_periods)
revenue_change_drivers = on_tables(comparisons.revenue_change_drivers)
time_to_second_order = on_tables(comparisons.time_to_second_order)

approx_monthly_active_customers = on_tables(approx.approx_monthly_active_customers)
approx_buyers_by_state = on_tables(approx.approx_buyers_by_state)
approx_spend_quantiles = on_tables(approx.approx_spend_quantiles)
approx_top_products = on_tables(approx.approx_top_products)

rfm_kmeans_clusters = on_tables(models.rfm_kmeans_clusters)
repeat_buyer_propensity = on_tables(models.repeat_buyer_propensity)
monthly_revenue_forecast = on_tables(models.monthly_revenue_forecast)


# Sinks: each run replaces the tables of the run before it in ``target`` and returns
# what it reads back. The default target is one folder per job under the
# cluster's shared checkpoint location.
def _store(spark: SparkSession, name: str, target: str | None) -> TableStore:
    return TableStore(spark, target or shared_path(spark, name))


def _raw(spark: SparkSession, path: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {name: read_raw_table(spark, path, name) for name in names}


def read_shop_tables_report(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of the four shop tables: each canonical column's type and the rows read."""
    return describe_tables(read_shop_tables(spark, path, with_status_changes=False))


def write_shop_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Replace-and-load the four shop tables in a store and report the rows read back."""
    return writers.write_shop_tables(read_shop_tables(spark, path), _store(spark, "shop-tables", target))


def write_clustered_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the shop tables split by order month and clustered by order id; rows per month folder."""
    return writers.write_clustered_tables(read_shop_tables(spark, path), _store(spark, "clustered-tables", target))


def load_shop_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Validate and load the raw shop tables, quarantining rejected rows; counts per table."""
    return loading.load_shop_tables(_raw(spark, path, S.SHOP_TABLES), _store(spark, "shop-load", target))


def dedupe_raw_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the distinct rows of the five raw tables; counts of rows removed per table."""
    return writers.dedupe_raw_tables(_raw(spark, path, S.RAW_TABLES), _store(spark, "deduped-tables", target))


def standardize_spellings(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the tables with one spelling per state, category and status; every stored value with its replacement."""
    return spellings.standardize_spellings(_raw(spark, path, tuple(spellings.SPELLED_COLUMNS)),
                                           _store(spark, "standard-spellings", target))


def apply_status_changes(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Merge the status changes into the order table and set rejected changes aside; the orders as written."""
    return status.merge_status_changes(read_shop_tables(spark, path), _store(spark, "current-orders", target))


def buyers_of_both_categories(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Summarize the buyers of each month and category, and estimate from the summaries who buys in two categories."""
    summaries = audiences.summarize_all_months(read_shop_tables(spark, path), _store(spark, "category-buyers", target))
    return audiences.buyers_of_both_categories(summaries)


def changes_between_loads(spark: SparkSession, path: str, target: str | None = None,
                          earlier: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc),
                          later: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Customers whose totals differ between two moments, with both totals."""
    return comparisons.changes_between_loads(read_shop_tables(spark, path), _store(spark, "load-changes", target), earlier, later)


def nightly_refresh(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Clean the raw tables, write every report over them and return the revenue overview."""
    return nightly.nightly_refresh(_raw(spark, path, S.RAW_TABLES), _store(spark, "nightly", target))


def query_report_batch(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Compute and write the ten batch-report analyses; rows written per report."""
    return reports.query_report_batch(read_shop_tables(spark, path), _store(spark, "report-batch", target))


def dashboard_refresh(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Refresh the seven dashboard tables; rows written per table."""
    return reports.dashboard_refresh(read_shop_tables(spark, path), _store(spark, "dashboard", target))


def write_reports(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Compute and write all fourteen analyses; rows written per analysis."""
    return reports.write_reports(read_shop_tables(spark, path), _store(spark, "reports", target))


def run_sql(spark: SparkSession, path: str) -> DataFrame:
    """Run the sample ad-hoc statement over the shop tables registered under their names."""
    return reports.run_sql(read_shop_tables(spark, path), reports.SAMPLE_STATEMENT)
