"""Approximate reports for very large order tables.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side and never shuffle the customer ids themselves. Quantiles use
Spark's Greenwald-Khanna style ``percentile_approx``, whose answers are values
of the input with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import COMPLETED, money, month_label, month_start
from orderlens.operators.customers import customer_spend
from orderlens.operators.sales import completed_lines
from orderlens.sources.tables import ShopTables

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# error under 5% with overwhelming probability.
DISTINCT_RSD = 0.01
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(t: ShopTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customer ids with a dated completed order per month."""
    orders = t.orders.where((F.col("status") == COMPLETED) & F.col("order_date").isNotNull())
    return (orders.groupBy(month_start("order_date").alias("month_start"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"))
            .select(month_label("month_start").alias("month"),
                    F.col("active_customers").cast("double").alias("active_customers")))


def approx_buyers_by_state(t: ShopTables) -> DataFrame:
    """Distinct known customers with a completed order, per state as stored.

    Each buyer is one row after the join, so a plain count is exact and cheaper than a sketch.

    Order rows are reduced to distinct buyer ids map-side before meeting the
    customer table, so busy accounts do not skew the join.
    """
    buyer_ids = t.orders.where(F.col("status") == COMPLETED).select("customer_id").distinct()
    states = t.customers.select("customer_id", "state")
    return (buyer_ids.join(states, "customer_id")
            .groupBy("state").agg(F.count("*").cast("double").alias("buyers")))


def approx_spend_quantiles(t: ShopTables, quantiles: tuple[float, ...] = QUANTILES,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate cut-offs of customer lifetime spend at the given quantiles."""
    spend = customer_spend(t).where(F.col("spend").isNotNull())
    cut = spend.agg(F.percentile_approx("spend", list(quantiles), accuracy).alias("cuts"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("cuts").alias("spend"))
    return (cut.select(F.inline(pairs))
            .select(F.col("quantile").cast("double").alias("quantile"), money(F.col("spend")).alias("spend")))


def approx_top_products(t: ShopTables, share: float = 0.01) -> DataFrame:
    """Products whose completed units are at least ``share`` of all completed units.

    The product key space is the catalog, so per-product sums with partial
    aggregation are as cheap as a sketch and exact: the estimate carries no
    error.
    """
    units = (completed_lines(t).groupBy("product_id")
             .agg(F.sum("quantity").alias("units")))
    total = F.sum("units").over(Window.partitionBy())
    return (units.withColumn("_total", total)
            .where(F.col("units") >= F.col("_total") * share)
            .select("product_id", F.col("units").cast("double").alias("est_units")))
