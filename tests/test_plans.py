"""Physical plan properties that keep the reports scalable."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from orderlens.operators import (approx, customers, history, products, revenue,
                                 status)
from orderlens.sources.tables import read_shop_tables


@pytest.fixture(scope="module")
def shop(spark):
    return read_shop_tables(spark, data_dir("sf0.001"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FACT_TABLES = ("order_headers.parquet", "order_lines.parquet", "order_status_changes.parquet")
AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def raw_fact_rows_shuffled(plan) -> list[str]:
    """Fact-table scans whose rows reach a shuffle with no partial aggregate on the way.

    Re-delivered copies must collapse in the map task that reads them, so a
    row sent many times never moves as a group that one reducer absorbs.
    """
    found = []

    def below_exchange(node):
        name = node.nodeName()
        if name.startswith(AGGREGATES) or name == "Exchange":
            return
        if node.simpleString(100).startswith("FileScan"):
            found.extend(t for t in FACT_TABLES if t in node.toString())
            return
        for child in _children(node):
            below_exchange(child)

    def walk(node):
        if node.nodeName() == "Exchange" and "hashpartitioning" in node.simpleString(100):
            for child in _children(node):
                below_exchange(child)
        for child in _children(node):
            walk(child)

    walk(plan)
    return found


@pytest.fixture()
def large_cluster_plans(spark):
    """Plans as a large input gets them: no broadcast of fact tables, no runtime re-planning."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_headers_shuffle_once_and_filters_reach_the_scan(shop, large_cluster_plans):
    plan = plan_of(revenue.monthly_revenue(shop))
    assert plan.count("Exchange hashpartitioning(order_id") == 2, "headers once, per-order line totals once"
    assert "EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,quantity:int,unit_price:double>" in plan


def test_unique_tables_are_not_searched_for_copies(shop, large_cluster_plans):
    plan = plan_of(revenue.monthly_revenue(replace(shop, unique=True)))
    assert "Exchange hashpartitioning(order_item_id" not in plan and plan.count("Exchange hashpartitioning(order_id") == 2


def test_orders_without_changes_are_not_put_in_order(shop, large_cluster_plans):
    def sorts(node) -> bool:
        return node.nodeName() == "Window" or any(sorts(child) for child in _children(node))

    def unions(node) -> list:
        return [node] * (node.nodeName() == "Union") + [found for child in _children(node) for found in unions(child)]

    plan = history.order_status_history(shop)._jdf.queryExecution().executedPlan()
    assert [False, True] in [[sorts(child) for child in _children(union)] for union in unions(plan)]


def test_rank_filter_becomes_a_partial_top_k(shop):
    plan = plan_of(customers.top_customers_by_state(shop))
    assert "WindowGroupLimit" in plan and "Partial" in plan


SKEW_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.shuffle.partitions": "16"}


def test_an_order_holding_a_third_of_all_lines_is_split(spark, scratch):
    # Made-up shop for the test: order 1 holds every third line, the rest spread over 2,000 orders.
    n = 60_000
    lines = spark.range(n).select(
        F.col("id").alias("order_item_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 2000 + 2).alias("order_id"),
        (F.col("id") % 20).alias("product_id"), F.lit(1).cast("int").alias("quantity"),
        F.lit(2.5).alias("unit_price"))
    orders = spark.range(1, 2002).select(
        F.col("id").alias("order_id"), (F.col("id") % 300).alias("customer_id"),
        F.expr("date_add(date'2024-01-01', cast(id % 300 as int))").alias("order_date"),
        F.lit("completed").alias("status"), F.current_timestamp().alias("loaded_at"))
    customers = spark.range(300).select(
        F.col("id").alias("customer_id"), F.lit("name").alias("customer_name"), F.lit("city").alias("city"),
        F.lit("state").alias("state"), F.lit(None).cast("date").alias("signup_date"))
    catalog = spark.range(20).select(F.col("id").alias("product_id"), F.lit("product").alias("product_name"),
                                     F.lit("category").alias("category"), F.lit(2.5).alias("unit_price"))
    for name, frame in [("customers", customers), ("products", catalog), ("order_headers", orders),
                        ("order_lines", lines)]:
        frame.write.parquet(f"{scratch}/{name}.parquet")
    before = {k: spark.conf.get(k) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        report = products.top_products(read_shop_tables(spark, scratch, with_status_changes=False), n=20)
        got = sorted(r.units_sold for r in report.collect())
        plan = plan_of(report)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == [n // 20] * 20
    assert "SortMergeJoin(skew=true)" in plan
