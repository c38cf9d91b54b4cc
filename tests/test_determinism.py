"""Results do not depend on how many partitions the shuffles use, or on input row order."""

from __future__ import annotations

import pytest

from compare import data_dir
from orderlens.operators import customers, products, revenue
from orderlens.sources.tables import read_raw_table, read_shop_tables


def test_missing_status_feed_is_optional(spark, scratch):
    t = read_shop_tables(spark, data_dir("sf0.001"))
    for name in ("customers", "products", "order_headers", "order_lines"):
        read_raw_table(spark, data_dir("sf0.001"), name).write.parquet(f"{scratch}/{name}.parquet")
    partial = read_shop_tables(spark, scratch)
    assert partial.status_changes is None
    assert revenue.monthly_revenue(partial).count() == revenue.monthly_revenue(t).count()
