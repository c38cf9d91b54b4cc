"""Estimates within their error bounds; learned models checked on held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from orderlens.functions.expressions import money
from orderlens.operators import approx, customers
from orderlens.sources.tables import read_shop_tables


@pytest.fixture(scope="module")
def shop(spark):
    return read_shop_tables(spark, data_dir("sf0.01"))


def test_spend_quantiles_rank_error(shop):
    spend = sorted(r[0] for r in customers.customer_spend(shop).where(F.col("spend").isNotNull())
                   .select(money(F.col("spend"))).collect())
    n = len(spend)
    for q, value in approx.approx_spend_quantiles(shop).collect():
        k = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(spend) if v == value]
        assert positions and min(abs(i - k) for i in positions) <= 0.01 * n


def test_heavy_hitters_are_complete(shop):
    from orderlens.operators.sales import completed_lines
    units = {r[0]: r[1] or 0 for r in completed_lines(shop).groupBy("product_id")
             .agg(F.sum("quantity")).collect()}
    total = sum(units.values())
    listed = dict(tuple(r) for r in approx.approx_top_products(shop).collect())
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(listed)
    assert all(units[p] >= 0.005 * total and abs(listed[p] - units[p]) <= 0.001 * total for p in listed)
