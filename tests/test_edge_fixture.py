"""Golden results on the hand-built shop, and their invariance under re-delivered copies."""

from __future__ import annotations

import pytest

import edge_fixture as fx
from orderlens.functions.expressions import pct, rounded_ratio
from orderlens.operators import approx, customers, products, quality, revenue


@pytest.fixture(scope="module", params=["clean", "copies"])
def shop(request, spark):
    return fx.build(spark) if request.param == "clean" else fx.with_copies(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_series(shop):
    assert rows(revenue.monthly_revenue(shop)) == [
        ("2024-01", 280.0, 3), ("2024-02", 140.0, 2), ("2024-04", 0.0, 1), ("2024-05", 45.5, 1)]
    assert rows(revenue.cumulative_revenue(shop)) == [
        ("2024-01", 280.0, 280.0), ("2024-02", 140.0, 420.0), ("2024-04", 0.0, 420.0), ("2024-05", 45.5, 465.5)]
    assert rows(revenue.revenue_growth(shop)) == [
        ("2024-01", 280.0, None, None), ("2024-02", 140.0, -140.0, -50.0),
        ("2024-04", 0.0, -140.0, -100.0), ("2024-05", 45.5, 45.5, None)]
    assert rows(revenue.revenue_overview(shop)) == [
        ("2024-01", 280.0, 3, 280.0, None), ("2024-02", 140.0, 2, 420.0, -140.0),
        ("2024-04", 0.0, 1, 420.0, -140.0), ("2024-05", 45.5, 1, 465.5, 45.5)]


def test_products_and_categories(shop):
    assert rows(products.top_products(shop)) == [
        ("Lamp", "Home", 6, 265.5), ("Lamp", "Home", 5, 140.0), ("Pen", "Office", 7, 60.0)]
    assert rows(products.category_share(shop)) == [("Home", 405.5, 87.11), ("Office", 60.0, 12.89)]


def test_status_and_repeat_rates(shop):
    assert rows(customers.status_breakdown(shop)) == [
        ("completed", 8, 80.0), ("cancelled", 1, 10.0), ("returned", 1, 10.0)]
    assert rows(customers.repeat_purchase_rate(shop)) == [(6, 4, 66.67)]


def test_top_customers_keep_rank_ties(shop):
    assert sorted(rows(customers.top_customers_by_state(shop))) == sorted([
        ("North", "Ann Lee", 200.0, 1), ("North", "Ann Lee", 120.0, 2), ("North", "Bo Kim", 50.0, 3),
        ("North", "Cy Roy", 50.0, 3), ("South", "Di Fox", 45.5, 1)])


def test_buyers_by_state(shop):
    assert sorted(rows(approx.approx_buyers_by_state(shop))) == [("North", 4.0), ("South", 1.0)]


def test_first_order_profile(shop):
    got = sorted(rows(customers.customer_first_order_profile(shop).drop("customer_name", "state", "signup_date")))
    assert got == [
        (1, 101, fx.D("2024-01-10"), 5, 2, 3, 110.0, 2),
        (2, 103, fx.D("2024-01-15"), -5, 1, 3, 120.0, 1),
        (3, 104, fx.D("2024-02-20"), 20, 1, 2, 50.0, 2),
        (4, 105, fx.D("2024-01-25"), -16, 1, 5, 50.0, 1),
        (5, 106, fx.D("2024-04-02"), 47, 1, 1, 0.0, 2)]


def test_first_order_ties_lineless_and_undated(spark):
    extra_orders = [(112, 6, fx.D("2024-03-05"), "completed", fx._ts("2024-03-05")),
                    (113, 6, fx.D("2024-03-05"), "completed", fx._ts("2024-03-05")),
                    (114, 7, None, "completed", fx._ts("2024-07-01"))]
    shop = fx.build(spark, orders=fx.ORDERS + extra_orders, lines=fx.LINES + [(11, 113, 3, 4, 10.00)])
    got = {r["customer_id"]: r for r in customers.customer_first_order_profile(shop).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    six = got[6]
    assert (six.first_order_id, six.days_to_first_order, six.first_order_lines) == (112, 55, 0)
    assert (six.first_order_units, six.first_order_value, six.completed_orders) == (None, None, 2)


def test_orphan_line_counts_only_in_the_total(spark):
    shop = fx.build(spark, lines=fx.LINES + [(99, 101, 99, 1, 34.50)])
    assert rows(products.category_share(shop)) == [("Home", 405.5, 81.1), ("Office", 60.0, 12.0)]
    fks = {(r[0], r[1]): r[2] for r in rows(quality.check_foreign_keys(shop))}
    assert fks[("order_lines", "product_id")] == 1


def test_exact_rounding(spark):
    df = spark.createDataFrame([(201, 20000), (-201, 20000), (2, 64), (5, 0), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(pct(df.a, df.b)).collect()]
    assert got == [1.01, -1.01, 3.13, None, 33.33]
    halves = spark.createDataFrame([(1005, 1000), (-1005, 1000), (25, 1000)], "a long, b long")
    assert [r[0] for r in halves.select(rounded_ratio(halves.a, halves.b)).collect()] == [1.01, -1.01, 0.03]


def test_audits_count_injected_defects(spark):
    bad_customers = fx.CUSTOMERS + [(8, "Gus Oy", "Alder", None, fx.D("2024-03-01"))]
    bad_orders = fx.ORDERS + [fx.ORDERS[0], (111, 8, fx.D("2024-03-02"), "pending", fx._ts("2024-03-02"))]
    shop = fx.build(spark, customers=bad_customers, orders=bad_orders)
    nulls = {(r[0], r[1]): r[2] for r in rows(quality.check_not_null(shop))}
    assert len(nulls) == 18 and nulls[("customers", "state")] == 1 and sum(nulls.values()) == 1
    keys = {r[0]: r[2] for r in rows(quality.check_primary_keys(shop))}
    assert keys == {"customers": 0, "products": 0, "order_headers": 1, "order_lines": 0}
    assert rows(quality.check_status_domain(shop)) == [("order_headers", "status", 1)]
