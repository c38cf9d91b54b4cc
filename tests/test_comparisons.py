"""Overlapping returns, comparisons of months and loads, category sketches, erasure and the nightly run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import edge_fixture as fx
from compare import assert_same_rows, collect_duck, collect_spark, data_dir, duck_views
from orderlens.operators import audiences, comparisons, returns
from orderlens.plans import jobs, nightly
from orderlens.sources import erasure
from orderlens.sources import schema as S
from orderlens.sources.store import TableStore
from orderlens.sources.tables import read_raw_table, read_shop_tables

at = dt.datetime.fromisoformat
SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("folder", SETS)
@pytest.mark.parametrize("analysis, sql", [
    (returns.overlapping_return_periods, returns.OVERLAPPING_RETURN_PERIODS_SQL),
    (comparisons.revenue_change_drivers, comparisons.REVENUE_CHANGE_DRIVERS_SQL),
    (comparisons.time_to_second_order, comparisons.TIME_TO_SECOND_ORDER_SQL)])
def test_matches_reference_sql(spark, folder, analysis, sql):
    result = analysis(read_shop_tables(spark, data_dir(folder)))
    expected, columns = collect_duck(duck_views(data_dir(folder)), sql)
    assert result.columns == columns and expected
    assert_same_rows(collect_spark(result), expected, relative=1e-9)


def test_load_changes_match_sql_and_lead_from_the_old_totals_to_the_new(spark, scratch):
    found = jobs.changes_between_loads(spark, data_dir("sf0.001"), scratch)
    expected, columns = collect_duck(duck_views(data_dir("sf0.001")), comparisons.CHANGES_BETWEEN_LOADS_SQL)
    assert found.columns == columns
    assert_same_rows(collect_spark(found), expected)
    store = TableStore(spark, scratch)
    old, new = ({r.customer_id: r.orders for r in store.read(name).collect()} for name in ("earlier_totals", "later_totals"))
    for r in found.collect():
        old[r.customer_id] = r.new_orders
    assert {k: n for k, n in old.items() if n is not None} == new


def test_an_order_returned_twice_in_one_span_counts_once(spark):
    orders = [(n, 1, fx.D("2024-01-01"), "completed", at("2024-01-01")) for n in (1, 2, 3, 4)]
    changes = [(1, 1, "returned", "2024-02-01"), (2, 2, "returned", "2024-02-02"), (3, 3, "returned", "2024-02-02"),
               (4, 3, "completed", "2024-02-03"), (5, 3, "returned", "2024-02-04"),  # order 3: returned twice
               (6, 3, "completed", "2024-02-05"), (7, 2, "completed", "2024-02-06"),
               (8, 4, "returned", "2024-02-06"),  # takes over from order 2 at the same moment
               (9, 1, "completed", "2024-02-07"), (10, 2, "returned", "2024-02-08")]
    changes = [(n, order, status, at(day), at(day)) for n, order, status, day in changes]
    got = returns.overlapping_return_periods(fx.build(spark, orders=orders, lines=(), changes=changes)).orderBy("overlap_from")
    assert [tuple(r) for r in got.collect()] == [
        (1, at("2024-02-02"), at("2024-02-07"), 4, 3), (1, at("2024-02-08"), None, 2, 2)]


def test_category_estimates_are_close_and_a_month_can_be_added_later(spark, scratch):
    shop = read_shop_tables(spark, data_dir("sf0.01"))
    at_once = audiences.summarize_all_months(shop, TableStore(spark, f"{scratch}/all"))
    estimated = {tuple(r[:3]): r[3:] for r in audiences.buyers_of_both_categories(at_once).collect()}
    exact, _ = collect_duck(duck_views(data_dir("sf0.01")), audiences.BUYERS_OF_BOTH_CATEGORIES_SQL)
    assert estimated.keys() == {row[:3] for row in exact} and exact
    for *key, either, both in exact:
        assert estimated[tuple(key)] == pytest.approx((either, both), abs=0.05 * either)
    store = TableStore(spark, f"{scratch}/later")
    last = fx.D("2025-12-01")
    audiences.summarize_all_months(shop.with_frames(orders=shop.orders.where(F.col("order_date") < last)), store)
    added = audiences.summarize_month(shop, store, last)
    assert {tuple(r[:3]): r[3:] for r in audiences.buyers_of_both_categories(added).collect()} == estimated


def test_erasure_is_complete_whole_and_repeatable(spark, scratch):
    shop = fx.with_copies(spark)
    tables = {name: df for name, df in shop.frames().items() if name in erasure.ERASED_FROM}
    store = TableStore(spark, scratch)
    asked = spark.createDataFrame([(1,), (1,), (99,), (None,)], "customer_id long")
    counts = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(tables, asked, store).collect()}
    assert counts == {S.CUSTOMERS: (7, 1, 6), S.ORDER_HEADERS: (12, 3, 9), S.ORDER_LINES: (12, 4, 8), S.STATUS_CHANGES: (0, 0, 0)}
    stored = store.read_together(erasure.GROUP, erasure.ERASED_FROM)
    assert all(r.erased_rows == 0 for r in erasure.erase_customers(stored, asked, store).collect())

    # A run that breaks off while it writes the third table leaves readers with the group as it was.
    broken = stored | {S.ORDER_LINES: stored[S.ORDER_LINES].withColumn("quantity", F.raise_error(F.lit("stopped")).cast("int"))}
    with pytest.raises(Exception, match="stopped"):
        store.write_together(broken, erasure.GROUP)
    again = store.read_together(erasure.GROUP, erasure.ERASED_FROM)
    assert {name: df.count() for name, df in again.items()} == {name: kept for name, (_, _, kept) in counts.items()}


def test_nightly_run_cleans_and_reports(spark, scratch):
    folder = data_dir(SETS[-1])
    store = TableStore(spark, scratch)
    overview = nightly.nightly_refresh({name: read_raw_table(spark, folder, name) for name in S.RAW_TABLES}, store)
    expected, columns = collect_duck(duck_views(folder), nightly.NIGHTLY_REFRESH_SQL)
    assert overview.columns == columns
    assert_same_rows(collect_spark(overview), expected)
    aside = TableStore(spark, f"{scratch}/clean").read(f"{S.ORDER_HEADERS}_rejected")
    assert {r[0] for r in aside.select("reject_reason").distinct().collect()} >= {"null_value", "unknown_status"}
    assert store.read("rejected_changes").count() > 0
