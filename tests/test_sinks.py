"""Sinks read back what they wrote, replace earlier results and quarantine bad rows."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

import edge_fixture as fx
from orderlens.operators import customers, sales, status
from orderlens.plans import reports
from orderlens.sources import loading, writers
from orderlens.sources import schema as S
from orderlens.sources.store import TableStore
from orderlens.sources.tables import distinct_lines, read_shop_tables


def counts(df) -> dict:
    return {r[0]: r[1] for r in df.collect()}


def test_write_shop_tables_twice_equals_once(spark, scratch):
    shop = fx.with_copies(spark)
    store = TableStore(spark, scratch)
    first = counts(writers.write_shop_tables(shop, store))
    second = counts(writers.write_shop_tables(shop, store))
    assert first == second == {"customers": 7, "products": 4, "order_headers": 12, "order_lines": 12}
    back = store.read(S.ORDER_HEADERS)
    assert back.schema == S.CANONICAL_SCHEMAS[S.ORDER_HEADERS]
    assert sorted(back.collect()) == sorted(writers.canonical(shop.orders, S.ORDER_HEADERS).collect())


def test_clustered_layout(spark, scratch):
    undated = fx.ORDERS + [(120, 1, None, "completed", fx._ts("2024-03-01"))]
    shop = fx.build(spark, orders=undated, lines=fx.LINES[::-1])
    store = TableStore(spark, scratch)
    per_month = counts(writers.write_clustered_tables(shop, store, partitions=3))
    assert per_month == {"2024-01": 3, "2024-02": 2, "2024-03": 1, "2024-04": 1, "2024-05": 2, "2024-06": 1, None: 1}
    folders = sorted(os.listdir(store.current_path(S.ORDER_HEADERS)))
    assert "order_month=2024-01" in folders and "order_month=__HIVE_DEFAULT_PARTITION__" in folders
    lines = store.read(S.ORDER_LINES)
    assert lines.count() == len(fx.LINES)
    files = [pq.read_table(path)["order_id"].to_pylist() for path in glob.glob(f"{store.current_path(S.ORDER_LINES)}/*.parquet")]
    files = sorted(ids for ids in files if ids)
    assert len(files) > 1 and sum(files, []) == sorted(line[1] for line in fx.LINES)


def test_load_quarantines_every_rejected_row(spark, scratch):
    # Made-up defects: a null state, an unknown status, an exact repeat and a conflicting key.
    bad_customers = fx.CUSTOMERS + [(8, "Gus Oy", "Alder", None, fx.D("2024-03-01"))]
    bad_orders = fx.ORDERS + [
        fx.ORDERS[0],
        (111, 1, fx.D("2024-03-02"), "Completed", fx._ts("2024-03-02")),
        (112, 2, fx.D("2024-03-03"), "completed", fx._ts("2024-03-03")),
        (112, 2, fx.D("2024-03-04"), "completed", fx._ts("2024-03-04")),
    ]
    shop = fx.build(spark, customers=bad_customers, orders=bad_orders)
    raw = {S.CUSTOMERS: shop.customers, S.PRODUCTS: shop.products, S.ORDER_HEADERS: shop.orders,
           S.ORDER_LINES: shop.order_lines}
    store = TableStore(spark, scratch)
    report = {r[0]: (r[1], r[2], r[3]) for r in loading.load_shop_tables(raw, store).collect()}
    assert report[S.CUSTOMERS] == (8, 7, 1)
    assert report[S.ORDER_HEADERS] == (14, 10, 4)
    assert all(i == l + r for i, l, r in report.values())
    reasons = sorted(r[0] for r in store.read(f"{S.ORDER_HEADERS}_rejected").select("reject_reason").collect())
    assert reasons == ["conflicting_key", "conflicting_key", "extra_copy", "unknown_status"]
    again = {r[0]: r[2] for r in loading.load_shop_tables(raw, store).collect()}
    assert again[S.ORDER_HEADERS] == 10 and store.read(S.ORDER_HEADERS).count() == 10


def test_quarantine_counts_copies_instead_of_repeating_rows(spark, scratch):
    # Made-up defects: one order delivered 50 times, one without a date delivered 20 times.
    undated = (120, 1, None, "completed", fx._ts("2024-03-01"))
    shop = fx.build(spark, orders=fx.ORDERS + [fx.ORDERS[0]] * 49 + [undated] * 20)
    loaded, rejected = loading.split_valid(shop.orders, S.ORDER_HEADERS)
    assert loaded.count() == len(fx.ORDERS)
    assert {r.reject_reason: r.copies for r in rejected.collect()} == {"extra_copy": 49, "null_value": 20}
    assert rejected.count() == 2


def test_dedupe_is_idempotent(spark, scratch):
    shop = fx.with_copies(spark)
    store = TableStore(spark, os.path.join(scratch, "one"))
    raw = {S.ORDER_HEADERS: shop.orders, S.ORDER_LINES: shop.order_lines}
    first = {r[0]: r[3] for r in writers.dedupe_raw_tables(raw, store).collect()}
    assert first == {S.ORDER_HEADERS: 2, S.ORDER_LINES: 2}
    again = TableStore(spark, os.path.join(scratch, "two"))
    rerun = {S.ORDER_HEADERS: store.read(S.ORDER_HEADERS), S.ORDER_LINES: store.read(S.ORDER_LINES)}
    assert {r[0]: r[3] for r in writers.dedupe_raw_tables(rerun, again).collect()} == {
        S.ORDER_HEADERS: 0, S.ORDER_LINES: 0}


def test_a_batch_gathers_the_lines_twice_at_most(spark, scratch, monkeypatch):
    gathered = []

    def counted(t, *columns):
        gathered.append(columns)
        return distinct_lines(t, *columns)

    monkeypatch.setattr(sales, "distinct_lines", counted)
    names = ("monthly_revenue", "revenue_growth", "top_products", "category_share", "top_customers_by_state")
    reports.write_report_tables(fx.build(spark), TableStore(spark, scratch), names)
    assert len(gathered) == 2


def test_load_moves_rows_only_to_find_their_copies(spark):
    loaded, rejected = loading.split_valid(fx.build(spark).order_lines, S.ORDER_LINES)
    for rows in (loaded, rejected):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and "FileScan parquet" in plan


def test_run_sql_sees_tables_under_their_names(spark):
    shop = fx.build(spark)
    got = reports.run_sql(shop, "SELECT count(*) FROM order_headers o JOIN customers c USING (customer_id)")
    assert got.collect()[0][0] == 10


def test_status_merge_replaces_orders_and_keeps_rejects(spark, scratch):
    shop = read_shop_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    store = TableStore(spark, scratch)
    first = status.merge_status_changes(shop, store).count()
    fewer = shop.with_frames(orders=shop.orders.where("order_id % 2 = 0"))
    second = status.merge_status_changes(fewer, store).count()
    assert 0 < second < first and store.read("orders").count() == second
    assert store.read("rejected_changes").where("unknown_order").count() > 0


def test_the_sample_statement_counts_without_copying_rows(spark):
    shop = fx.build(spark)
    got = reports.run_sql(shop, reports.SAMPLE_STATEMENT)
    plain = spark.sql("""SELECT o.status, count(DISTINCT o.order_id), count(DISTINCT l.order_item_id)
                         FROM order_headers o LEFT JOIN order_lines l ON l.order_id = o.order_id GROUP BY o.status""")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()
