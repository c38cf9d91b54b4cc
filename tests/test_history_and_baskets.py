"""Status periods, restated months, products sold together and spellings, on hand-built shops."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import unicodedata

import pytest

import edge_fixture as fx
from compare import assert_same_rows, collect_duck, collect_spark, data_dir, duck_views
from orderlens.operators import history
from orderlens.sources import schema as S
from orderlens.sources import spellings
from orderlens.sources.store import TableStore
from orderlens.sources.tables import read_raw_table


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def change(number: int, order: int, status: str, changed: str, received: str | None = None) -> tuple:
    return number, order, status, at(changed), at(received or changed)


def test_status_periods_within_and_across_days(spark):
    changes = [
        change(1, 101, "completed", "2024-02-01T08:00"),  # holds already
        change(2, 101, "returned", "2024-02-01T09:00"),
        change(3, 101, "returned", "2024-02-03T10:00"),  # holds already, on another day
        change(4, 101, "cancelled", "2024-02-03T11:00"),
        change(5, 101, "completed", "2024-02-03T11:00"),  # same time, larger id
        change(6, 101, "cancelled", "2024-02-07T00:00"),
        change(7, 999, "cancelled", "2024-02-07T00:00"),  # unknown order
        change(8, 102, "Returned", "2024-02-07T00:00"),  # not an allowed status
    ]
    shop = fx.build(spark, orders=fx.ORDERS[:2], changes=changes + changes[:3])
    got = sorted((tuple(r) for r in history.order_status_history(shop).collect()), key=lambda r: r[:2])
    assert got == [
        (101, 1, "completed", None, at("2024-02-01T09:00")),
        (101, 2, "returned", at("2024-02-01T09:00"), at("2024-02-03T11:00")),
        (101, 3, "completed", at("2024-02-03T11:00"), at("2024-02-07T00:00")),
        (101, 4, "cancelled", at("2024-02-07T00:00"), None),
        (102, 1, "completed", None, None)]


def test_restatement_splits_late_orders_and_later_changes(spark):
    orders = [(1, 1, fx.D("2024-01-10"), "completed", at("2024-01-31T23:59:59")),
              (2, 1, fx.D("2024-01-11"), "completed", at("2024-02-01T00:00")),
              (3, 1, fx.D("2024-01-12"), "cancelled", at("2024-01-13T00:00"))]
    lines = [(1, 1, 1, 1, 10.0), (2, 2, 1, 1, 5.5), (3, 3, 1, 2, 1.0)]
    changes = [change(1, 1, "returned", "2024-01-20T00:00", "2024-02-01T00:00"),
               change(2, 3, "completed", "2024-01-20T00:00", "2024-01-31T23:59")]
    shop = fx.build(spark, orders=orders, lines=lines, changes=changes)
    assert [tuple(r) for r in history.revenue_restatement_by_month(shop).collect()] == [("2024-01", 12.0, 5.5, -10.0, 7.5)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_spellings_match_sql_and_a_second_run_changes_nothing(spark, scratch, folder):
    raw = {name: read_raw_table(spark, data_dir(folder), name) for name in spellings.SPELLED_COLUMNS}
    store = TableStore(spark, f"{scratch}/first")
    found = spellings.standardize_spellings(raw, store)
    expected, columns = collect_duck(duck_views(data_dir(folder)), spellings.STANDARDIZE_SPELLINGS_SQL)
    assert found.columns == columns and found.where("stored_value <> standard_value").count() > 0
    assert_same_rows(collect_spark(found), expected)
    written = {name: store.read(name) for name in raw}
    for name, column in spellings.SPELLED_COLUMNS.items():
        assert written[name].schema == raw[name].schema
        assert written[name].drop(column).exceptAll(raw[name].drop(column)).count() == 0
        assert written[name].count() == raw[name].count()
    assert spellings.standard_spellings(written).where("stored_value <> standard_value").count() == 0


def test_usual_spelling_wins_and_ties_go_to_the_first(spark):
    # Made-up spellings for the test: one state in three forms, another in two equally frequent ones.
    plain, split = "São", unicodedata.normalize("NFD", "São")
    states = [split, f" {plain}\t", "SÃO", "north", "North", None]
    people = [(i, "name", "city", state, None) for i, state in enumerate(states)]
    shop = fx.build(spark, customers=people)
    tables = {S.CUSTOMERS: shop.customers, S.PRODUCTS: shop.products, S.ORDER_HEADERS: shop.orders,
              S.STATUS_CHANGES: shop.status_changes}
    found = spellings.standard_spellings(tables).where("column_name = 'state'").collect()
    assert {r.stored_value: r.standard_value for r in found} == {
        split: plain, f" {plain}\t": plain, "SÃO": plain, "north": "North", "North": "North"}
