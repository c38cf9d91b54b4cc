"""Erasing customers and everything that belongs to them from the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources import schema as S
from orderlens.sources.store import TableStore

#: The name of the group of tables that an erasure replaces at once.
GROUP = "shop"
ERASED_FROM = (S.CUSTOMERS, S.ORDER_HEADERS, S.ORDER_LINES, S.STATUS_CHANGES)


def without_customers(tables: dict[str, DataFrame], customers: DataFrame) -> dict[str, DataFrame]:
    """The tables without the given ``customer_id``s, their orders, and the lines and status changes of those orders.

    All other rows stay as they are: repeated rows, and lines and changes of unknown orders.
    """
    customers = customers.select("customer_id").distinct()
    orders = tables[S.ORDER_HEADERS].join(customers, "customer_id", "left_semi").select("order_id").distinct()
    keys = {S.CUSTOMERS: customers, S.ORDER_HEADERS: customers, S.ORDER_LINES: orders, S.STATUS_CHANGES: orders}
    return {name: tables[name].join(keys[name], keys[name].columns, "left_anti").select(*tables[name].columns)
            for name in ERASED_FROM}


def erase_customers(tables: dict[str, DataFrame], customers: DataFrame, store: TableStore) -> DataFrame:
    """Write ``tables`` without the given customers as the store's current group ``shop``.

    Returns ``table_name, input_rows, erased_rows, kept_rows``, the kept rows counted
    in what was written. Readers of the group never see half an erasure. A run that
    was stopped can be run again, and a second run erases nothing. Earlier snapshots
    still hold the erased rows until the retention policy removes them.
    """
    written = store.write_together(without_customers(tables, customers), GROUP)
    counts = []
    for name in ERASED_FROM:
        kept = written[name].agg(F.count("*").alias("kept_rows"))
        before = tables[name].agg(F.count("*")).scalar()
        counts.append(kept.select(F.lit(name).alias("table_name"), before.alias("input_rows"),
                                  (before - F.col("kept_rows")).alias("erased_rows"), "kept_rows"))
    return reduce(DataFrame.unionByName, counts)
