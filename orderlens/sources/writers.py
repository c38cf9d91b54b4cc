"""Sinks for the shop tables: plain and clustered layouts, deduplicated copies.

Every sink writes through a :class:`~orderlens.sources.store.TableStore`, so a
table is replaced in full by a new snapshot and nothing is ever deleted. Each
sink returns what it reads back from the snapshots it wrote, so the returned
counts check the write rather than restate the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import month_label
from orderlens.sources import schema as S
from orderlens.sources.store import TableStore
from orderlens.sources.tables import ShopTables


def canonical(df: DataFrame, name: str) -> DataFrame:
    """The canonical columns of a table, in schema order and type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.CANONICAL_SCHEMAS[name].fields])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row_count(store: TableStore, path: str, name: str) -> DataFrame:
    return store.read_snapshot(path).agg(F.count("*").cast("long").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count")


def write_shop_tables(t: ShopTables, store: TableStore) -> DataFrame:
    """Replace the four shop tables in ``store`` with their canonical schema, no validation.

    Returns ``table_name, row_count`` as read back from the new snapshots.
    """
    tables = t.frames()
    paths = {name: store.write(canonical(tables[name], name), name) for name in S.SHOP_TABLES}
    return _union([_row_count(store, paths[name], name) for name in S.SHOP_TABLES])


ORDER_MONTH_SCHEMA = T.StructType(list(S.CANONICAL_SCHEMAS[S.ORDER_HEADERS].fields)
                                  + [T.StructField("order_month", T.StringType(), True)])


def write_clustered_tables(t: ShopTables, store: TableStore, partitions: int | None = None) -> DataFrame:
    """Write the shop tables laid out for date and key access.

    Order headers go to one folder per order month (``order_month=yyyy-MM``;
    undated orders to the null-partition folder). They are range-partitioned
    on ``(order_month, order_id)`` first, so a month is spread over several
    tasks and each task writes few, large, id-sorted files. Lines are
    range-partitioned and sorted on ``order_id``, so a lookup by order reads
    one narrow file range. Customers and products are written unchanged.
    Returns ``order_month, row_count`` as read back per month folder.
    """
    spark = t.orders.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tables = t.frames()
    for name in (S.CUSTOMERS, S.PRODUCTS):
        store.write(canonical(tables[name], name), name)
    orders = (canonical(t.orders, S.ORDER_HEADERS)
              .withColumn("order_month", month_label("order_date"))
              .repartitionByRange(n, "order_month", "order_id")
              .sortWithinPartitions("order_month", "order_id"))
    orders_path = store.write(orders, S.ORDER_HEADERS, layout=lambda w: w.partitionBy("order_month"))
    lines = (canonical(t.order_lines, S.ORDER_LINES)
             .repartitionByRange(n, "order_id")
             .sortWithinPartitions("order_id"))
    store.write(lines, S.ORDER_LINES)
    written = store.read_snapshot(orders_path, ORDER_MONTH_SCHEMA)
    return written.groupBy("order_month").agg(F.count("*").cast("long").alias("row_count"))


def dedupe_raw_tables(raw: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write each raw table's distinct rows (nulls equal to nulls) as a new table with the same schema.

    Returns ``table_name, input_rows, distinct_rows, removed_rows``; the
    distinct count is read back from what was written.
    """
    frames = []
    for name, df in raw.items():
        path = store.write(df.distinct(), name)
        input_rows = df.agg(F.count("*")).scalar()
        frames.append(store.read_snapshot(path, df.schema).agg(F.count("*").alias("distinct_rows"))
                      .select(F.lit(name).alias("table_name"), input_rows.cast("long").alias("input_rows"),
                              F.col("distinct_rows").cast("long").alias("distinct_rows"))
                      .withColumn("removed_rows", F.col("input_rows") - F.col("distinct_rows")))
    return _union(frames)


# Reference SQL (DuckDB over the raw tables) stating what the sinks read back.
WRITE_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in S.SHOP_TABLES)

WRITE_CLUSTERED_TABLES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS row_count FROM order_headers GROUP BY 1"""

DEDUPE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS input_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS removed_rows"
    for name in S.RAW_TABLES)
