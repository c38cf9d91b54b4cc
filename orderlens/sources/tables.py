"""Reading the shop tables into a typed bundle, and the deduplicated views of them.

Raw exports re-deliver rows: copies share their key and are identical, so the
distinct rows of any projection that includes the key hold each key once.
Every distinct view is an aggregate whose partial step runs inside each map
task before the shuffle, so copies collapse where they are read: even a row
re-delivered millions of times moves as one row per task, never as a group
that one reducer has to absorb.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import schema as S


@dataclass(frozen=True)
class ShopTables:
    """The shop's tables with canonical column types.

    ``orders`` is the order header table (with its ``loaded_at`` arrival time),
    ``order_lines`` the order line table. ``status_changes`` is optional.

    ``unique`` says that orders and lines hold each key once, so nothing needs to
    look for copies. ``order_totals`` and ``product_totals`` may hold the completed orders and
    the sales per product, computed from these tables, for analyses that are run together.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    status_changes: DataFrame | None = None
    unique: bool = False
    order_totals: DataFrame | None = None
    product_totals: DataFrame | None = None

    def frames(self) -> dict[str, DataFrame]:
        """The tables under their stored names."""
        out = {S.CUSTOMERS: self.customers, S.PRODUCTS: self.products,
               S.ORDER_HEADERS: self.orders, S.ORDER_LINES: self.order_lines}
        if self.status_changes is not None:
            out[S.STATUS_CHANGES] = self.status_changes
        return out

    def with_frames(self, **frames: DataFrame) -> "ShopTables":
        """These tables with some replaced; what was known of the old ones is dropped."""
        return replace(self, **{"unique": False, "order_totals": None, "product_totals": None} | frames)

    @classmethod
    def from_frames(cls, customers: DataFrame, products: DataFrame, orders: DataFrame,
                    order_lines: DataFrame, status_changes: DataFrame | None = None) -> "ShopTables":
        """Bundle DataFrames with stored column types, casting them to the canonical types."""
        return cls(customers=to_typed(customers, S.CUSTOMERS), products=to_typed(products, S.PRODUCTS),
                   orders=to_typed(orders, S.ORDER_HEADERS), order_lines=to_typed(order_lines, S.ORDER_LINES),
                   status_changes=None if status_changes is None else to_typed(status_changes, S.STATUS_CHANGES))


def to_typed(df: DataFrame, name: str) -> DataFrame:
    """Select a table's columns in schema order with canonical types.

    Columns absent from ``df`` (such as ``loaded_at`` in hand-built tables)
    are added as nulls.
    """
    cols = []
    present = set(df.columns)
    for field in S.typed_schema(name).fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one raw table with its explicit stored schema (never inferred)."""
    return spark.read.schema(S.RAW_SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def read_shop_tables(spark: SparkSession, path: str, with_status_changes: bool = True) -> ShopTables:
    """Typed scan of the shop tables stored as ``<path>/<table>.parquet``.

    Prices become ``DECIMAL(12,2)``; nothing else changes. The scans are lazy,
    so each analysis reads only the columns and rows it needs. The status
    change feed is optional: when its file is absent the bundle has none and
    only the analyses that apply it refuse to run.
    """
    frames = {name: to_typed(read_raw_table(spark, path, name), name) for name in S.SHOP_TABLES}
    changes = None
    if with_status_changes:
        try:
            changes = to_typed(read_raw_table(spark, path, S.STATUS_CHANGES), S.STATUS_CHANGES)
        except AnalysisException:
            changes = None
    return ShopTables(customers=frames[S.CUSTOMERS], products=frames[S.PRODUCTS],
                      orders=frames[S.ORDER_HEADERS], order_lines=frames[S.ORDER_LINES],
                      status_changes=changes)


def distinct_orders(t: ShopTables, *columns: str) -> DataFrame:
    """One row per distinct ``order_id`` of the header table, with the given columns.

    For reports that group by other columns next; joins on ``order_id`` use
    :func:`orders_by_id`, which lands already partitioned on the key.
    """
    cols = ["order_id", *[c for c in columns if c != "order_id"]] if columns else t.orders.columns
    orders = t.orders.select(*cols)
    return orders if t.unique else orders.distinct()


def orders_by_id(headers: DataFrame) -> DataFrame:
    """Header rows reduced to one row per ``order_id``, hash-partitioned on it.

    Copies share their ``order_id`` and are identical, so keeping any one row
    per key is exact. The aggregate on ``order_id`` collapses copies in each
    map task before its shuffle, and the joins and per-order aggregates that
    follow reuse its partitioning (and its sort, when a string column makes
    the aggregate sort-based).
    """
    return headers.dropDuplicates(["order_id"])


def distinct_lines(t: ShopTables, *columns: str) -> DataFrame:
    """One row per distinct ``order_item_id`` of the line table, with the given columns."""
    cols = ["order_item_id", *[c for c in columns if c != "order_item_id"]] if columns else t.order_lines.columns
    lines = t.order_lines.select(*cols)
    return lines if t.unique else lines.distinct()


def distinct_changes(t: ShopTables) -> DataFrame:
    """One row per distinct ``change_id`` of the status change feed."""
    if t.status_changes is None:
        raise ValueError("this analysis needs the order_status_changes table")
    return t.status_changes.distinct()


def describe_tables(t: ShopTables) -> DataFrame:
    """One row per canonical column: its table, position, Spark SQL type and the table's rows read."""
    frames = []
    tables = t.frames()
    for name in S.SHOP_TABLES:
        fields = S.CANONICAL_SCHEMAS[name].fields
        rows = tables[name].agg(F.count("*").alias("row_count"))
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("ordinal"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"))
                            for i, f in enumerate(fields, start=1)])
        frames.append(rows.select(F.lit(name).alias("table_name"), F.inline(columns),
                                  F.col("row_count").cast("long").alias("row_count")))
    return reduce(DataFrame.unionByName, frames)


# Reference SQL (DuckDB over the raw tables) stating the typed scan's report.
READ_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {i} AS ordinal, "
    f"'{f.dataType.simpleString()}' AS data_type, (SELECT count(*) FROM {name}) AS row_count"
    for name in S.SHOP_TABLES for i, f in enumerate(S.CANONICAL_SCHEMAS[name].fields, start=1))
