"""Integrity audits of the raw shop tables and late-arrival reporting.

Parquet enforces none of the schema's constraints, so each becomes an audit
that counts violations: missing required values, repeated keys, unknown
statuses and orphan references. Each audit is one aggregation per table;
key-level audits group first (partial aggregation collapses repeats) and
compare keys with anti-joins afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    ALLOWED_STATUSES, month_label, month_start, pct, utc_date, utc_midnight_micros)
from orderlens.functions.reference_sql import month, pct_of
from orderlens.sources import schema as S
from orderlens.sources.tables import ShopTables, distinct_lines, distinct_orders

_AUDIT_COLUMNS = ("table_name", "column_name", "violations")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(t: ShopTables) -> DataFrame:
    """Rows with a null in each canonical column, per table and column (18 rows)."""
    frames = []
    tables = t.frames()
    for name in S.SHOP_TABLES:
        columns = [f.name for f in S.CANONICAL_SCHEMAS[name].fields]
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        frames.append(counts.unpivot([], columns, "column_name", "violations")
                      .select(F.lit(name).alias("table_name"), "column_name",
                              F.col("violations").cast("long").alias("violations")))
    return _union(frames)


def check_primary_keys(t: ShopTables) -> DataFrame:
    """Distinct non-null key values held by more than one row, per table (4 rows)."""
    frames = []
    tables = t.frames()
    for name in S.SHOP_TABLES:
        key = S.KEYS[name]
        per_key = tables[name].where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
        frames.append(per_key.agg(F.count_if(F.col("n") > 1).cast("long").alias("violations"))
                      .select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), "violations"))
    return _union(frames)


def check_status_domain(t: ShopTables) -> DataFrame:
    """Header rows whose non-null status is not exactly one of the allowed values."""
    status = F.col("status")
    bad = status.isNotNull() & ~status.isin(*ALLOWED_STATUSES)
    return t.orders.agg(F.count_if(bad).cast("long").alias("violations")).select(
        F.lit(S.ORDER_HEADERS).alias("table_name"), F.lit("status").alias("column_name"), "violations")


def check_foreign_keys(t: ShopTables) -> DataFrame:
    """Child rows (every copy counting) whose non-null reference matches no parent key."""
    tables = t.frames()
    frames = []
    for child, column, parent, parent_key in S.FOREIGN_KEYS:
        refs = (tables[child].where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("_ref")).agg(F.count("*").alias("n")))
        parents = tables[parent].select(F.col(parent_key).alias("_ref")).distinct()
        orphans = refs.join(parents, "_ref", "left_anti")
        frames.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
                      .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "violations"))
    return _union(frames)


def duplicate_key_report(t: ShopTables) -> DataFrame:
    """Every key value held by more than one row, with its number of copies and of different rows."""
    frames = []
    for name, df in t.frames().items():
        key = S.KEYS[name]
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        per_key = (per_row.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.sum("_copies").alias("copies"), F.count("*").alias("distinct_rows")))
        frames.append(per_key.where(F.col("copies") > 1)
                      .select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                              F.col("copies").cast("long").alias("copies"),
                              F.col("distinct_rows").cast("long").alias("distinct_rows")))
    return _union(frames)


def orphan_order_lines(t: ShopTables) -> DataFrame:
    """Distinct lines whose order or product does not exist, saying which is missing.

    The missing ids are found first, on distinct ids. All lines then meet only
    those few ids, so a product on very many lines is never gathered in one task.
    """
    lines = distinct_lines(t)

    def missing(parent: DataFrame, key: str, flag: str) -> DataFrame:
        ids = t.order_lines.select(key).distinct().join(parent.select(key).distinct(), key, "left_anti")
        return ids.withColumn(flag, F.lit(True))

    flagged = (lines.join(missing(t.orders, "order_id", "missing_order"), "order_id", "left")
               .join(missing(t.products, "product_id", "missing_product"), "product_id", "left")
               .fillna(False, ["missing_order", "missing_product"]))
    return (flagged.where(F.col("missing_order") | F.col("missing_product"))
            .select("order_item_id", "order_id", "product_id", "quantity",
                    F.col("unit_price").cast("double").alias("unit_price"), "missing_order", "missing_product"))


def table_counts(t: ShopTables) -> DataFrame:
    """Row count of each of the four shop tables, every copy counting."""
    tables = t.frames()
    return _union([tables[name].agg(F.count("*").cast("long").alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name in S.SHOP_TABLES])


def late_arrivals_by_month(t: ShopTables) -> DataFrame:
    """Per order month, orders that reached the store after the month had closed (UTC)."""
    orders = distinct_orders(t, "order_date", "loaded_at").where(F.col("order_date").isNotNull())
    start = month_start("order_date")
    closes = utc_midnight_micros(F.add_months(start, 1))
    late = F.unix_micros(F.col("loaded_at")) >= closes
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("order_date"))
    per_month = (orders.groupBy(start.alias("month_start"))
                 .agg(F.count("*").alias("orders"), F.count_if(late).alias("late"), F.max(delay).alias("max_delay")))
    return (per_month.select(month_label("month_start").alias("month"), F.col("orders").cast("long").alias("orders"),
                             F.col("late").cast("long").alias("arrived_after_month_end"),
                             pct(F.col("late"), F.col("orders")).alias("pct_late"),
                             F.col("max_delay").cast("long").alias("max_delay_days"), "month_start")
            .orderBy("month_start").drop("month_start"))


# Reference SQL (DuckDB over the raw tables) stating what each audit returns.
def _not_null_sql() -> str:
    parts = []
    for name in S.SHOP_TABLES:
        for field in S.CANONICAL_SCHEMAS[name].fields:
            parts.append(f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {field.name} IS NULL) AS violations FROM {name}")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{S.KEYS[name]}' AS column_name, "
    f"(SELECT count(*) FROM (SELECT {S.KEYS[name]} FROM {name} WHERE {S.KEYS[name]} IS NOT NULL "
    f"GROUP BY 1 HAVING count(*) > 1)) AS violations"
    for name in S.SHOP_TABLES)

CHECK_STATUS_DOMAIN_SQL = """
SELECT 'order_headers' AS table_name, 'status' AS column_name,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'returned'))
       AS violations
FROM order_headers"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, "
    f"(SELECT count(*) FROM {child} x WHERE x.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = x.{column})) AS violations"
    for child, column, parent, parent_key in S.FOREIGN_KEYS)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS copies, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name} y WHERE y.{key} = x.{key})) AS distinct_rows "
    f"FROM {name} x WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    for name, key in S.KEYS.items())

ORPHAN_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       order_id NOT IN (SELECT order_id FROM order_headers) AS missing_order,
       product_id NOT IN (SELECT product_id FROM products) AS missing_product
FROM l
WHERE order_id NOT IN (SELECT order_id FROM order_headers) OR product_id NOT IN (SELECT product_id FROM products)"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in S.SHOP_TABLES)

LATE_ARRIVALS_BY_MONTH_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, loaded_at FROM order_headers WHERE order_date IS NOT NULL),
x AS (SELECT {month('order_date')} AS month,
             epoch_us(loaded_at) >= epoch_us(CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH AS TIMESTAMP))
             AS late,
             epoch_us(loaded_at) // 86400000000 - epoch_us(CAST(order_date AS TIMESTAMP)) // 86400000000 AS delay
      FROM o)
SELECT month, count(*) AS orders, count(*) FILTER (WHERE late) AS arrived_after_month_end,
       {pct_of('count(*) FILTER (WHERE late)', 'count(*)')} AS pct_late, CAST(max(delay) AS BIGINT) AS max_delay_days
FROM x GROUP BY month ORDER BY month"""
