"""Explicit schemas of the shop tables: as stored in the raw exports, and canonical.

Raw exports store prices as doubles with two decimals. The canonical schema
carries them as ``DECIMAL(12,2)`` so sums are exact and do not depend on the
order in which partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)

CUSTOMERS = "customers"
PRODUCTS = "products"
ORDER_HEADERS = "order_headers"
ORDER_LINES = "order_lines"
STATUS_CHANGES = "order_status_changes"

SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDER_HEADERS, ORDER_LINES)
RAW_TABLES = SHOP_TABLES + (STATUS_CHANGES,)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Schemas of the files as exported.
RAW_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: _struct(("customer_id", T.LongType()), ("customer_name", T.StringType()),
                       ("city", T.StringType()), ("state", T.StringType()), ("signup_date", T.DateType())),
    PRODUCTS: _struct(("product_id", T.LongType()), ("product_name", T.StringType()),
                      ("category", T.StringType()), ("unit_price", T.DoubleType())),
    ORDER_HEADERS: _struct(("order_id", T.LongType()), ("customer_id", T.LongType()),
                           ("order_date", T.DateType()), ("status", T.StringType()),
                           ("loaded_at", T.TimestampType())),
    ORDER_LINES: _struct(("order_item_id", T.LongType()), ("order_id", T.LongType()),
                         ("product_id", T.LongType()), ("quantity", T.IntegerType()),
                         ("unit_price", T.DoubleType())),
    STATUS_CHANGES: _struct(("change_id", T.LongType()), ("order_id", T.LongType()),
                            ("status", T.StringType()), ("changed_at", T.TimestampType()),
                            ("received_at", T.TimestampType())),
}

# The canonical schema of the four shop tables; the first column is the key.
CANONICAL_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: RAW_SCHEMAS[CUSTOMERS],
    PRODUCTS: _struct(("product_id", T.LongType()), ("product_name", T.StringType()),
                      ("category", T.StringType()), ("unit_price", PRICE)),
    ORDER_HEADERS: _struct(("order_id", T.LongType()), ("customer_id", T.LongType()),
                           ("order_date", T.DateType()), ("status", T.StringType())),
    ORDER_LINES: _struct(("order_item_id", T.LongType()), ("order_id", T.LongType()),
                         ("product_id", T.LongType()), ("quantity", T.IntegerType()),
                         ("unit_price", PRICE)),
}

# Primary key (first column) of every raw table.
KEYS: dict[str, str] = {
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
    ORDER_HEADERS: "order_id",
    ORDER_LINES: "order_item_id",
    STATUS_CHANGES: "change_id",
}

# Declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    (ORDER_HEADERS, "customer_id", CUSTOMERS, "customer_id"),
    (ORDER_LINES, "order_id", ORDER_HEADERS, "order_id"),
    (ORDER_LINES, "product_id", PRODUCTS, "product_id"),
)


def typed_schema(name: str) -> T.StructType:
    """Schema of a table as held in memory: the raw columns with canonical types."""
    raw = RAW_SCHEMAS[name]
    canonical = {f.name: f.dataType for f in CANONICAL_SCHEMAS.get(name, raw).fields}
    return T.StructType([T.StructField(f.name, canonical.get(f.name, f.dataType), True) for f in raw.fields])
