"""A ten-order shop built by hand: ties, gaps, zero revenue, orders without lines.

Expected values were worked out by hand with exact decimal arithmetic. The
names, places and products are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from orderlens.sources.tables import ShopTables

D = dt.date.fromisoformat


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T12:00:00")


CUSTOMERS = [
    (1, "Ann Lee", "Alder", "North", D("2024-01-05")),
    (2, "Ann Lee", "Alder", "North", D("2024-01-20")),
    (3, "Bo Kim", "Alder", "North", D("2024-01-31")),
    (4, "Cy Roy", "Birch", "North", D("2024-02-10")),
    (5, "Di Fox", "Cedar", "South", D("2024-02-15")),
    (6, "Ed Wu", "Cedar", "South", D("2024-01-10")),
    (7, "Flo Ng", "Cedar", "South", D("2024-02-01")),
]

PRODUCTS = [
    (1, "Lamp", "Home", 50.00),
    (2, "Lamp", "Home", 30.00),
    (3, "Pen", "Office", 10.00),
    (4, "Mat", "Fitness", 20.00),
]

ORDERS = [
    (101, 1, D("2024-01-10"), "completed", _ts("2024-01-10")),
    (102, 1, D("2024-02-03"), "completed", _ts("2024-02-03")),
    (103, 2, D("2024-01-15"), "completed", _ts("2024-01-15")),
    (104, 3, D("2024-02-20"), "completed", _ts("2024-02-20")),
    (105, 4, D("2024-01-25"), "completed", _ts("2024-01-25")),
    (106, 5, D("2024-04-02"), "completed", _ts("2024-04-02")),
    (107, 5, D("2024-05-06"), "completed", _ts("2024-05-06")),
    (108, 3, D("2024-05-20"), "completed", _ts("2024-05-20")),
    (109, 7, D("2024-03-01"), "returned", _ts("2024-03-01")),
    (110, 7, D("2024-06-30"), "cancelled", _ts("2024-06-30")),
]

LINES = [
    (1, 101, 1, 2, 50.00),
    (2, 101, 3, 1, 10.00),
    (3, 102, 2, 3, 30.00),
    (4, 103, 1, 3, 40.00),
    (5, 104, 2, 2, 25.00),
    (6, 105, 3, 5, 10.00),
    (7, 106, 3, 1, 0.00),
    (8, 107, 1, 1, 45.50),
    (9, 109, 4, 1, 20.00),
    (10, 110, 4, 2, 20.00),
]

CUSTOMER_COLS = "customer_id long, customer_name string, city string, state string, signup_date date"
PRODUCT_COLS = "product_id long, product_name string, category string, unit_price double"
ORDER_COLS = "order_id long, customer_id long, order_date date, status string, loaded_at timestamp"
LINE_COLS = "order_item_id long, order_id long, product_id long, quantity int, unit_price double"
CHANGE_COLS = "change_id long, order_id long, status string, changed_at timestamp, received_at timestamp"


def build(spark, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS, lines=LINES, changes=()) -> ShopTables:
    return ShopTables.from_frames(
        spark.createDataFrame(list(customers), CUSTOMER_COLS),
        spark.createDataFrame(list(products), PRODUCT_COLS),
        spark.createDataFrame(list(orders), ORDER_COLS),
        spark.createDataFrame(list(lines), LINE_COLS),
        spark.createDataFrame(list(changes), CHANGE_COLS),
    )


def with_copies(spark) -> ShopTables:
    """The same shop with re-delivered copies of a header, a line and a customer-less repeat."""
    return build(spark, orders=ORDERS + [ORDERS[0], ORDERS[4]], lines=LINES + [LINES[0], LINES[7]])
