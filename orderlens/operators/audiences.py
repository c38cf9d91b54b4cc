"""How many customers buy in two categories, answered from small monthly summaries.

A summary is a theta sketch of a category's buyers in one month. Sketches can be
united over any months and intersected across categories, which plain counts can't.
A sketch has a fixed largest size whatever the number of buyers, so orders are read
once, when their month is summarized, and never again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import month_start
from orderlens.functions.reference_sql import with_shop
from orderlens.operators.sales import completed_lines
from orderlens.sources.store import TableStore
from orderlens.sources.tables import ShopTables

SUMMARIES = "category_buyers"
#: Sketches keep up to 2 ** 14 values: a standard error of 0.8% of the customers who buy in at least one category.
PRECISION = 14


def category_buyers(t: ShopTables) -> DataFrame:
    """``month, category, buyers``: a sketch of the distinct buyers of each category in each month."""
    lines = completed_lines(t).where("order_date is not null").join(
        t.products.where("category is not null").select("product_id", "category"), "product_id")
    # Distinct buyers first: a group's sketch is then built from one row per buyer.
    buyers = lines.select(month_start("order_date").alias("month"), "category", "customer_id").distinct()
    return buyers.groupBy("month", "category").agg(F.theta_sketch_agg("customer_id", PRECISION).alias("buyers"))


def summarize_all_months(t: ShopTables, store: TableStore) -> DataFrame:
    """Replace the stored summaries by those of all months in ``t``."""
    return store.read_snapshot(store.write(category_buyers(t), SUMMARIES))


def summarize_month(t: ShopTables, store: TableStore, month: dt.date) -> DataFrame:
    """Add or replace one month's summaries; orders of other months are not read, only their summaries."""
    first = F.lit(month.replace(day=1))
    own = t.with_frames(orders=t.orders.where((F.col("order_date") >= first) & (F.col("order_date") < F.add_months(first, 1))))
    kept = store.read(SUMMARIES).where(F.col("month") != first)
    return store.read_snapshot(store.write(kept.unionByName(category_buyers(own)), SUMMARIES))


def buyers_of_both_categories(summaries: DataFrame) -> DataFrame:
    """Per year and pair of categories, the estimated buyers of at least one and of both.

    A pair appears in every year in which both categories have buyers;
    ``category_a`` comes first in code point order. Estimates are off by at most
    5% of ``either_buyers`` (more than six standard errors).
    """
    years = summaries.groupBy(F.year("month").alias("year"), "category").agg(
        F.theta_union_agg("buyers", PRECISION).alias("buyers"))
    a, b = (years.select("year", F.col("category").alias(f"category_{x}"), F.col("buyers").alias(x)) for x in "ab")
    return a.join(b, "year").where("category_a < category_b").select(
        "year", "category_a", "category_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", PRECISION)).cast("double").alias("either_buyers"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("both_buyers"))


# Reference SQL (DuckDB over the raw tables) with the exact numbers that the estimates come near.
BUYERS_OF_BOTH_CATEGORIES_SQL = with_shop(""",
b AS (SELECT DISTINCT year(order_date) AS year, category, customer_id FROM cl JOIN products USING (product_id)
      WHERE order_date IS NOT NULL AND category IS NOT NULL),
n AS (SELECT year, category, count(*) AS buyers FROM b GROUP BY ALL),
c AS (SELECT x.year, x.category AS category_a, y.category AS category_b, count(*) AS both_buyers
      FROM b x JOIN b y ON x.year = y.year AND x.customer_id = y.customer_id AND x.category < y.category GROUP BY ALL)
SELECT x.year, x.category AS category_a, y.category AS category_b,
       (x.buyers + y.buyers - coalesce(both_buyers, 0))::DOUBLE AS either_buyers, coalesce(both_buyers, 0)::DOUBLE AS both_buyers
FROM n x JOIN n y ON x.year = y.year AND x.category < y.category
LEFT JOIN c ON c.year = x.year AND c.category_a = x.category AND c.category_b = y.category""")
