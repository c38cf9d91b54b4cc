"""Exact equal-count buckets (``NTILE``) over a whole table, without a single-partition window.

A global ``ntile`` window sends every row to one task. Instead, each row's
exact position in the sort order is computed in a distributed way:

1. Every metric's sort key is stacked into one ``(metric, key, id)`` column
   set, range-partitioned and sorted on it, and each row records its
   partition and its place within the partition. The result is
   written, because range boundaries are sampled and a second
   evaluation could draw different ones.
2. Rows are counted per partition and metric; running offsets over those
   few rows turn each local place into a global position.
3. With ``n`` rows and ``k`` buckets, bucket ``b + 1`` begins at position
   ``b x (n div k) + min(b, n mod k)``: the first ``n mod k`` buckets hold one
   row more, exactly as ``NTILE`` does. With few buckets only the rows at these
   positions are looked up, and a row's bucket follows from comparing it with them.

Ties are split by the id, so a value shared by a third of all rows still
spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

LONG_MIN = -(2 ** 63)
# Target size of one range partition when the caller does not fix the count.
ROWS_PER_PARTITION = 4_000_000
# Up to so many buckets, each row is compared with the first row of every bucket.
MOST_COMPARED = 32


def with_equal_count_buckets(df: DataFrame, id_col: str, keys: dict[str, Column], buckets: int = 4,
                             partitions: int | None = None) -> DataFrame:
    """``df`` with one bucket column (``1..buckets``) per named sort key.

    ``keys`` maps an output column name to a ``long`` sort key (ascending;
    negate a key to sort descending, map nulls to a sentinel to place them).
    Rows are ordered by the key, then by ``id_col`` ascending, which must be
    unique. ``df`` is written first, so the sampling of range bounds, the
    placement and the result all read it once computed.
    """
    spark = df.sparkSession
    df = materialize(df, "ranked")
    names = list(keys)
    if partitions is None:
        # Enough range partitions that each holds at most ROWS_PER_PARTITION stacked rows.
        rows = df.count() * len(names)
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))
    n_parts = max(1, partitions)
    stacked = (df.select(F.col(id_col).alias("_id"),
                         F.explode(F.array(*[F.struct(F.lit(i).alias("_m"), keys[name].cast("long").alias("_k"))
                                             for i, name in enumerate(names)])).alias("_e"))
               .select("_id", "_e._m", "_e._k"))
    placed = (stacked.repartitionByRange(n_parts, "_m", "_k", "_id")
              .sortWithinPartitions("_m", "_k", "_id")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    placed = materialize(placed, "places")

    spans = placed.groupBy("_part", "_m").agg(F.count("*").alias("_c"), F.min("_row").alias("_first"))
    before = Window.partitionBy("_m").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_part", "_m", "_first",
                         F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
                         F.sum("_c").over(Window.partitionBy("_m")).alias("_n"))

    # spans has at most partitions x metrics rows, a size fixed by the caller.
    positioned = placed.join(F.broadcast(spans), ["_part", "_m"]).select(
        "_id", "_m", "_k", "_n", (F.col("_offset") + F.col("_row") - F.col("_first")).alias("_i"))
    if buckets <= MOST_COMPARED:
        return _by_first_rows(df, id_col, keys, buckets, positioned)
    bucket = F.expr(
        f"""CASE WHEN _i < (_n % {buckets}) * (_n div {buckets} + 1)
                 THEN _i div (_n div {buckets} + 1) + 1
                 ELSE (_n % {buckets}) + (_i - (_n % {buckets}) * (_n div {buckets} + 1))
                      div nullif(_n div {buckets}, 0) + 1 END""")
    scored = positioned.withColumn("_b", bucket)
    per_row = (scored.groupBy("_id")
               .agg(*[F.max(F.when(F.col("_m") == i, F.col("_b"))).cast("long").alias(name)
                      for i, name in enumerate(names)])
               .withColumnRenamed("_id", id_col))
    return df.join(per_row, id_col)


def _by_first_rows(df: DataFrame, id_col: str, keys: dict[str, Column], buckets: int, positioned: DataFrame) -> DataFrame:
    """The buckets of each row, by comparing it with the first row of every bucket; no row is moved."""
    size, larger = F.expr(f"_n div {buckets}"), F.col("_n") % buckets
    first = F.transform(F.slice(F.sequence(F.lit(0), F.lit(buckets - 1)), 2, buckets), lambda b: b * size + F.least(b.cast("long"), larger))
    starts = positioned.where(F.array_contains(first, F.col("_i"))).select("_m", "_k", "_id").collect()
    id_type = df.schema[id_col].dataType

    def bucket(metric: int, key: Column) -> Column:
        row = F.struct(key.cast("long").alias("_k"), F.col(id_col).alias("_id"))
        begun = [row >= F.struct(F.lit(s["_k"]).cast("long").alias("_k"), F.lit(s["_id"]).cast(id_type).alias("_id"))
                 for s in starts if s["_m"] == metric]
        return sum((b.cast("long") for b in begun), F.lit(1).cast("long"))

    others = [c for c in df.columns if c != id_col]
    return df.select(id_col, *others, *[bucket(i, key).alias(name) for i, (name, key) in enumerate(keys.items())])


def ntile_window(order_cols: list[Column], buckets: int = 4) -> Column:
    """The built-in ``NTILE`` over one global ordering; one task sees every row.

    Kept as the reference formulation that :func:`with_equal_count_buckets`
    is tested against; use it only on small inputs.
    """
    return F.ntile(buckets).over(Window.orderBy(*order_cols))
