"""Validated load of the raw shop tables into clean canonical tables, with a quarantine.

A row is rejected when a canonical column is null or, for order headers, when
the status is not exactly one of the allowed values. Of the remaining rows,
exact repeats load once and their extra copies are rejected; rows that share a
key but differ are all rejected, since no copy can be trusted. Foreign keys
are not enforced: orphan rows load, and the audits report them.

Rejected rows go to ``<table>_rejected`` with their reason, one row for each
distinct row and reason, with the number of ``copies``. So the loaded rows plus
the sum of the copies always equal the input, and a row that was re-delivered
very often stays one row. Copies are counted once, for both outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import ALLOWED_STATUSES
from orderlens.session import materialize
from orderlens.sources import schema as S
from orderlens.sources.store import TableStore
from orderlens.sources.writers import canonical

NULL_VALUE = "null_value"
UNKNOWN_STATUS = "unknown_status"
EXTRA_COPY = "extra_copy"
CONFLICTING_KEY = "conflicting_key"


def split_valid(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split one table into loadable rows and rejected rows (with ``reject_reason`` and ``copies``)."""
    columns = [f.name for f in S.CANONICAL_SCHEMAS[name].fields]
    key = S.KEYS[name]
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    reason = F.when(has_null, NULL_VALUE)
    if name == S.ORDER_HEADERS:
        reason = reason.when(~F.col("status").isin(*ALLOWED_STATUSES), UNKNOWN_STATUS)

    # Copies collapse in each map task before the shuffle.
    distinct = materialize(canonical(df, name).groupBy(*columns).agg(F.count("*").alias("copies"))
                           .withColumn("reject_reason", reason), f"distinct-{name}")
    # The keys in conflict are few as a rule. Written first, they go to the rows instead of all rows to them.
    conflicts = materialize(distinct.where(F.col("reject_reason").isNull()).groupBy(key).count().where("count > 1")
                            .select(key, F.lit(CONFLICTING_KEY).alias("_conflict")), f"conflicts-{name}")
    classified = (distinct.join(conflicts, key, "left")
                  .withColumn("reject_reason", F.coalesce("reject_reason", "_conflict")))
    loads = F.col("reject_reason").isNull()
    rejected = (classified.withColumn("copies", F.col("copies") - loads.cast("long")).where("copies > 0")
                .select(*columns, F.coalesce("reject_reason", F.lit(EXTRA_COPY)).alias("reject_reason"), "copies"))
    return classified.where(loads).select(*columns), rejected


def load_shop_tables(raw: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Validate the four raw tables, write clean tables and quarantines, report counts.

    ``raw`` maps each shop table name to its raw DataFrame. Returns
    ``table_name, input_rows, loaded_rows, rejected_rows``, with the loaded and
    rejected counts read back from the written snapshots.
    """
    frames = []
    for name in S.SHOP_TABLES:
        df = raw[name]
        loaded, rejected = split_valid(df, name)
        loaded_path = store.write(loaded, name)
        rejected_path = store.write(rejected, f"{name}_rejected")
        input_rows = df.agg(F.count("*")).scalar()
        rejected_rows = store.read_snapshot(rejected_path).agg(F.coalesce(F.sum("copies"), F.lit(0))).scalar()
        frames.append(store.read_snapshot(loaded_path).agg(F.count("*").alias("loaded_rows"))
                      .select(F.lit(name).alias("table_name"), input_rows.cast("long").alias("input_rows"),
                              F.col("loaded_rows").cast("long").alias("loaded_rows"),
                              rejected_rows.cast("long").alias("rejected_rows")))
    return reduce(DataFrame.unionByName, frames)


# Reference SQL (DuckDB over the raw tables) stating the load's counts.
def _load_counts_sql(name: str) -> str:
    fields = S.CANONICAL_SCHEMAS[name].fields
    cols = ", ".join(f"CAST({f.name} AS DECIMAL(12,2)) AS {f.name}" if f.name == "unit_price" else f.name
                     for f in fields)
    required = " AND ".join(f"{f.name} IS NOT NULL" for f in fields)
    if name == S.ORDER_HEADERS:
        required += " AND status IN ('completed', 'cancelled', 'returned')"
    key = S.KEYS[name]
    return f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS input_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name} WHERE {required}) d
        WHERE d.{key} IN (SELECT {key} FROM (SELECT DISTINCT {cols} FROM {name} WHERE {required})
                          GROUP BY 1 HAVING count(*) = 1)) AS loaded_rows"""


LOAD_SHOP_TABLES_SQL = ("SELECT table_name, input_rows, loaded_rows, input_rows - loaded_rows AS rejected_rows FROM (\n"
                        + "\nUNION ALL\n".join(_load_counts_sql(n) for n in S.SHOP_TABLES) + ")")
