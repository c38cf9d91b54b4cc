"""One spelling for each state, category and order status.

Values match when they are equal without white space at their ends, in composed
Unicode and in lower case. Only the distinct values are compared, with their
numbers of rows, so the work on text does not grow with the tables.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import ALLOWED_STATUSES
from orderlens.sources import schema as S
from orderlens.sources.store import TableStore

SPELLED_COLUMNS = {S.CUSTOMERS: "state", S.PRODUCTS: "category", S.ORDER_HEADERS: "status", S.STATUS_CHANGES: "status"}


@F.pandas_udf(T.StringType())
def composed(values: pd.Series) -> pd.Series:
    """Each text with letters and their accents as single characters (NFC)."""
    return values.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def standard_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct stored value with the ``standard_value`` that replaces it and its number of rows.

    A status becomes the allowed status that it matches, or stays as it is. For
    states and categories the trimmed, composed form that most rows hold is the
    standard; of equally frequent forms, the first in code point order.
    """
    stored = reduce(DataFrame.unionByName, [
        tables[name].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value"))
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "stored_value", "row_count")
        for name, column in SPELLED_COLUMNS.items()])
    stored = stored.withColumn("form", composed(F.btrim("stored_value", F.lit(" \t\r\n")))).withColumn("match", F.lower("form"))
    forms = stored.groupBy("table_name", "match", "form").agg(F.sum("row_count").alias("rows"))
    usual = forms.groupBy("table_name", "match").agg(F.min(F.struct(-F.col("rows"), F.col("form"))).getField("form").alias("usual"))
    status = F.when(F.col("match").isin(*ALLOWED_STATUSES), F.col("match")).otherwise(F.col("stored_value"))
    return stored.join(usual, ["table_name", "match"]).select(
        "table_name", "column_name", "stored_value",
        F.when(F.col("column_name") == "status", status).otherwise(F.col("usual")).alias("standard_value"), "row_count")


def standardize_spellings(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the tables with standard spellings, all else as stored, and the list of spellings, which is returned."""
    spellings = store.read_snapshot(store.write(standard_spellings(tables), "spellings"))
    for name, column in SPELLED_COLUMNS.items():
        changed = spellings.where((F.col("table_name") == name) & (F.col("stored_value") != F.col("standard_value")))
        changed = changed.select(F.col("stored_value").alias(column), F.col("standard_value").alias("_standard"))
        table = tables[name]
        corrected = table.join(changed, column, "left").withColumn(column, F.coalesce("_standard", column))
        store.write(corrected.select(*table.columns), name)
    return spellings


# Reference SQL (DuckDB over the raw tables) stating the list of spellings.
def _spellings_sql(name: str, column: str) -> str:
    standard = ("CASE WHEN match IN ('completed', 'cancelled', 'returned') THEN match ELSE stored_value END" if column == "status"
                else "first_value(form) OVER (PARTITION BY match ORDER BY form_rows DESC, form)")
    return f"""SELECT '{name}' AS table_name, '{column}' AS column_name, stored_value, {standard} AS standard_value, row_count
FROM (SELECT *, sum(row_count) OVER (PARTITION BY form) AS form_rows, lower(form) AS match
      FROM (SELECT {column} AS stored_value, nfc_normalize(trim({column}, E' \\t\\r\\n')) AS form, count(*) AS row_count
            FROM {name} WHERE {column} IS NOT NULL GROUP BY 1, 2))"""


STANDARDIZE_SPELLINGS_SQL = "\nUNION ALL\n".join(_spellings_sql(*item) for item in SPELLED_COLUMNS.items())
