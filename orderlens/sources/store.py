"""A folder of tables that are replaced in full without deleting anything.

Each write of a table goes to a fresh snapshot folder
``<root>/<table>/snapshot=<id>``; once the data is committed, the snapshot is
appended to the table's manifest ``<root>/<table>/_manifest`` (a small Parquet
table). Readers take the newest snapshot in the manifest, so a reader never
sees a half-written table, a failed write leaves the current table intact, and
a re-run simply becomes the newest snapshot. Older snapshots stay on storage
until the operator's retention policy removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), True),
])


def new_snapshot_id() -> str:
    """Ids sort by creation time: microseconds since the epoch, then a random suffix."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables under one root folder, each replaced by writing a new snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_root(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest(self, name: str) -> str:
        return f"{self.table_root(name)}/_manifest"

    def write(self, df: DataFrame, name: str,
              layout: Callable[[DataFrameWriter], DataFrameWriter] | None = None) -> str:
        """Write ``df`` as the new current snapshot of ``name``; returns the snapshot path.

        ``layout`` may add ``partitionBy``/options to the writer.
        """
        snapshot = new_snapshot_id()
        path = f"{self.table_root(name)}/snapshot={snapshot}"
        writer = df.write.mode("errorifexists").format("parquet")
        if layout is not None:
            writer = layout(writer)
        writer.save(path)
        self._commit(name, snapshot, path)
        return path

    def _commit(self, name: str, snapshot: str, path: str) -> None:
        entry = self.spark.createDataFrame([(snapshot, path, None)], _MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._manifest(name))

    def write_together(self, frames: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
        """Replace the group of tables ``name`` at once, and read it back.

        One manifest entry names the snapshot of the whole group, and is written
        last. So readers see all tables from before or all from after, and a run
        that stops earlier leaves the group as it was.
        """
        snapshot = new_snapshot_id()
        path = f"{self.table_root(name)}/snapshot={snapshot}"
        for table, df in frames.items():
            df.write.mode("errorifexists").parquet(f"{path}/{table}")
        self._commit(name, snapshot, path)
        return {table: self.spark.read.schema(df.schema).parquet(f"{path}/{table}") for table, df in frames.items()}

    def read_together(self, name: str, tables: Iterable[str]) -> dict[str, DataFrame]:
        """The named tables of a group, all from its current snapshot."""
        path = self.current_path(name)
        return {table: self.read_snapshot(f"{path}/{table}") for table in tables}

    def current_path(self, name: str) -> str:
        """Path of the newest committed snapshot of ``name``."""
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest(name))
        latest = manifest.agg(F.max_by("path", "snapshot").alias("path")).first()
        if latest is None or latest["path"] is None:
            raise FileNotFoundError(f"no snapshot of {name} under {self.root}")
        return latest["path"]

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current content of ``name``."""
        return self.read_snapshot(self.current_path(name), schema)

    def read_snapshot(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        """The content of one snapshot, as returned by :meth:`write`."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
