"""Tables under one root that change by commits, so that a change is seen whole or not at all.

A commit is one Parquet file in ``commits`` with a row per table: the folders
the table consists of from then on.  Writers put rows into new folders first and
commit last.  A change that stops half-way leaves folders nobody reads, and one
that is delivered again is recognised by its id.  Nothing is overwritten;
removing folders that no commit names any more is up to the tables' owner.  One
writer at a time may commit to a root.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from lodgeflow.sources.schemas import ddl
from lodgeflow.sources.tables import conform_to_schema, is_directory

COMMITS = ddl("version bigint, change_id string, table_name string, committed_at timestamp").add(
    "folders", ArrayType(StringType())
)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/commits"
    if not is_directory(spark, path):
        return spark.createDataFrame([], COMMITS)
    return spark.read.schema(COMMITS).parquet(path)


def is_committed(spark: SparkSession, root: str, change_id: str) -> bool:
    return not _commits(spark, root).where(F.col("change_id") == change_id).isEmpty()


@dataclass(frozen=True)
class Snapshot:
    """The tables of one version, each as the folders that hold it."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, list[str]]

    def folders(self, table: str) -> list[str]:
        return self.tables.get(table, [])

    def read(self, table: str, schema: StructType) -> DataFrame:
        """All rows of ``table``, none before its first commit, with its declared columns and types."""
        held = self.folders(table)
        if not held:
            return self.spark.createDataFrame([], schema)
        return conform_to_schema(self.spark.read.parquet(*held), schema)

    def new_folder(self, table: str) -> str:
        """A folder for rows of ``table`` that no commit names yet."""
        return f"{self.root.rstrip('/')}/{table}/{uuid.uuid4().hex[:12]}"

    def commit(self, change_id: str, changed: dict[str, list[str]]) -> Snapshot:
        """Switch the ``changed`` tables to the given folders, all at once; other tables stay as they are."""
        after = replace(self, version=self.version + 1, tables=self.tables | changed)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(after.version, change_id, name, now, held) for name, held in after.tables.items()]
        log = self.spark.createDataFrame(rows, COMMITS).coalesce(1)
        log.write.mode("append").parquet(f"{self.root.rstrip('/')}/commits")
        return after


def latest(spark: SparkSession, root: str) -> Snapshot:
    """The tables under ``root`` as last committed; none where nothing was."""
    tables = F.map_from_entries(F.collect_list(F.struct("table_name", "folders")))
    last = _commits(spark, root).groupBy("version").agg(tables.alias("tables")).orderBy(F.desc("version")).first()
    return Snapshot(spark, root, *(last or (0, {})))


def start(spark: SparkSession, root: str, tables: dict[str, str]) -> Snapshot:
    """A first version of existing tables, which stay in the folders or files they lie in."""
    return Snapshot(spark, root, 0, {}).commit("start", {name: [path] for name, path in tables.items()})
