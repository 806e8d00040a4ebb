"""Sums kept over batches that arrive one by one, late rows included.

A batch adds one small folder with the sums of the groups it touches; nothing
stored before is read or written.  A reader adds the folders up.  To keep them
few, every ``fan_in`` folders of a level merge into one of the next level, so a
row is rewritten only as often as there are levels, the logarithm of the number
of batches.  Folders are committed through ``plans.snapshots``: a batch counts
once however often it is delivered, and one that stopped half-way not at all
until it is delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.plans import snapshots
from lodgeflow.sources.tables import conform_to_schema, write_parquet

TABLE = "sums"
FAN_IN = 16


def add_up(sums: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """One row per group: all columns but the ``measures`` name it."""
    groups = [name for name in sums.columns if name not in measures]
    return sums.groupBy(*groups).agg(*[F.sum(name).alias(name) for name in measures]).select(*sums.columns)


def add_batch(sums: DataFrame, root: str, batch_id: str, measures: tuple[str, ...], fan_in: int = FAN_IN) -> None:
    """Add one batch's sums to those under ``root``."""
    spark = sums.sparkSession
    if snapshots.is_committed(spark, root, batch_id):
        return
    now, level = snapshots.latest(spark, root), 0
    folder = now.new_folder("level-0")
    write_parquet(sums, folder)
    now = now.commit(batch_id, {TABLE: [*now.folders(TABLE), folder]})
    while len(full := [path for path in now.folders(TABLE) if f"/level-{level}/" in path]) >= fan_in:
        level += 1
        merged = now.new_folder(f"level-{level}")
        write_parquet(add_up(conform_to_schema(spark.read.parquet(*full), sums.schema), measures), merged)
        others = [path for path in now.folders(TABLE) if path not in full]
        now = now.commit(f"merged into {merged}", {TABLE: [*others, merged]})


def read_sums(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The stored sums, a group once per folder that holds it."""
    return snapshots.latest(spark, root).read(TABLE, schema)
