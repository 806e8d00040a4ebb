"""Incremental maintenance of additive metric tables.

A metric table is kept under one root, mainly in two folders:

* ``deltas`` (or the folder of the current generation, below): each applied batch's partial aggregates, partitioned by the
  metric's calendar partition columns and by ``batch_id``.  A batch is written
  with dynamic partition overwrite, so applying the same batch again (after a
  retry, a restart or by mistake) replaces its deltas with identical rows and
  counts it once.
* ``table``: the metric itself, partitioned by the calendar columns.  After a
  batch, only the partitions that batch touched are recomputed from the deltas
  and rewritten; every other partition keeps its stored rows.

``applied`` records each applied batch id with the partitions it touched.
The partitions a batch touches are read back to the driver to select what to
rewrite; there are at most as many as the calendar periods in the batch
(months, weeks or days), however many rows it holds.

Recomputing a partition reads every batch stored for it, so a store fed by
many small batches is compacted from time to time: ``compact_store`` sums all
stored batches into one batch in a new generation folder, records the ids it
folded, and commits by appending one row to ``generations``.  Later batches go
to the new generation; a folded batch applied again is recognised and skipped,
since its rows are already in the sum.  A compaction that stops before its
commit leaves the current generation in use.  Earlier generations stay on disk
until the owner of the store removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodgeflow.functions.money import safe_percentage
from lodgeflow.operators.curate import build_fact_bookings, filter_confirmed_bookings
from lodgeflow.operators.metrics import AVAILABLE_NIGHTS
from lodgeflow.sources import schemas
from lodgeflow.sources.schemas import ddl
from lodgeflow.sources.tables import conform_to_schema, is_directory

APPLIED = ddl("batch_id string, applied_at timestamp, partitions bigint")
GENERATIONS = ddl("generation string, created_at timestamp, deltas string")


def _dynamic_overwrite(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    # Rebalance on the partition columns: adaptive execution gathers each
    # folder's rows into few files and splits a hot partition across tasks.
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _matches(row, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(row[c])) for c in cols])


def _any_of(conditions: list[Column]) -> Column:
    """OR of many conditions as a balanced tree, so its depth grows with the log of their number."""
    while len(conditions) > 1:
        conditions = [
            conditions[i] | conditions[i + 1] if i + 1 < len(conditions) else conditions[i]
            for i in range(0, len(conditions), 2)
        ]
    return conditions[0]


def _with_batch_id(delta_schema: StructType) -> StructType:
    return StructType([*delta_schema.fields, StructField("batch_id", StringType())])


def current_generation(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """The delta folder the store uses now and its generation id (``None`` before any compaction)."""
    root = root.rstrip("/")
    path = f"{root}/generations"
    if not is_directory(spark, path):
        return f"{root}/deltas", None
    latest = (
        conform_to_schema(spark.read.parquet(path), GENERATIONS)
        .orderBy(F.desc("created_at"), F.desc("generation"))
        .first()
    )
    return latest["deltas"], latest["generation"]


def _is_folded(spark: SparkSession, root: str, generation: str | None, batch_id: str) -> bool:
    if generation is None:
        return False
    folded = spark.read.parquet(f"{root}/folded").where(
        (F.col("generation") == generation) & (F.col("batch_id") == batch_id)
    )
    return folded.limit(1).count() > 0


def apply_batch(
    spark: SparkSession,
    deltas: DataFrame,
    root: str,
    batch_id: str,
    partition_cols: list[str],
    delta_schema: StructType,
    recompute: Callable[[DataFrame], DataFrame],
) -> int:
    """Store one batch's deltas and rewrite the metric partitions it touches; returns how many.

    A batch already folded by a compaction is skipped and touches nothing.
    """
    root = root.rstrip("/")
    batch_id = str(batch_id)
    deltas_path, generation = current_generation(spark, root)
    if _is_folded(spark, root, generation, batch_id):
        return 0
    tagged = deltas.withColumn("batch_id", F.lit(batch_id))
    _dynamic_overwrite(tagged, deltas_path, partition_cols + ["batch_id"])
    touched = []
    if is_directory(spark, deltas_path):
        stored = spark.read.schema(_with_batch_id(delta_schema)).parquet(deltas_path)
        touched = stored.where(F.col("batch_id") == batch_id).select(*partition_cols).distinct().collect()
    if touched:
        affected = stored.where(_any_of([_matches(r, partition_cols) for r in touched]))
        _dynamic_overwrite(recompute(affected.drop("batch_id")), f"{root}/table", partition_cols)
    log = spark.createDataFrame(
        [(batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), len(touched))], APPLIED
    )
    _dynamic_overwrite(log, f"{root}/applied", ["batch_id"])
    return len(touched)


def compact_store(
    spark: SparkSession, root: str, partition_cols: list[str], delta_schema: StructType, measures: tuple[str, ...]
) -> str | None:
    """Fold every applied batch into one summed batch in a new generation and return its id.

    A batch that stopped before its metric partitions were rewritten is left
    out, so that it is applied in full when it is tried again.

    Rows are summed per distinct value of the non-measure columns, so the
    store keeps one row per metric grain instead of one per grain and batch.
    Returns ``None`` when nothing is stored yet.  The metric table itself is
    unchanged, since it is a function of the sums.
    """
    root = root.rstrip("/")
    deltas_path, generation = current_generation(spark, root)
    if not is_directory(spark, deltas_path):
        return None
    done = applied_batches(spark, root).select("batch_id")
    if generation is not None:
        done = done.union(spark.range(1).select(F.lit(f"compacted-{generation}")))
    stored = spark.read.schema(_with_batch_id(delta_schema)).parquet(deltas_path).join(done, "batch_id", "left_semi")
    new_generation, new_path = new_generation_path(root)
    keys = [f.name for f in delta_schema.fields if f.name not in measures]
    summed = (
        stored.groupBy(*keys)
        .agg(*[F.sum(m).cast(delta_schema[m].dataType).alias(m) for m in measures])
        .withColumn("batch_id", F.lit(f"compacted-{new_generation}"))
        .select(*delta_schema.fieldNames(), "batch_id")
    )
    _dynamic_overwrite(summed, new_path, partition_cols + ["batch_id"])
    folded_ids = stored.select("batch_id")
    if generation is not None:
        earlier = spark.read.parquet(f"{root}/folded").where(F.col("generation") == generation)
        folded_ids = folded_ids.unionByName(earlier.select("batch_id"))
    _dynamic_overwrite(
        folded_ids.distinct().withColumn("generation", F.lit(new_generation)), f"{root}/folded", ["generation"]
    )
    commit_generation(spark, root, new_generation, new_path)
    return new_generation


def new_generation_path(root: str) -> tuple[str, str]:
    """A fresh generation id and the folder its batches go to."""
    generation = uuid.uuid4().hex[:12]
    return generation, f"{root.rstrip('/')}/deltas-{generation}"


def commit_generation(spark: SparkSession, root: str, generation: str, path: str) -> None:
    """Make ``path`` the store's current batch folder by appending one row to ``generations``."""
    commit = spark.createDataFrame(
        [(generation, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), path)], GENERATIONS
    )
    commit.write.mode("append").parquet(f"{root.rstrip('/')}/generations")


def read_metric(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The maintained metric table with its declared columns and types."""
    path = f"{root.rstrip('/')}/table"
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return conform_to_schema(spark.read.parquet(path), schema)


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    """The ids of the batches applied so far, with when and how many partitions each touched."""
    path = f"{root.rstrip('/')}/applied"
    if not is_directory(spark, path):
        return spark.createDataFrame([], APPLIED)
    return conform_to_schema(spark.read.parquet(path), APPLIED)


# Monthly occupancy (booked nights per listing and check-in month over a fixed 30 nights).

OCCUPANCY_DELTAS = ddl("apartment_id bigint, nights_sum bigint, nights_known bigint, year int, month int")
OCCUPANCY_PARTITIONS = ["year", "month"]
OCCUPANCY_MEASURES = ("nights_sum", "nights_known")


def occupancy_deltas(bookings: DataFrame) -> DataFrame:
    """Per (year, month of check-in, listing): the batch's confirmed nights and how many were known."""
    fact = filter_confirmed_bookings(build_fact_bookings(bookings))
    return fact.groupBy(
        F.year("checkin_date").cast("int").alias("year"),
        F.month("checkin_date").cast("int").alias("month"),
        "apartment_id",
    ).agg(
        F.sum("booking_duration").cast("bigint").alias("nights_sum"),
        F.count("booking_duration").alias("nights_known"),
    ).select("apartment_id", "nights_sum", "nights_known", "year", "month")


def occupancy_from_deltas(deltas: DataFrame) -> DataFrame:
    """Occupancy rows from summed deltas; booked nights stay NULL where no night was ever known."""
    summed = deltas.groupBy("year", "month", "apartment_id").agg(
        F.sum("nights_sum").alias("s"), F.sum("nights_known").alias("k")
    )
    booked = F.when(F.col("k") > 0, F.col("s")).cast("int")
    return summed.select(
        "apartment_id",
        booked.alias("booked_nights"),
        F.lit(AVAILABLE_NIGHTS).cast("int").alias("total_available_nights"),
        safe_percentage(booked, F.lit(AVAILABLE_NIGHTS)).alias("occupancy_rate"),
        "year",
        "month",
    )


def refresh_occupancy(spark: SparkSession, bookings_batch: DataFrame, root: str, batch_id: str) -> int:
    """Apply a batch of raw bookings to the maintained monthly occupancy table under ``root``."""
    return apply_batch(
        spark,
        occupancy_deltas(bookings_batch),
        root,
        batch_id,
        OCCUPANCY_PARTITIONS,
        OCCUPANCY_DELTAS,
        occupancy_from_deltas,
    )


def compact_occupancy(spark: SparkSession, root: str) -> str | None:
    """Compact the delta store of the maintained monthly occupancy table under ``root``."""
    return compact_store(spark, root, OCCUPANCY_PARTITIONS, OCCUPANCY_DELTAS, OCCUPANCY_MEASURES)


def read_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return read_metric(spark, root, schemas.OCCUPANCY_RATE_MONTHLY)
