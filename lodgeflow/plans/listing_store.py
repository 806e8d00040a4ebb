"""A curated listing table kept current by merging listing snapshots.

Each merged batch is stored as its own partition (``batch_id=<id>``) of the
store's current version folder, written with dynamic partition overwrite so
merging the same batch again replaces it with identical rows.  The current
table is the newest version per listing id over all stored versions: ``max``
is order-free, so the result does not depend on how the input was split into
batches or in which order they were merged, and an older version that arrives
late never replaces a newer one.

A store fed with many snapshots is compacted by ``compact_listing_store``: the
current table becomes the single batch of a new generation folder, and later
batches are merged on top of it, so a read scans one version per listing plus
the batches since.  Because the newest version is a ``max``, a batch merged
again after compaction still changes nothing.  The generation pointer is the
one the incremental metric stores use (``lodgeflow.plans.incremental``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.listings import latest_listing_versions
from lodgeflow.plans.incremental import commit_generation, current_generation, new_generation_path
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import conform_to_schema, is_directory, write_parquet


def _write_batch(rows: DataFrame, path: str, batch_id: str) -> None:
    (
        conform_to_schema(rows, schemas.APARTMENTS)
        .withColumn("batch_id", F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def merge_listing_batch(batch: DataFrame, store: str, batch_id: str) -> None:
    """Merge one batch of listing rows into the version store; re-merging a batch is a no-op."""
    versions, _ = current_generation(batch.sparkSession, store)
    _write_batch(batch, versions, batch_id)


def _stored_versions(spark: SparkSession, store: str) -> DataFrame | None:
    versions, _ = current_generation(spark, store)
    if not is_directory(spark, versions):
        return None
    return conform_to_schema(spark.read.parquet(versions), schemas.APARTMENTS)


def current_listings(spark: SparkSession, store: str) -> DataFrame:
    """The curated listing table: one row per id, its newest stored version."""
    versions = _stored_versions(spark, store)
    if versions is None:
        return spark.createDataFrame([], schemas.APARTMENTS)
    return conform_to_schema(latest_listing_versions(versions), schemas.APARTMENTS)


def compact_listing_store(spark: SparkSession, store: str) -> str | None:
    """Fold the stored versions into one per listing in a new generation and return its id.

    Returns ``None`` when nothing is stored yet.  The current table is the
    same before and after.
    """
    if _stored_versions(spark, store) is None:
        return None
    generation, path = new_generation_path(store)
    _write_batch(current_listings(spark, store), path, f"compacted-{generation}")
    commit_generation(spark, store, generation, path)
    return generation


def publish_current_listings(spark: SparkSession, store: str, target: str) -> int:
    """Write the current listing table to ``target`` (outside the store) and return its row count."""
    write_parquet(current_listings(spark, store), target)
    return spark.read.parquet(target).count()
