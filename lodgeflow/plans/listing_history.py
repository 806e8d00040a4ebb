"""The history of all listings, kept current by loads of listing rows.

The history lies in buckets of listing ids, committed together under one root
(``plans.snapshots``).  A load rewrites only the buckets of the listings it
holds: their versions, old and new, are given new periods.  Since periods follow
from the set of versions, a version that arrives late takes its place in time
and changes only its neighbours, the order of loads does not matter, and rows
loaded twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.listings import LISTING_COLUMNS, build_listing_history, versions_of_history
from lodgeflow.plans import snapshots
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import conform_to_schema, write_parquet

TABLE = "listing_history"
# Many more suit a history of terabytes, so that a load rewrites little of it.
BUCKETS = 32


def _bucket_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def load_listing_versions(listings: DataFrame, root: str, load_id: str, buckets: int = BUCKETS) -> None:
    """Merge listing rows into the history under ``root``; a load applied before is skipped.

    ``buckets`` must be the same for all loads of a history.
    """
    spark = listings.sparkSession
    if snapshots.is_committed(spark, root, load_id):
        return
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    touched = {row[0] for row in listings.select(bucket).distinct().collect()}  # at most one per bucket
    now = snapshots.latest(spark, root)
    held = now.folders(TABLE)
    rewritten = [folder for folder in held if _bucket_of(folder) in touched]
    versions = listings.select(*LISTING_COLUMNS)
    if rewritten:
        stored = conform_to_schema(spark.read.parquet(*rewritten), schemas.LISTING_HISTORY)
        versions = versions.unionByName(versions_of_history(stored))
    folder = now.new_folder(TABLE)
    write_parquet(build_listing_history(versions).withColumn("bucket", bucket), folder, partition_by=["bucket"])
    kept = [path for path in held if path not in rewritten]
    now.commit(load_id, {TABLE: [*kept, *(f"{folder}/bucket={n}" for n in sorted(touched))]})


def read_listing_history(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest(spark, root).read(TABLE, schemas.LISTING_HISTORY)
