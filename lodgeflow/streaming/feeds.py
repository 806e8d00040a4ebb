"""Structured Streaming jobs over the booking and viewing feeds.

Feeds are folders (or single files) of Parquet read with their declared
schema, in arrival order.  Every job records its progress in a checkpoint
folder, so it can stop at any point and resume without losing or repeating
rows:

* ingestion jobs append to a Parquet sink, whose commit log makes each
  micro-batch visible exactly once;
* metric jobs use ``foreachBatch`` to add each micro-batch's partial sums to
  those of earlier ones (``lodgeflow.plans.running_sums``) under the batch's id,
  so one run again after a failure counts once.  No watermark is set: rows that
  arrive late, by any delay, still update their period.

Runs use ``availableNow``: process everything that has arrived, in as many
micro-batches as ``max_files_per_batch`` gives, then stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.dates import view_day
from lodgeflow.functions.sizing import grouping_partitions
from lodgeflow.operators.curate import build_fact_bookings
from lodgeflow.operators.metrics import total_bookings_per_user_weekly
from lodgeflow.plans.incremental import (
    OCCUPANCY_DELTAS,
    OCCUPANCY_MEASURES,
    occupancy_deltas,
    occupancy_from_deltas,
)
from lodgeflow.plans.running_sums import FAN_IN, add_batch, add_up, read_sums
from lodgeflow.sources import schemas
from lodgeflow.sources.schemas import ddl
from lodgeflow.sources.tables import conform_to_schema, stream_source_path


def read_feed(spark: SparkSession, path: str, schema, max_files_per_batch: int | None = None) -> DataFrame:
    """A streaming frame over a Parquet feed with its declared schema, files taken oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(stream_source_path(spark, path))


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every row of ``stream`` to a Parquet sink exactly once across stops and restarts."""
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))


def stream_ingest_user_viewing(
    spark: SparkSession, feed: str, sink: str, checkpoint: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the viewing feed into the raw viewing table unchanged and return the table."""
    ingest_to_parquet(read_feed(spark, feed, schemas.USER_VIEWING, max_files_per_batch), sink, checkpoint)
    return spark.read.schema(schemas.USER_VIEWING).parquet(sink)


def stream_fact_bookings(
    spark: SparkSession, feed: str, sink: str, checkpoint: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the curated booking fact from the booking feed and return the fact table."""
    stream = build_fact_bookings(read_feed(spark, feed, schemas.BOOKINGS, max_files_per_batch))
    ingest_to_parquet(stream, sink, checkpoint)
    return spark.read.schema(schemas.FACT_BOOKINGS).parquet(sink)


def _keep_sums(
    stream: DataFrame, root: str, checkpoint: str, sums: Callable[[DataFrame], DataFrame], measures: tuple[str, ...], fan_in: int
) -> None:
    """Add the sums of every micro-batch to those under ``root``; a batch run again after a stop counts once."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(sums(batch), root, f"stream-{batch_id}", measures, fan_in)

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))


def streaming_occupancy_monthly(
    spark: SparkSession,
    feed: str,
    root: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Keep monthly occupancy current from the booking feed; a batch writes only the groups it changes."""
    stream = read_feed(spark, feed, schemas.BOOKINGS, max_files_per_batch)
    _keep_sums(stream, root, checkpoint, occupancy_deltas, OCCUPANCY_MEASURES, fan_in)
    sums = read_sums(spark, root, OCCUPANCY_DELTAS)
    return conform_to_schema(occupancy_from_deltas(sums), schemas.OCCUPANCY_RATE_MONTHLY)


def streaming_bookings_per_user_weekly(
    spark: SparkSession,
    feed: str,
    root: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Keep weekly bookings per user current from the booking feed."""
    stream = read_feed(spark, feed, schemas.BOOKINGS, max_files_per_batch)
    _keep_sums(stream, root, checkpoint, total_bookings_per_user_weekly, ("total_bookings",), fan_in)
    return add_up(read_sums(spark, root, schemas.TOTAL_BOOKINGS_PER_USER_WEEKLY), ("total_bookings",))


VIEWS_PER_USER = ddl("view_day date, apartment_id bigint, user_id bigint, n bigint")


# Groups that the viewers of one listing's day are dealt to, so that many tasks share a very popular one.
VIEWER_SLOTS = 64


def _views(viewings: DataFrame) -> DataFrame:
    return viewings.select(view_day("viewed_at").alias("view_day"), "apartment_id", "user_id").where(
        F.col("view_day").isNotNull()
    )


def _views_per_user(viewings: DataFrame) -> DataFrame:
    return _views(viewings).groupBy("view_day", "apartment_id", "user_id").agg(F.count(F.lit(1)).alias("n"))


def _daily_views(views: DataFrame, partitions: int) -> DataFrame:
    """Views and distinct viewers per listing and day, from rows of ``n`` views by one user.

    Nearly every row can be a (day, listing, user) of its own, which a task
    must hold to count it once.  So both shuffles have a set number of
    partitions, which adaptive execution does not merge into larger ones.
    """
    day = ["view_day", "apartment_id"]
    return (
        views.withColumn("slot", F.pmod(F.xxhash64("user_id"), F.lit(VIEWER_SLOTS)))
        .repartition(partitions, *day, "slot")
        .groupBy(*day, "slot")
        .agg(F.sum("n").alias("views"), F.countDistinct("user_id").alias("viewers"))
        .repartition(partitions, *day)
        .groupBy(*day)
        .agg(F.sum("views").alias("views"), F.sum("viewers").alias("viewers"))
    )


def listing_views_daily(viewings: DataFrame) -> DataFrame:
    """Batch form: per (view day, listing) the views, re-sent copies included, and distinct viewers."""
    return _daily_views(_views(viewings).withColumn("n", F.lit(1)), grouping_partitions(viewings))


def streaming_listing_views_daily(
    spark: SparkSession,
    feed: str,
    root: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Keep daily views and distinct viewers per listing current from the viewing feed.

    Distinct viewers do not add up, so each batch stores its views per day,
    listing and user.
    """
    stream = read_feed(spark, feed, schemas.USER_VIEWING, max_files_per_batch)
    _keep_sums(stream, root, checkpoint, _views_per_user, ("n",), fan_in)
    sums = read_sums(spark, root, VIEWS_PER_USER)
    return _daily_views(sums, grouping_partitions(sums))


# Reference statement in DuckDB's dialect for the daily view counts, batch or streamed.

LISTING_VIEWS_DAILY_SQL = """
WITH v AS (
    SELECT apartment_id, user_id,
           CASE WHEN regexp_full_match(viewed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ ][0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)')
                THEN CAST(try_strptime(substr(viewed_at, 1, 19), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS DATE) END AS view_day
    FROM user_viewing
)
SELECT view_day, apartment_id, COUNT(*) AS views, COUNT(DISTINCT user_id) AS viewers
FROM v WHERE view_day IS NOT NULL GROUP BY 1, 2
"""
