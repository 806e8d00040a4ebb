"""The operational tables kept by batches: new listings and viewings appended, users erased.

Every function works on tables committed under one root (``plans.snapshots``)
and takes the id of the batch or request it applies.  Applying the same id again
changes nothing, so a scheduler may retry after any failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.listings import admit_listing_submissions
from lodgeflow.operators.viewings import admit_viewings
from lodgeflow.plans import snapshots
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import write_parquet


def _append(now: snapshots.Snapshot, batch_id: str, table: str, rows: DataFrame) -> None:
    folder = now.new_folder(table)
    write_parquet(rows, folder)
    now.commit(batch_id, {table: [*now.folders(table), folder]})


def append_listings(submissions: DataFrame, root: str, batch_id: str, as_of: dt.datetime) -> None:
    """Append one batch of submissions to the listings table ``apartments``.

    They get consecutive ids above the greatest in the table, in order of
    submission, and the source's defaults for what they omit.  Rows already in
    the table are neither read beyond their ids nor written again.
    """
    spark = submissions.sparkSession
    if snapshots.is_committed(spark, root, batch_id):
        return
    now = snapshots.latest(spark, root)
    existing = now.read("apartments", schemas.APARTMENTS)
    _append(now, batch_id, "apartments", admit_listing_submissions(submissions, existing, as_of))


def append_viewings(events: DataFrame, listings: DataFrame, root: str, batch_id: str) -> None:
    """Append one batch of viewing events to the table ``user_viewing``, which holds one row per user and listing.

    Events must keep the table's constraints (``operators.viewings``).  Of a
    batch's events for one user and listing the earliest enters, unless the
    table holds that pair already: rows that entered first stay.
    """
    spark = events.sparkSession
    if snapshots.is_committed(spark, root, batch_id):
        return
    now = snapshots.latest(spark, root)
    held = now.read("user_viewing", schemas.OPERATIONAL_VIEWING)
    new = admit_viewings(events, listings).join(
        held.select("user_id", "apartment_id").hint("rebalance"), ["user_id", "apartment_id"], "left_anti"
    )
    _append(now, batch_id, "user_viewing", new)


def erase_users(spark: SparkSession, users: DataFrame, root: str, request_id: str) -> DataFrame:
    """Erase the users whose ``user_id`` is in ``users`` from the tables ``user_viewing`` and ``bookings``.

    Their viewings go, as the source's cascading key would have it.  Their
    bookings stay without a user, so nights and revenue per listing do not
    change.  Both tables are written to new folders and switched by one commit,
    so no reader sees a user in one table that is gone from the other.  Returns
    a row per table: ``rows_erased`` (removed, or left without a user), and the
    rows and distinct users it holds afterwards.  A request applied before
    erases no row.
    """
    gone = users.where("user_id IS NOT NULL").select("user_id").distinct().withColumn("_gone", F.lit(True)).hint("rebalance")
    tables = {"user_viewing": schemas.USER_VIEWING, "bookings": schemas.BOOKINGS}
    now, erased = snapshots.latest(spark, root), dict.fromkeys(tables, 0)
    if not snapshots.is_committed(spark, root, request_id):
        written = {name: now.new_folder(name) for name in tables}
        for name, schema in tables.items():
            seen = Observation()
            marked = now.read(name, schema).join(gone, "user_id", "left").observe(seen, F.count("_gone").alias("erased"))
            if name == "user_viewing":
                kept = marked.where("_gone IS NULL")
            else:
                kept = marked.withColumn("user_id", F.when(F.col("_gone").isNull(), F.col("user_id")))
            write_parquet(kept.select(*schema.fieldNames()), written[name])
            erased[name] = seen.get["erased"]
        now = now.commit(request_id, {name: [folder] for name, folder in written.items()})
    reports = [
        now.read(name, schema).agg(
            F.lit(name).alias("table_name"),
            F.lit(erased[name]).cast("long").alias("rows_erased"),
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        for name, schema in tables.items()
    ]
    return reports[0].unionByName(reports[1])
