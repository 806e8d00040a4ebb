"""Listing upkeep: newest versions, deletions, new ids and source defaults.

The operational database gave listings an auto-increment key, column
defaults and cascading deletes.  These operators rebuild each as a Spark job
over whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import stamp_order_key
from lodgeflow.session import ensure_checkpoint_dir
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import conform_to_schema

LISTING_COLUMNS = [f.name for f in schemas.APARTMENTS.fields]
STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def latest_listing_versions(listings: DataFrame) -> DataFrame:
    """One row per listing id: the version with the greatest modification stamp.

    Stamps that are real ``yyyy-MM-dd HH:mm:ss`` times rank by time above all
    others, which rank among themselves as text.  The newest row is picked with
    a grouped ``max`` over a struct led by the stamp's sort key, which Spark
    combines map-side, so an id with many versions costs one row per task.
    """
    cols = [c for c in listings.columns if c != "id"]
    newest = F.max(
        F.struct(stamp_order_key("last_modified_timestamp").alias("_key"), *[F.col(c) for c in cols])
    ).alias("_newest")
    return listings.groupBy("id").agg(newest).select("id", *[F.col(f"_newest.{c}").alias(c) for c in cols])


def build_listing_history(listings: DataFrame) -> DataFrame:
    """Every version of each listing with the period it was valid, one row per id and modification stamp.

    A version is valid from its own stamp to that of the id's next version, in
    the order of ``latest_listing_versions``; the last one is current and its
    ``valid_to`` is NULL.  Rows that share id and stamp are copies.

    Versions are ordered within slices, the months of their stamps, and each
    slice's last version ends where the id's next slice begins.  So the versions
    of one much changed listing are sorted in many tasks, and only one row per
    month of it meets in a single one.
    """
    stamp = "last_modified_timestamp"
    others = [c for c in LISTING_COLUMNS if c not in ("id", stamp)]
    versions = (
        listings.groupBy("id", stamp)
        .agg(F.max(F.struct(*others)).alias("version"))
        .withColumn("key", stamp_order_key(stamp))
        .withColumns({"real": F.col("key.real"), "month": F.coalesce(F.left(stamp, F.lit(7)), F.lit(""))})
    )
    in_month = Window.partitionBy("id", "real", "month").orderBy("key")
    slices = versions.groupBy("id", "real", "month").agg(F.min("key").alias("first"))
    of_id = Window.partitionBy("id").orderBy("first")
    following = slices.select(
        F.col("id").alias("slice_id"),
        F.col("real").alias("slice_real"),
        F.col("month").alias("slice_month"),
        F.lead("first").over(of_id)["text"].alias("following"),
    ).hint("rebalance")
    # Every row has a slice; ids are compared null-safely, so versions without an id stay too.
    same = (
        F.col("id").eqNullSafe(F.col("slice_id"))
        & (F.col("real") == F.col("slice_real"))
        & (F.col("month") == F.col("slice_month"))
    )
    valid_to = F.coalesce(F.col("next_in_month"), F.col("following"))
    return (
        versions.withColumn("next_in_month", F.lead(stamp).over(in_month))
        .join(following, same)
        .select(
            "id",
            F.col(stamp).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            *[F.col(f"version.{c}") for c in others],
        )
    )


def versions_of_history(history: DataFrame) -> DataFrame:
    """The listing rows that a history was built from, without repeated ones."""
    return history.withColumnRenamed("valid_from", "last_modified_timestamp").select(*LISTING_COLUMNS)


def deleted_listing_ids(listings: DataFrame) -> DataFrame:
    """Ids whose newest version is inactive (``is_active`` false; NULL is not a deletion)."""
    return latest_listing_versions(listings).where(F.col("is_active") == F.lit(False)).select("id")


def cascade_delete(child: DataFrame, deleted_ids: DataFrame, on: str) -> DataFrame:
    """Child rows whose ``on`` key is not a deleted id, unchanged; rows of unknown parents stay.

    The deleted ids are rebalanced, so that adaptive execution can split a hot key in the join.
    """
    gone = deleted_ids.select(F.col("id").alias("_deleted_id")).hint("rebalance")
    return child.join(gone, F.col(on) == F.col("_deleted_id"), "left_anti")


def assign_listing_ids(
    submissions: DataFrame,
    existing: DataFrame,
    order_by: tuple[str, ...] = ("submitted_at", "submission_ref"),
    key: str = "submission_ref",
) -> DataFrame:
    """``(submission_ref, id)``: consecutive new ids above the greatest existing id, in submission order.

    The submissions are range-partitioned and sorted on ``order_by``; each
    row's position is its rank inside its partition plus the number of rows in
    earlier partitions.  Only the per-partition counts (one row per partition)
    meet in a single task, so there is no global window.  The sorted frame is
    checkpointed to the shared folder so the counts and the rows see the same
    partitioning even if a task is retried.
    """
    spark = submissions.sparkSession
    ensure_checkpoint_dir(spark)
    top = existing.agg(F.max("id").alias("m")).first()["m"] or 0
    ordered = (
        submissions.select(key, *[c for c in order_by if c != key])
        .orderBy(*order_by)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    with_part = ordered.withColumn("_part", F.shiftright("_row", 33)).withColumn(
        "_local", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_before"
        ),
    ).fillna(0, subset=["_before"])
    # One offset row per partition of the sorted frame: bounded by its partition count.
    return with_part.join(F.broadcast(offsets), "_part").select(
        key, (F.lit(top) + F.col("_before") + F.col("_local") + 1).cast("bigint").alias("id")
    )


def apply_defaults(df: DataFrame, as_of: dt.datetime, defaults: dict[str, object] | None = None) -> DataFrame:
    """Fill columns the rows omit with the source defaults; columns present keep their values, NULLs included.

    The defaults are ``is_active = true`` and ``last_modified_timestamp`` the
    load time ``as_of``, written as ``yyyy-MM-dd HH:mm:ss`` text.
    """
    fills = {"is_active": True, "last_modified_timestamp": as_of.strftime(STAMP_FORMAT)}
    return fill_omitted(df, fills | (defaults or {}))


def fill_omitted(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add the columns of ``defaults`` that ``df`` lacks, holding their default value."""
    return df.withColumns({name: F.lit(value) for name, value in defaults.items() if name not in df.columns})


def admit_listing_submissions(submissions: DataFrame, existing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New listing rows from submissions: new ids, source defaults, listings' columns and types."""
    ids = assign_listing_ids(submissions, existing)
    admitted = apply_defaults(submissions.join(ids, on="submission_ref", how="inner"), as_of)
    return conform_to_schema(admitted, schemas.APARTMENTS)


# Reference statements in DuckDB's dialect.

ASSIGN_LISTING_IDS_SQL = """
SELECT submission_ref,
       CAST((SELECT MAX(id) FROM apartments)
            + row_number() OVER (ORDER BY submitted_at, submission_ref) AS BIGINT) AS id
FROM listing_submissions
"""

APPLY_DEFAULTS_SQL = """
SELECT submission_ref, title, source, price, currency, listing_created_on, submitted_at,
       TRUE AS is_active, '2025-02-01 00:00:00' AS last_modified_timestamp
FROM listing_submissions
"""

ADMIT_LISTING_SUBMISSIONS_SQL = """
SELECT CAST((SELECT MAX(id) FROM apartments)
            + row_number() OVER (ORDER BY submitted_at, submission_ref) AS BIGINT) AS id,
       title, source, price, currency, listing_created_on,
       TRUE AS is_active, '2025-02-01 00:00:00' AS last_modified_timestamp
FROM listing_submissions
"""

_NEWEST_SQL = """
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY (regexp_full_match(last_modified_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      AND try_strptime(last_modified_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL) DESC,
                     last_modified_timestamp DESC) AS rn
        FROM apartments
    ) WHERE rn = 1
)"""

UPSERT_LISTINGS_SQL = f"""
WITH {_NEWEST_SQL.strip()}
SELECT id, title, source, price, currency, listing_created_on, is_active, last_modified_timestamp FROM newest
"""

CASCADE_DELETE_VIEWINGS_SQL = f"""
WITH {_NEWEST_SQL.strip()}
SELECT v.* FROM user_viewing v
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.id = v.apartment_id AND n.is_active = FALSE)
"""

CASCADE_DELETE_ATTRIBUTES_SQL = f"""
WITH {_NEWEST_SQL.strip()}
SELECT p.* FROM attribute_pairs p
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.id = p.apartment_id AND n.is_active = FALSE)
"""

BUILD_LISTING_HISTORY_SQL = """
WITH versions AS (
    SELECT DISTINCT ON (id, last_modified_timestamp) *,
           (regexp_full_match(last_modified_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(last_modified_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS is_time
    FROM apartments
), periods AS (
    SELECT *, lead(last_modified_timestamp) OVER (PARTITION BY id ORDER BY is_time, last_modified_timestamp) AS valid_to
    FROM versions
)
SELECT id, last_modified_timestamp AS valid_from, valid_to, valid_to IS NULL AS is_current,
       title, source, price, currency, listing_created_on, is_active
FROM periods
"""
