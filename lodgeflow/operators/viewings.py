"""Viewing events under the constraints that the operational viewing table declares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.dates import parse_view_time
from lodgeflow.operators.integrity import keeps_column_constraints
from lodgeflow.operators.listings import fill_omitted
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import conform_to_schema

VIEWING_DEFAULTS = {"is_wishlisted": False}


def admit_viewings(events: DataFrame, listings: DataFrame) -> DataFrame:
    """The rows that enter an empty viewing table: one per user and listing, the earliest acceptable event.

    An event is acceptable with a user, a listing in ``listings``, a time that
    names a real one, and a call to action that fits its column.  Of events at
    the same time the one with the smallest call to action counts, none before
    any.  Columns that the events omit take the table's defaults; columns that
    are present keep their values.

    Events are reduced to one per user and listing before they meet the
    listings, so a much viewed listing or a re-sent feed collapses in each task.
    """
    filled = fill_omitted(events, VIEWING_DEFAULTS)
    first = (
        filled.withColumn("viewed_at", parse_view_time("viewed_at"))
        .where(keeps_column_constraints("user_viewing"))
        .groupBy("user_id", "apartment_id")
        .agg(F.min(F.struct("viewed_at", "call_to_action", "is_wishlisted")).alias("first"))
        .select("user_id", "apartment_id", "first.*")
    )
    known = listings.select(F.col("id").alias("apartment_id")).distinct().hint("rebalance")
    return conform_to_schema(first.join(known, "apartment_id", "left_semi"), schemas.OPERATIONAL_VIEWING)


# Reference statement in DuckDB's dialect, for events without a wishlist flag.
_TIME = "try_cast(replace(viewed_at, 'T', ' ') AS TIMESTAMP)"
ADMIT_VIEWINGS_SQL = f"""
WITH acceptable AS (
    SELECT user_id, apartment_id, {_TIME} AS viewed_at, call_to_action
    FROM user_viewing
    WHERE regexp_full_match(viewed_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]|T[0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]([.][0-9]+)?)')
      AND {_TIME} IS NOT NULL AND (call_to_action IS NULL OR length(call_to_action) <= 255)
      AND user_id IS NOT NULL AND apartment_id IN (SELECT id FROM apartments)
)
SELECT user_id, apartment_id, viewed_at, FALSE AS is_wishlisted, call_to_action
FROM acceptable
QUALIFY row_number() OVER (PARTITION BY user_id, apartment_id ORDER BY viewed_at, call_to_action NULLS FIRST) = 1
"""
