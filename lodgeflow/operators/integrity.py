"""Integrity checks that stand in for the operational database's constraints.

Parquet tables accept NULL in a required column and have no primary or
foreign keys, so each constraint becomes a table-level Spark job.  Checks
return the violations and never change the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.dates import parse_day_first
from lodgeflow.functions.sqltext import day

# Columns the operational schema declares NOT NULL, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "apartments": ("id", "title", "price", "listing_created_on"),
    "attribute_pairs": ("apartment_id", "attribute_key", "attribute_value"),
    "bookings": ("booking_id",),
    "user_viewing": ("user_id", "apartment_id", "viewed_at"),
}

# Declared source column types whose bounds text or doubles can break:
# ("varchar", n) is at most n characters, ("decimal", (p, s)) is DECIMAL(p, s).
TYPE_BOUNDS: dict[str, tuple[tuple[str, str, object], ...]] = {
    "apartments": (
        ("title", "varchar", 255),
        ("source", "varchar", 255),
        ("currency", "varchar", 10),
        ("price", "decimal", (10, 2)),
    ),
    "bookings": (("currency", "varchar", 10), ("booking_status", "varchar", 50)),
    "user_viewing": (("call_to_action", "varchar", 255),),
    "attribute_pairs": (("attribute_key", "varchar", 255), ("attribute_value", "varchar", 255)),
}


def keeps_column_constraints(table_name: str) -> Column:
    """Whether a row has every required column of its table, and no text too long for its column."""
    required = [F.col(name).isNotNull() for name in REQUIRED_COLUMNS[table_name]]
    fitting = [
        F.col(name).isNull() | (F.char_length(name) <= size)
        for name, kind, size in TYPE_BOUNDS[table_name]
        if kind == "varchar"
    ]
    return reduce(lambda a, b: a & b, required + fitting)


def _as_rows(counts: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    return counts.unpivot([], cols, "column_name", "violations").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("violations").cast("bigint").alias("violations"),
    )


def check_not_null(df: DataFrame, table_name: str, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """``(table_name, column_name, violations)``: NULL count per required column, zeros included.

    One pass over the table computes every column's count.
    """
    cols = list(cols)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _as_rows(counts, table_name, cols)


def check_type_bounds(df: DataFrame, table_name: str, bounds) -> DataFrame:
    """``(table_name, column_name, violations)``: non-NULL values too long or too large for their declared type.

    Text length is counted in Unicode code points.  A number breaks
    DECIMAL(p, s) when, rounded half away from zero to s places, its absolute
    value needs more than p - s integer digits.
    """
    exprs = []
    names = []
    for column, kind, arg in bounds:
        c = F.col(column)
        if kind == "varchar":
            broken = F.length(c) > F.lit(arg)
        elif kind == "decimal":
            precision, scale = arg
            broken = F.abs(F.round(c, scale)) >= F.lit(10.0 ** (precision - scale))
        else:
            raise ValueError(f"unknown bound kind {kind!r}")
        exprs.append(F.count_if(broken).alias(column))
        names.append(column)
    return _as_rows(df.agg(*exprs), table_name, names)


def union_reports(reports: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values (NULL as one value) held by more than one row or containing a NULL, with their row counts."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | null_key)
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows, repeats kept, whose non-NULL key matches no parent key.

    Both sides reach the join by a plain shuffle on the key, so adaptive
    execution can split a key that holds many child rows.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return child.where(F.col(child_key).isNotNull()).join(
        keys, F.col(child_key) == F.col("_parent_key"), "left_anti"
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and text compares exactly.

    Copies are collapsed by partial aggregation before the shuffle, so a group
    of many copies costs one row per task.
    """
    return df.distinct()


def validate_bookings(bookings: DataFrame, apartments: DataFrame) -> DataFrame:
    """Bookings with ``is_valid`` and ``reason``, the first failed rule in order.

    Rules: ``bad_booking_date`` when the booking day does not parse,
    ``no_stay_dates`` when neither stay date parses, ``unknown_listing`` when
    the listing id is NULL or names no listing.  The listing ids are rebalanced,
    so that adaptive execution can split a hot or NULL listing id in the join.
    """
    listings = (
        apartments.select(F.col("id").alias("_listing_id"))
        .distinct()
        .withColumn("_known", F.lit(True))
        .hint("rebalance")
    )
    checked = bookings.join(listings, bookings["apartment_id"] == F.col("_listing_id"), "left")
    reason = (
        F.when(parse_day_first("booking_date").isNull(), F.lit("bad_booking_date"))
        .when(
            parse_day_first("checkin_date").isNull() & parse_day_first("checkout_date").isNull(),
            F.lit("no_stay_dates"),
        )
        .when(F.col("_known").isNull(), F.lit("unknown_listing"))
    )
    return checked.select(
        *[bookings[c] for c in bookings.columns],
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


# Reference statements in DuckDB's dialect.

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
)

CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    + (
        f"COUNT(*) FILTER (WHERE length({c}) > {arg}) AS violations FROM {t}"
        if kind == "varchar"
        else f"COUNT(*) FILTER (WHERE abs(round(CAST({c} AS DECIMAL(38,10)), {arg[1]})) >= {10 ** (arg[0] - arg[1])}) AS violations FROM {t}"
    )
    for t, bounds in TYPE_BOUNDS.items()
    for c, kind, arg in bounds
)

CHECK_PRIMARY_KEY_LISTINGS_SQL = """
SELECT id, COUNT(*) AS row_count FROM apartments GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
"""
CHECK_PRIMARY_KEY_BOOKINGS_SQL = """
SELECT booking_id, COUNT(*) AS row_count FROM bookings GROUP BY booking_id
HAVING COUNT(*) > 1 OR booking_id IS NULL
"""
CHECK_PRIMARY_KEY_VIEWINGS_SQL = """
SELECT user_id, apartment_id, COUNT(*) AS row_count FROM user_viewing GROUP BY user_id, apartment_id
HAVING COUNT(*) > 1 OR user_id IS NULL OR apartment_id IS NULL
"""
CHECK_PRIMARY_KEY_ATTRIBUTE_PAIRS_SQL = """
SELECT apartment_id, attribute_key, COUNT(*) AS row_count FROM attribute_pairs
GROUP BY apartment_id, attribute_key
HAVING COUNT(*) > 1 OR apartment_id IS NULL OR attribute_key IS NULL
"""
CHECK_FOREIGN_KEY_BOOKINGS_SQL = """
SELECT * FROM bookings b WHERE b.apartment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM apartments a WHERE a.id = b.apartment_id)
"""
CHECK_FOREIGN_KEY_VIEWINGS_SQL = """
SELECT * FROM user_viewing v WHERE v.apartment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM apartments a WHERE a.id = v.apartment_id)
"""
CHECK_FOREIGN_KEY_ATTRIBUTES_SQL = """
SELECT * FROM apartment_attributes t WHERE t.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM apartments a WHERE a.id = t.id)
"""
CHECK_FOREIGN_KEY_ATTRIBUTE_PAIRS_SQL = """
SELECT * FROM attribute_pairs p WHERE p.apartment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM apartments a WHERE a.id = p.apartment_id)
"""
DISTINCT_BOOKINGS_SQL = "SELECT DISTINCT * FROM bookings"

QUARANTINE_BAD_BOOKINGS_SQL = f"""
WITH r AS (
    SELECT b.booking_id,
           CASE WHEN {day('b.booking_date')} IS NULL THEN 'bad_booking_date'
                WHEN {day('b.checkin_date')} IS NULL AND {day('b.checkout_date')} IS NULL THEN 'no_stay_dates'
                WHEN b.apartment_id IS NULL
                     OR NOT EXISTS (SELECT 1 FROM apartments a WHERE a.id = b.apartment_id) THEN 'unknown_listing'
           END AS reason
    FROM bookings b
)
SELECT booking_id, reason IS NULL AS is_valid, reason FROM r
"""
