"""Warehouse loads: sources to raw, raw to curated, curated to metrics.

Each stage reads what the previous stage wrote, so the stages run strictly in
sequence and every table is replaced, never appended to, on a rerun: a run
that stopped part way is repaired by running it again from the start.

Tables are Parquet folders under a layer root; the same functions write to
catalog tables through ``lodgeflow.sources.tables.write_table``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import curate, metrics
from lodgeflow.operators.integrity import validate_bookings
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import (
    conform_to_schema,
    insert_metric,
    is_directory,
    read_table,
    row_counts,
    table_path,
    write_parquet,
)

SourceReader = Callable[[str], DataFrame]


def parquet_sources(spark: SparkSession, tables_dir: str) -> SourceReader:
    """Read operational tables as they are from ``<tables_dir>/<name>.parquet``."""
    return lambda name: spark.read.parquet(table_path(tables_dir, name))


def catalog_sources(spark: SparkSession, database: str) -> SourceReader:
    """Read operational tables as they are from a catalog database."""
    return lambda name: spark.table(f"{database}.{name}")


def _write_and_count(spark: SparkSession, df: DataFrame, root: str, name: str) -> tuple[str, int]:
    """Replace table ``name`` under ``root``; the rows written are counted by the write job itself."""
    written = Observation(f"rows-{name}-{uuid.uuid4().hex[:8]}")
    write_parquet(df.observe(written, F.count(F.lit(1)).alias("rows")), table_path(root, name), mode="overwrite")
    return name, written.get["rows"]


def _write_stage(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> list[tuple[str, int]]:
    """Replace every table of one stage, as concurrent Spark jobs, and return their row counts.

    The tables of a stage do not depend on each other; the stage returns only
    when all are written, and the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = [pool.submit(_write_and_count, spark, df, root, name) for name, df in frames.items()]
        return [f.result() for f in futures]


def load_raw_layer(spark: SparkSession, read_source: SourceReader, raw_root: str) -> DataFrame:
    """Copy the four operational tables unchanged into the raw layer and report rows written.

    Each source is shaped to its declared schema (a missing declared column
    fails the job) and replaces its raw table.
    """
    frames = {
        raw_name: conform_to_schema(read_source(source), schemas.SOURCES[source])
        for raw_name, source in schemas.RAW_TABLES.items()
    }
    return row_counts(spark, _write_stage(spark, frames, raw_root))


def _raw(spark: SparkSession, raw_root: str, source: str) -> DataFrame:
    raw_name = next(r for r, s in schemas.RAW_TABLES.items() if s == source)
    return read_table(spark, raw_root, raw_name, schemas.SOURCES[source])


def build_curated(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The three curated tables as plans over the raw layer."""
    return {
        "fact_bookings": curate.build_fact_bookings(_raw(spark, raw_root, "bookings")),
        "dim_users": curate.build_dim_users(_raw(spark, raw_root, "user_viewing")),
        "dim_apartments": curate.build_dim_apartments(
            _raw(spark, raw_root, "apartments"), _raw(spark, raw_root, "apartment_attributes")
        ),
    }


def load_curated_layer(spark: SparkSession, raw_root: str, curated_root: str) -> DataFrame:
    """Build ``fact_bookings``, ``dim_users`` and ``dim_apartments`` from the raw layer, replace them, and report rows written."""
    frames = {
        name: conform_to_schema(df, schemas.CURATED[name]) for name, df in build_curated(spark, raw_root).items()
    }
    return row_counts(spark, _write_stage(spark, frames, curated_root))


def build_metrics(fact: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """The seven warehouse metrics as plans over the curated fact and listing dimension."""
    return {
        "avg_listing_price_weekly": metrics.avg_listing_price_weekly(dim),
        "occupancy_rate_monthly": metrics.occupancy_rate_monthly(fact),
        "repeat_customer_rate": metrics.repeat_customer_rate(fact),
        "total_bookings_per_user_weekly": metrics.total_bookings_per_user_weekly(fact),
        "avg_booking_duration_monthly": metrics.avg_booking_duration_monthly(fact),
        "most_popular_locations_weekly": metrics.most_popular_locations_weekly(fact, dim),
        "top_performing_listings_weekly": metrics.top_performing_listings_weekly(fact),
    }


def load_metric_layer(spark: SparkSession, curated_root: str, metrics_root: str) -> DataFrame:
    """Compute the seven metrics from the written curated tables, cast to their declared types, and replace them."""
    fact = read_table(spark, curated_root, "fact_bookings", schemas.FACT_BOOKINGS)
    dim = read_table(spark, curated_root, "dim_apartments", schemas.DIM_APARTMENTS)
    frames = {name: conform_to_schema(df, schemas.METRICS[name]) for name, df in build_metrics(fact, dim).items()}
    return row_counts(spark, _write_stage(spark, frames, metrics_root))


def refresh_warehouse(spark: SparkSession, read_source: SourceReader, warehouse_root: str) -> DataFrame:
    """The whole daily refresh, in order: sources to raw, raw to curated, curated to the seven metrics.

    Returns one ``(table_name, row_count)`` row per written table.  A failing
    stage raises and stops the run; rerunning from the start replaces every
    table, so it leaves exactly what one clean run leaves.
    """
    root = warehouse_root.rstrip("/")
    raw = load_raw_layer(spark, read_source, f"{root}/raw").collect()
    curated = load_curated_layer(spark, f"{root}/raw", f"{root}/curated").collect()
    metric = load_metric_layer(spark, f"{root}/curated", f"{root}/metrics").collect()
    return row_counts(spark, [(r.table_name, r.row_count) for r in raw + curated + metric])


# Metric tables filled by position, as the warehouse's INSERT INTO ... SELECT does.
SQL_METRICS = ("avg_listing_price_weekly", "occupancy_rate_monthly", "repeat_customer_rate")


def create_metric_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and the SQL-defined metric tables with their declared columns, if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name in SQL_METRICS:
        cols = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in schemas.METRICS[name].fields
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet")


def populate_metric_tables(
    spark: SparkSession, fact: DataFrame, dim: DataFrame, database: str, mode: str = "overwrite"
) -> DataFrame:
    """Insert the SQL-defined metrics into their pre-created tables by position and report row counts.

    ``mode`` is ``overwrite`` (the table holds exactly the new rows) or
    ``append`` (the new rows are added).  A NULL ``booking_date`` in
    ``repeat_customer_rate`` fails the insert.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    built = build_metrics(fact, dim)
    for name in SQL_METRICS:
        insert_metric(
            built[name],
            f"{database}.{name}",
            overwrite=mode == "overwrite",
            not_null=[f.name for f in schemas.METRICS[name].fields if not f.nullable],
        )
    return row_counts(spark, [(n, spark.table(f"{database}.{n}").count()) for n in SQL_METRICS])


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if is_directory(spark, path):
        return conform_to_schema(spark.read.parquet(path), schema)
    return spark.createDataFrame([], schema)


def quarantine_bookings(bookings: DataFrame, apartments: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Validate bookings in one pass and write good and quarantined rows side by side.

    Rows are written once under ``out_root`` partitioned by ``outcome``:
    ``outcome=valid`` is the curated input (the booking columns) and
    ``outcome=quarantine`` the quarantine table (the booking columns and the
    failed rule in ``reason``).  Together they hold exactly the input rows.
    """
    spark = bookings.sparkSession
    validated = validate_bookings(bookings, apartments)
    write_parquet(
        validated.withColumn("outcome", F.when(F.col("is_valid"), "valid").otherwise("quarantine")).drop(
            "is_valid"
        ),
        out_root,
        partition_by=["outcome"],
    )
    good = _read_or_empty(spark, f"{out_root}/outcome=valid", bookings.schema)
    bad = _read_or_empty(spark, f"{out_root}/outcome=quarantine", bookings.schema.add("reason", "string"))
    return good, bad


# Reference statements in DuckDB's dialect: the row counts each load reports.

LOAD_RAW_LAYER_SQL = """
SELECT 'raw_apartments' AS table_name, COUNT(*) AS row_count FROM apartments
UNION ALL SELECT 'raw_apartment_attr', COUNT(*) FROM apartment_attributes
UNION ALL SELECT 'raw_bookings', COUNT(*) FROM bookings
UNION ALL SELECT 'raw_user_viewing', COUNT(*) FROM user_viewing
"""

LOAD_CURATED_LAYER_SQL = """
SELECT 'fact_bookings' AS table_name, COUNT(*) AS row_count FROM bookings
UNION ALL SELECT 'dim_users', COUNT(*) FROM user_viewing
UNION ALL SELECT 'dim_apartments', COUNT(*) FROM apartments AS a LEFT JOIN apartment_attributes AS t ON a.id = t.id
"""

# Each metric table's statement, by table name.
METRIC_SQL = {
    "avg_listing_price_weekly": metrics.AVG_LISTING_PRICE_WEEKLY_SQL,
    "occupancy_rate_monthly": metrics.OCCUPANCY_RATE_MONTHLY_SQL,
    "repeat_customer_rate": metrics.BOOKING_DAYS_SQL,
    "total_bookings_per_user_weekly": metrics.TOTAL_BOOKINGS_PER_USER_WEEKLY_SQL,
    "avg_booking_duration_monthly": metrics.AVG_BOOKING_DURATION_MONTHLY_SQL,
    "most_popular_locations_weekly": metrics.MOST_POPULAR_LOCATIONS_WEEKLY_SQL,
    "top_performing_listings_weekly": metrics.TOP_PERFORMING_LISTINGS_WEEKLY_SQL,
}


def _metric_counts_sql(names) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({METRIC_SQL[name]})" for name in names
    )


POPULATE_METRIC_TABLES_SQL = _metric_counts_sql(SQL_METRICS)

REFRESH_WAREHOUSE_SQL = "\nUNION ALL ".join(
    [LOAD_RAW_LAYER_SQL.strip(), LOAD_CURATED_LAYER_SQL.strip(), _metric_counts_sql(schemas.METRICS)]
)
