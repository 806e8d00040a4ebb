"""Reading, shaping and writing warehouse tables.

Tables live either in Spark's catalog (``database.table``) or as Parquet
folders under a layer root (``<root>/<table>``).  Every read applies the
table's declared schema by name, which prunes unused columns at the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from lodgeflow.functions.dates import DAY_FIRST_PATTERN
from lodgeflow.sources import schemas

log = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """A frame lacks columns its target table declares."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(c: Column, source_type, target_type) -> Column:
    if source_type == target_type:
        return c
    if isinstance(source_type, DateType) and isinstance(target_type, StringType):
        return F.date_format(c, DAY_FIRST_PATTERN)
    return c.cast(target_type)


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """Give ``df`` exactly the declared columns, order and types of ``schema``.

    A missing column is an error unless named in ``optional``, when it becomes
    a typed NULL.  Dates written to text columns use the day-first pattern so
    that the day parser reads them back.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise SchemaMismatch(f"missing declared columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(_shape(F.col(f"`{f.name}`"), present[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by position, casting to the declared types."""
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(
            f"{len(df.columns)} columns given for a table of {len(schema.fields)}"
        )
    return df.select(
        *[
            _shape(F.col(f"`{name}`"), src.dataType, f.dataType).alias(f.name)
            for name, src, f in zip(df.columns, df.schema.fields, schema.fields)
        ]
    )


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet table ``name`` under ``root`` with its declared schema."""
    declared = schema if schema is not None else schemas.SOURCES[name]
    return conform_to_schema(spark.read.parquet(table_path(root, name)), declared)


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A whole table from Spark's catalog, by database and table name."""
    try:
        return spark.table(f"{database}.{table}")
    except Exception:
        log.exception("could not load %s.%s from the catalog", database, table)
        raise


def write_table(df: DataFrame, table: str, mode: str = "append", fmt: str = "parquet") -> None:
    """Write ``df`` to catalog table ``table`` (``database.table``); failures are logged and re-raised."""
    try:
        df.write.mode(mode).format(fmt).saveAsTable(table)
    except Exception:
        log.exception("writing %s failed", table)
        raise


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None
) -> None:
    """Write ``df`` as a Parquet table folder; failures are logged and re-raised."""
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    else:
        writer = df.write.mode(mode)
    try:
        writer.parquet(path)
    except Exception:
        log.exception("writing %s failed", path)
        raise


def insert_metric(
    df: DataFrame, table: str, overwrite: bool = False, not_null: list[str] | tuple[str, ...] = ()
) -> None:
    """``INSERT INTO table SELECT ...``: columns matched by position and cast to the table's types.

    Columns the table declares ``NOT NULL``, and those named in ``not_null``,
    are checked inside the same job: a NULL there fails the insert.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    shaped = conform_by_position(df, target)
    guarded = []
    for f in target.fields:
        c = F.col(f"`{f.name}`")
        if not f.nullable or f.name in not_null:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {f.name} of {table}"))).otherwise(c)
        guarded.append(c.cast(f.dataType).alias(f.name))
    try:
        shaped.select(*guarded).write.insertInto(table, overwrite=overwrite)
    except Exception:
        log.exception("inserting into %s failed", table)
        raise


def row_counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A ``(table_name, row_count)`` report frame."""
    return spark.createDataFrame(counts, schemas.ROW_COUNTS)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path for ``path``: one existing file becomes a glob matching just it.

    File streams watch folders or globs; folders and globs pass through.
    """
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path
