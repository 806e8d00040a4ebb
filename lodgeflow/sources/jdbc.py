"""Relational databases over JDBC: parallel key-range extracts and batched writes.

``scan_jdbc_table`` splits a read into ``num_ranges`` key ranges, each read by
its own task with its own ``WHERE`` clause.  The first range also takes every
key below the lower bound and NULL keys, the last every key at or above the
upper bound, so the bounds only divide the work: every stored row is read
exactly once whatever bounds are chosen.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgeflow.sources.tables import conform_to_schema

log = logging.getLogger(__name__)


def key_range_predicates(column: str, lower: int, upper: int, num_ranges: int) -> list[str]:
    """``WHERE`` clauses that split integer keys into ranges covering every row exactly once."""
    if num_ranges < 1:
        raise ValueError("num_ranges must be at least 1")
    if num_ranges == 1:
        return ["1 = 1"]
    if upper <= lower:
        bounds = [lower]
    else:
        bounds = sorted({lower + (upper - lower) * i // num_ranges for i in range(1, num_ranges)})
    predicates = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    predicates += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    predicates.append(f"{column} >= {bounds[-1]}")
    return predicates


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    num_ranges: int,
    properties: dict[str, str] | None = None,
    schema: StructType | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Extract ``table`` in ``num_ranges`` parallel key ranges, shaped to ``schema`` when given."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    df = spark.read.jdbc(url, table, predicates=key_range_predicates(key, lower, upper, num_ranges), properties=props)
    return conform_to_schema(df, schema) if schema is not None else df


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table`` over a connection in batches; ``mode`` is append or overwrite.

    ``num_partitions`` caps the concurrent connections.  Failures are logged
    and re-raised.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    props = {"batchsize": str(batch_size), **(properties or {})}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    try:
        df.write.jdbc(url, table, mode=mode, properties=props)
    except Exception:
        log.exception("writing %s over JDBC failed", table)
        raise


def write_and_read_back(
    df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to ``table`` and return the whole table as stored, with ``df``'s columns and types."""
    write_jdbc_table(df, url, table, mode, properties)
    stored = df.sparkSession.read.jdbc(url, table, properties=properties or {})
    return conform_to_schema(stored, df.schema)
