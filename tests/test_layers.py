"""Warehouse loads: declared schemas, replace-on-rerun, inserts by position and the quarantine split."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import curate
from lodgeflow.plans import layers
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import SchemaMismatch, read_table


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_raw_layer_copies_and_reruns_idempotently(spark, data_dir):
    tables = str(data_dir / "odd")
    root = tempfile.mkdtemp(prefix="lodgeflow-raw-")
    first = _counts(layers.load_raw_layer(spark, layers.parquet_sources(spark, tables), root))
    second = _counts(layers.load_raw_layer(spark, layers.parquet_sources(spark, tables), root))
    assert first == second
    assert first["raw_bookings"] == spark.read.parquet(f"{tables}/bookings.parquet").count()
    assert set(first) == set(schemas.RAW_TABLES)


def test_raw_layer_fails_on_missing_declared_column(spark, data_dir):
    tables = str(data_dir / "sf0.001")

    def reader(name):
        df = spark.read.parquet(f"{tables}/{name}.parquet")
        return df.drop("booking_status") if name == "bookings" else df

    with pytest.raises(SchemaMismatch):
        layers.load_raw_layer(spark, reader, tempfile.mkdtemp(prefix="lodgeflow-raw-"))


def test_refresh_writes_every_table_and_reruns_cleanly(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    root = tempfile.mkdtemp(prefix="lodgeflow-wh-")
    first = _counts(layers.refresh_warehouse(spark, layers.parquet_sources(spark, tables), root))
    again = _counts(layers.refresh_warehouse(spark, layers.parquet_sources(spark, tables), root))
    assert first == again and len(first) == 14
    assert first["fact_bookings"] == first["raw_bookings"]
    assert first["dim_users"] == first["raw_user_viewing"]


def test_metric_inserts_by_position_overwrite_and_append(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    fact = curate.build_fact_bookings(read_table(spark, tables, "bookings"))
    dim = curate.build_dim_apartments(read_table(spark, tables, "apartments"), read_table(spark, tables, "apartment_attributes"))
    db = f"metrics_{uuid.uuid4().hex[:8]}"
    layers.create_metric_tables(spark, db, tempfile.mkdtemp(prefix="lodgeflow-db-"))
    once = _counts(layers.populate_metric_tables(spark, fact, dim, db, "overwrite"))
    assert _counts(layers.populate_metric_tables(spark, fact, dim, db, "overwrite")) == once
    doubled = _counts(layers.populate_metric_tables(spark, fact, dim, db, "append"))
    assert doubled == {k: 2 * v for k, v in once.items()}


def test_metric_insert_rejects_null_booking_date(spark):
    db = f"metrics_{uuid.uuid4().hex[:8]}"
    layers.create_metric_tables(spark, db, tempfile.mkdtemp(prefix="lodgeflow-db-"))
    bad = spark.createDataFrame([(None, 1, 0, 0.0)], "d date, a int, b int, c double")
    from lodgeflow.sources.tables import insert_metric

    with pytest.raises(Exception):
        insert_metric(bad, f"{db}.repeat_customer_rate", overwrite=True, not_null=["booking_date"])


def test_quarantine_split_is_whole(spark, data_dir):
    tables = str(data_dir / "odd")
    bookings = read_table(spark, tables, "bookings")
    good, bad = layers.quarantine_bookings(bookings, read_table(spark, tables, "apartments"), tempfile.mkdtemp(prefix="lodgeflow-q-") + "/checked")
    assert good.count() + bad.count() == bookings.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"bad_booking_date", "no_stay_dates", "unknown_listing"}


def _contents(spark, root):
    from collections import Counter

    from helpers import rows_of_spark
    from lodgeflow.sources.tables import table_path

    layout = {"raw": schemas.RAW_TABLES, "curated": schemas.CURATED, "metrics": schemas.METRICS}
    return {
        name: Counter(rows_of_spark(spark.read.parquet(table_path(f"{root}/{layer}", name))))
        for layer, names in layout.items()
        for name in names
    }


def test_refresh_stopped_part_way_is_repaired_by_a_rerun(spark, data_dir):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    tables = str(data_dir / "odd")
    good = layers.parquet_sources(spark, tables)

    def failing(name):
        df = good(name)
        if name != "user_viewing":
            return df
        # The viewing source breaks while it is being written.
        return df.withColumn("user_id", F.when(F.col("apartment_id").isNotNull(), F.raise_error("source lost")).otherwise(F.col("user_id")))

    clean = tempfile.mkdtemp(prefix="lodgeflow-wh-")
    layers.refresh_warehouse(spark, good, clean)
    broken = tempfile.mkdtemp(prefix="lodgeflow-wh-")
    with pytest.raises((PySparkException, Py4JJavaError)):
        layers.refresh_warehouse(spark, failing, broken)
    layers.refresh_warehouse(spark, good, broken)
    assert _contents(spark, broken) == _contents(spark, clean)


def test_catalog_tables_round_trip_and_feed_the_refresh(spark, data_dir):
    from lodgeflow.sources.tables import scan_catalog_table, write_table

    tables = str(data_dir / "sf0.001")
    database = f"lodgeflow_src_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tempfile.mkdtemp(prefix='lodgeflow-db-')}'")
    for source in schemas.RAW_TABLES.values():
        write_table(spark.read.parquet(f"{tables}/{source}.parquet"), f"{database}.{source}")
    bookings = spark.read.parquet(f"{tables}/bookings.parquet")
    assert scan_catalog_table(spark, database, "bookings").exceptAll(bookings).count() == 0
    write_table(bookings, f"{database}.bookings")
    assert scan_catalog_table(spark, database, "bookings").count() == 2 * bookings.count()
    write_table(bookings, f"{database}.bookings", mode="overwrite")
    from_catalog = _counts(
        layers.refresh_warehouse(spark, layers.catalog_sources(spark, database), tempfile.mkdtemp(prefix="lodgeflow-wh-"))
    )
    from_files = _counts(
        layers.refresh_warehouse(spark, layers.parquet_sources(spark, tables), tempfile.mkdtemp(prefix="lodgeflow-wh-"))
    )
    assert from_catalog == from_files
