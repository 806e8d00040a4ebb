"""Listing upkeep: newest versions, merges in any order, new ids and source defaults."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from helpers import rows_of_spark
from lodgeflow.operators import listings
from lodgeflow.plans.listing_store import current_listings, merge_listing_batch
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import read_table


def _rows(spark, data):
    return spark.createDataFrame(data, schemas.APARTMENTS)


def test_newest_version_wins_and_bad_stamps_rank_last(spark):
    df = _rows(
        spark,
        [
            (1, "old", None, 10.0, "USD", None, True, "2024-01-01 00:00:00"),
            (1, "new", None, 12.0, "USD", None, False, "2024-02-01 00:00:00"),
            (1, "junk", None, 99.0, "USD", None, True, "not a stamp"),
            (2, "only junk b", None, 1.0, "USD", None, True, "b"),
            (2, "only junk a", None, 1.0, "USD", None, True, "a"),
        ],
    )
    got = {r.id: r.title for r in listings.latest_listing_versions(df).collect()}
    assert got == {1: "new", 2: "only junk b"}


def test_merge_order_and_repeats_do_not_matter(spark, data_dir):
    apartments = read_table(spark, str(data_dir / "odd"), "apartments")
    first, second = apartments.randomSplit([0.5, 0.5], seed=7)
    expected = Counter(rows_of_spark(listings.latest_listing_versions(apartments).select(*apartments.columns)))
    store = tempfile.mkdtemp(prefix="lodgeflow-listings-") + "/versions"
    merge_listing_batch(second, store, "b2")
    merge_listing_batch(first, store, "b1")
    merge_listing_batch(second, store, "b2")
    assert Counter(rows_of_spark(current_listings(spark, store))) == expected


def test_compacted_store_keeps_the_newest_versions(spark, data_dir):
    from lodgeflow.plans.incremental import current_generation
    from lodgeflow.plans.listing_store import compact_listing_store

    apartments = read_table(spark, str(data_dir / "odd"), "apartments")
    one, two, three = apartments.randomSplit([0.4, 0.3, 0.3], seed=11)
    expected = Counter(rows_of_spark(listings.latest_listing_versions(apartments).select(*apartments.columns)))
    store = tempfile.mkdtemp(prefix="lodgeflow-listings-") + "/versions"
    assert compact_listing_store(spark, store) is None
    merge_listing_batch(one, store, "b1")
    merge_listing_batch(two, store, "b2")
    generation = compact_listing_store(spark, store)
    merge_listing_batch(three, store, "b3")
    merge_listing_batch(one, store, "b1")
    assert Counter(rows_of_spark(current_listings(spark, store))) == expected
    folder, current = current_generation(spark, store)
    assert current == generation
    stored = {r.batch_id for r in spark.read.parquet(folder).select("batch_id").distinct().collect()}
    assert stored == {f"compacted-{generation}", "b3", "b1"}
    folded = spark.read.parquet(f"{folder}/batch_id=compacted-{generation}")
    assert folded.count() == one.union(two).select("id").distinct().count()


def test_assigned_ids_follow_submission_order(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    subs = read_table(spark, tables, "listing_submissions")
    existing = read_table(spark, tables, "apartments")
    top = existing.agg({"id": "max"}).first()[0]
    got = {r.submission_ref: r.id for r in listings.assign_listing_ids(subs, existing).collect()}
    order = [r.submission_ref for r in subs.orderBy("submitted_at", "submission_ref").collect()]
    assert [got[ref] for ref in order] == list(range(top + 1, top + 1 + len(order)))


def test_assigned_ids_span_partitions(spark):
    subs = spark.createDataFrame(
        [(f"ref-{i:04d}", None, None, None, None, None, dt.datetime(2025, 1, 1 + i % 20)) for i in range(500)],
        schemas.LISTING_SUBMISSIONS,
    ).repartition(7)
    existing = _rows(spark, [(41, None, None, None, None, None, True, "2024-01-01 00:00:00")])
    got = listings.assign_listing_ids(subs, existing).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(42, 542))
    by_ref = {r.submission_ref: r.id for r in got}
    ordered = sorted(by_ref, key=lambda ref: (int(ref[4:]) % 20, ref))
    assert [by_ref[ref] for ref in ordered] == ids


def test_defaults_fill_only_missing_columns(spark):
    subs = spark.createDataFrame(
        [("s1", None, "Flatfolio", None, None, None, dt.datetime(2025, 1, 2))], schemas.LISTING_SUBMISSIONS
    )
    row = listings.apply_defaults(subs, dt.datetime(2025, 2, 1)).collect()[0]
    assert row.is_active is True and row.last_modified_timestamp == "2025-02-01 00:00:00"
    assert row.title is None and row.price is None
    present = subs.withColumn("is_active", subs["price"].isNotNull())
    assert listings.apply_defaults(present, dt.datetime(2025, 2, 1)).collect()[0].is_active is False


def test_cascade_keeps_unknown_and_null_flagged_listings(spark):
    apartments = _rows(
        spark,
        [
            (1, None, None, None, None, None, False, "2024-01-01 00:00:00"),
            (2, None, None, None, None, None, None, "2024-01-01 00:00:00"),
            (3, None, None, None, None, None, False, "2024-01-01 00:00:00"),
            (3, None, None, None, None, None, True, "2024-03-01 00:00:00"),
        ],
    )
    views = spark.createDataFrame(
        [(10, 1, None, None, None), (10, 2, None, None, None), (10, 3, None, None, None), (10, 9, None, None, None)],
        schemas.USER_VIEWING,
    )
    kept = sorted(r.apartment_id for r in listings.cascade_delete(views, listings.deleted_listing_ids(apartments), "apartment_id").collect())
    assert kept == [2, 3, 9]
