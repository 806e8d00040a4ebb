"""Operational tables kept by batches: retries, interrupted writes and late rows.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from lodgeflow.operators.listings import build_listing_history, latest_listing_versions
from lodgeflow.plans import operational, snapshots
from lodgeflow.plans.listing_history import load_listing_versions, read_listing_history
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import read_table, write_parquet

LOAD_TIME = dt.datetime(2025, 2, 1)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


def listing(n, stamp, title="t", price=1.0):
    return (n, title, "s", price, "USD", "01/01/2024", True, stamp)


def submissions(spark, *refs):
    rows = [(ref, f"title {ref}", None, None, None, None, dt.datetime(2025, 1, day)) for ref, day in refs]
    return spark.createDataFrame(rows, schemas.LISTING_SUBMISSIONS)


def periods(history):
    return {(r.id, r.valid_from): (r.valid_to, r.is_current, r.title) for r in history.collect()}


def test_new_listings_enter_once(spark, root):
    held = [listing(41, "2024-01-01 00:00:00"), listing(41, "2024-01-01 00:00:00"), listing(7, "x")]
    table = f"{root}-before/apartments"
    write_parquet(spark.createDataFrame(held, schemas.APARTMENTS), table)
    snapshots.start(spark, root, {"apartments": table})
    one, two = submissions(spark, ("b", 2), ("a", 2), ("c", 1)), submissions(spark, ("d", 3))
    operational.append_listings(one, root, "one", LOAD_TIME)
    now = snapshots.latest(spark, root)
    write_parquet(spark.createDataFrame(held, schemas.APARTMENTS), now.new_folder("apartments"))  # a batch that stopped before its commit
    for batch, rows in (("one", one), ("two", two), ("two", two), ("none", two.limit(0))):
        operational.append_listings(rows, root, batch, LOAD_TIME)
    found = snapshots.latest(spark, root).read("apartments", schemas.APARTMENTS)
    assert Counter((r.id, r.title) for r in found.collect()) == Counter(
        {(41, "t"): 2, (7, "t"): 1, (42, "title c"): 1, (43, "title a"): 1, (44, "title b"): 1, (45, "title d"): 1}
    )
    assert found.where("id > 41 AND is_active AND last_modified_timestamp = '2025-02-01 00:00:00'").count() == 4


def test_first_viewing_stays(spark, root):
    listings = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    columns = "user_id long, apartment_id long, viewed_at string, call_to_action string"
    one = [
        (5, 1, "2024-03-02 10:00:00", "late"),
        (5, 1, "2024-03-01T10:00:00.1234567", "first"),
        (5, 1, "2024-03-01 10:00:00", "x" * 256),  # earlier, but too long a text
        (5, 1, "2024-02-30 10:00:00", "no such day"),
        (5, 3, "2024-03-01 10:00:00", "no such listing"),
        (6, 2, None, "no time"),
        (None, 2, "2024-03-01 10:00:00", "nobody"),
        (7, None, "2024-03-01 10:00:00", "nothing"),
        (6, 2, "2024-03-05 10:00:00", None),
    ]
    two = [(5, 1, "2023-01-01 00:00:00", "arrived after the pair"), (6, 1, "2024-01-01 00:00:00", "é" * 255)]
    for batch, rows in (("one", one), ("one", one), ("two", two), ("two", two)):
        operational.append_viewings(spark.createDataFrame(rows, columns), listings, root, batch)
    found = snapshots.latest(spark, root).read("user_viewing", schemas.OPERATIONAL_VIEWING)
    assert {tuple(r) for r in found.collect()} == {
        (5, 1, dt.datetime(2024, 3, 1, 10, 0, 0, 123456), False, "first"),
        (6, 2, dt.datetime(2024, 3, 5, 10), False, None),
        (6, 1, dt.datetime(2024, 1, 1), False, "é" * 255),
    }
    assert found.count() == 3


def test_erased_users_leave_both_tables_at_once(spark, root):
    viewings = [(1, 9, "t", None, None), (1, 9, "t", None, None), (2, 9, "t", None, None)]
    bookings = [(n, user, 9, None, None, None, 10.0, None, None) for n, user in enumerate([1, 1, 2, None])]
    folders = {"user_viewing": f"{root}-before/v", "bookings": f"{root}-before/b"}
    write_parquet(spark.createDataFrame(viewings, schemas.USER_VIEWING), folders["user_viewing"])
    write_parquet(spark.createDataFrame(bookings, schemas.BOOKINGS), folders["bookings"])
    before = snapshots.start(spark, root, folders)
    users = spark.createDataFrame([(1,), (1,), (None,), (77,)], "user_id long")

    def report(request):
        return {tuple(r) for r in operational.erase_users(spark, users, root, request).collect()}

    assert report("first") == {("user_viewing", 2, 1, 1), ("bookings", 2, 4, 1)}
    assert report("first") == report("again") == {("user_viewing", 0, 1, 1), ("bookings", 0, 4, 1)}
    kept = snapshots.latest(spark, root).read("bookings", schemas.BOOKINGS)
    assert sorted((r.booking_id, r.user_id or 0, r.total_price) for r in kept.collect()) == [(0, 0, 10.0), (1, 0, 10.0), (2, 2, 10.0), (3, 0, 10.0)]
    assert before.read("bookings", schemas.BOOKINGS).where("user_id = 1").count() == 2  # an open reader's version is whole


def test_a_late_version_changes_only_its_neighbours(spark, root):
    stamps = ["2024-01-01 00:00:00", "2024-01-09 00:00:00", "2024-05-01 00:00:00", "junk"]
    first = [listing(n, stamp) for n in (1, 2) for stamp in stamps]
    load_listing_versions(spark.createDataFrame(first, schemas.APARTMENTS), root, "first", buckets=4)
    before = periods(read_listing_history(spark, root))
    late = spark.createDataFrame([listing(1, "2024-02-01 00:00:00", "late")] * 2, schemas.APARTMENTS)
    for load in ("late", "late", "late again"):
        load_listing_versions(late, root, load, buckets=4)
    after = periods(read_listing_history(spark, root))
    changed = {key: value for key, value in after.items() if before.get(key) != value}
    assert changed == {
        (1, "2024-01-09 00:00:00"): ("2024-02-01 00:00:00", False, "t"),
        (1, "2024-02-01 00:00:00"): ("2024-05-01 00:00:00", False, "late"),
    }
    assert after[1, "junk"] == ("2024-01-01 00:00:00", False, "t") and after[1, "2024-05-01 00:00:00"][1]


def test_history_does_not_depend_on_loads(spark, data_dir, root):
    listings = read_table(spark, str(data_dir / "odd"), "apartments")
    whole = periods(build_listing_history(listings))
    for load, part in enumerate(listings.randomSplit([0.3, 0.3, 0.4], seed=2)[::-1]):
        load_listing_versions(part, root, f"load-{load}", buckets=3)
    history = read_listing_history(spark, root)
    assert periods(history) == whole and history.count() == len(whole)
    current = {(r.id, r.last_modified_timestamp, r.title) for r in latest_listing_versions(listings).collect()}
    assert {(n, start, title) for (n, start), (_, last, title) in whole.items() if last} == current
