"""Streaming jobs over a feed that arrives in several files, with stops and restarts.

The feed is the smallest bookings and viewing tables cut into four files; the
job runs on the first two, stops, resumes after the other two arrive, and
runs once more with nothing new.  The final tables must equal the batch
results over the whole tables, with nothing lost or counted twice.
"""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import rows_of_spark
from lodgeflow.operators import curate
from lodgeflow.plans import running_sums, snapshots
from lodgeflow.sources import schemas
from lodgeflow.sources.tables import read_table
from lodgeflow.streaming import feeds


def _cut(df, parts: int):
    ranked = df.withColumn("_part", F.monotonically_increasing_id() % parts)
    return [ranked.where(F.col("_part") == i).drop("_part") for i in range(parts)]


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="lodgeflow-stream-")


def _arrive(pieces, folder, names):
    for piece, name in zip(pieces, names):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _run_in_two_arrivals(spark, table_df, scratch, tag, job):
    feed = f"{scratch}/{tag}/feed"
    pieces = _cut(table_df, 4)
    _arrive(pieces[:2], feed, ["part0", "part1"])
    sink, checkpoint = f"{scratch}/{tag}/out", f"{scratch}/{tag}/checkpoint"
    job(spark, f"{feed}/*/*.parquet", sink, checkpoint, max_files_per_batch=1)
    _arrive(pieces[2:], feed, ["part2", "part3"])
    job(spark, f"{feed}/*/*.parquet", sink, checkpoint, max_files_per_batch=1)
    return job(spark, f"{feed}/*/*.parquet", sink, checkpoint, max_files_per_batch=1)


def _same(a, b):
    assert Counter(rows_of_spark(a)) == Counter(rows_of_spark(b.select(*a.columns)))


def test_ingest_viewings_exactly_once(spark, data_dir, scratch):
    viewings = read_table(spark, str(data_dir / "sf0.001"), "user_viewing")
    out = _run_in_two_arrivals(spark, viewings, scratch, "ingest", feeds.stream_ingest_user_viewing)
    _same(out, viewings)


def test_fact_bookings_stream(spark, data_dir, scratch):
    bookings = read_table(spark, str(data_dir / "sf0.001"), "bookings")
    out = _run_in_two_arrivals(spark, bookings, scratch, "fact", feeds.stream_fact_bookings)
    _same(out, curate.build_fact_bookings(bookings))


def test_daily_views_stream(spark, data_dir, scratch):
    viewings = read_table(spark, str(data_dir / "odd"), "user_viewing")
    out = _run_in_two_arrivals(spark, viewings, scratch, "views", feeds.streaming_listing_views_daily)
    _same(out, feeds.listing_views_daily(viewings))


def test_late_rows_update_their_period(spark, scratch):
    feed = f"{scratch}/late/feed"
    early = [(1, 7, 100, "01/06/2024", "10/06/2024", "12/06/2024", 10.0, "USD", "confirmed")]
    # A booking entered months late, for a stay in a month already reported.
    late = [(2, 8, 100, "02/06/2024", "11/06/2024", "15/06/2024", 10.0, "USD", "confirmed")]
    spark.createDataFrame(early, schemas.BOOKINGS).write.parquet(f"{feed}/a")
    root, checkpoint = f"{scratch}/late/out", f"{scratch}/late/checkpoint"
    first = feeds.streaming_occupancy_monthly(spark, f"{feed}/*/*.parquet", root, checkpoint)
    assert [r.booked_nights for r in first.collect()] == [2]
    spark.createDataFrame(late, schemas.BOOKINGS).write.parquet(f"{feed}/b")
    second = feeds.streaming_occupancy_monthly(spark, f"{feed}/*/*.parquet", root, checkpoint)
    assert [(r.year, r.month, r.booked_nights) for r in second.collect()] == [(2024, 6, 6)]


def test_a_booking_in_year_0_does_not_stop_the_stream(spark, scratch):
    rows = [(1, 7, 100, "01/01/0000", "01/01/0000", "02/01/0000", 1.0, "USD", "confirmed"), (2, 7, 100, "03/06/2024", None, None, None, None, None)]
    spark.createDataFrame(rows, schemas.BOOKINGS).write.parquet(f"{scratch}/year0/feed/a")
    for _ in range(2):
        weeks = feeds.streaming_bookings_per_user_weekly(spark, f"{scratch}/year0/feed/*/*.parquet", f"{scratch}/year0/out", f"{scratch}/year0/checkpoint")
        assert sorted(r[0] for r in weeks.selectExpr("CAST(week_start AS STRING)").collect()) == ["-0001-12-27", "2024-06-03"]


def test_sums_of_an_interrupted_batch_count_once(spark, scratch):
    root, sums = f"{scratch}/interrupted", spark.createDataFrame([("a", 1), ("b", 2)], "g string, n long")
    sums.write.parquet(snapshots.latest(spark, root).new_folder("level-0"))  # stopped before its commit
    for batch in ("one", "one", "two"):
        running_sums.add_batch(sums, root, batch, ("n",))
    assert {tuple(r) for r in running_sums.add_up(running_sums.read_sums(spark, root, sums.schema), ("n",)).collect()} == {("a", 2), ("b", 4)}
