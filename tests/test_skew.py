"""Jobs stay exact when one user, one listing and one group of copies each hold a third of the rows.

The skewed tables are derived from the sf0.01 tables: a third of the bookings
and viewings are moved to one hot user, another third to one hot listing,
copies of a single confirmed booking are added until they make up a third of
all bookings, and copies of one listing's attribute row until they make up a
third of the attribute rows.
"""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest

from helpers import TABLES, duck
from lodgeflow.functions.sqltext import day
from lodgeflow.plans import jobs

SKEW_SENSITIVE = [
    "join_listing_attributes",
    "build_dim_apartments",
    "avg_listing_price_weekly",
    "repeat_customers",
    "find_double_bookings",
    "total_bookings_per_user_weekly",
    "occupancy_rate_monthly",
    "occupancy_rate_calendar",
    "avg_booking_duration_monthly",
    "most_popular_locations_weekly",
    "top_performing_listings_weekly",
    "build_analytical_dataset",
    "listing_engagement_summary",
    "distinct_bookings",
    "check_primary_key_bookings",
    "check_primary_key_viewings",
    "check_foreign_key_bookings",
    "cascade_delete_viewings",
]


@pytest.fixture(scope="module")
def skewed(data_dir) -> Path:
    source = data_dir / "sf0.01"
    out = Path(tempfile.mkdtemp(prefix="lodgeflow-skew-"))
    con = duckdb.connect()
    for name in TABLES:
        if name not in ("bookings", "user_viewing", "apartment_attributes"):
            con.execute(f"COPY (SELECT * FROM read_parquet('{source / name}.parquet')) TO '{out / name}.parquet' (FORMAT parquet)")
    hot = con.execute(
        f"SELECT min(user_id), min(apartment_id) FROM read_parquet('{source}/bookings.parquet')"
    ).fetchone()
    con.execute(f"""
        CREATE TABLE b AS
        SELECT * REPLACE (
            CASE WHEN hash(booking_id) % 3 = 0 THEN {hot[0]} ELSE user_id END AS user_id,
            CASE WHEN hash(booking_id) % 3 = 1 THEN {hot[1]} ELSE apartment_id END AS apartment_id)
        FROM read_parquet('{source}/bookings.parquet')
    """)
    copies = con.execute("SELECT count(*) // 2 FROM b").fetchone()[0]
    con.execute(f"""
        INSERT INTO b
        SELECT c.* FROM (SELECT * FROM b WHERE booking_status = 'confirmed' ORDER BY booking_id LIMIT 1) AS c,
             range({copies})
    """)
    con.execute(f"COPY b TO '{out}/bookings.parquet' (FORMAT parquet)")
    con.execute(f"CREATE TABLE t AS SELECT * FROM read_parquet('{source}/apartment_attributes.parquet')")
    attribute_copies = con.execute("SELECT count(*) // 2 FROM t").fetchone()[0]
    con.execute(f"""
        INSERT INTO t
        SELECT c.* FROM (SELECT * FROM t WHERE id IN (SELECT id FROM read_parquet('{source}/apartments.parquet'))
                         ORDER BY id LIMIT 1) AS c,
             range({attribute_copies})
    """)
    con.execute(f"COPY t TO '{out}/apartment_attributes.parquet' (FORMAT parquet)")
    con.execute(f"""
        COPY (SELECT * REPLACE (
                  CASE WHEN hash(user_id, viewed_at) % 3 = 0 THEN {hot[0]} ELSE user_id END AS user_id,
                  CASE WHEN hash(user_id, viewed_at) % 3 = 1 THEN {hot[1]} ELSE apartment_id END AS apartment_id)
              FROM read_parquet('{source}/user_viewing.parquet'))
        TO '{out}/user_viewing.parquet' (FORMAT parquet)
    """)
    return out


def test_skew_is_planted(skewed):
    con = duck(skewed)
    total, top_user, top_listing, top_copies = con.execute("""
        SELECT (SELECT count(*) FROM bookings),
               (SELECT max(n) FROM (SELECT count(*) AS n FROM bookings GROUP BY user_id)),
               (SELECT max(n) FROM (SELECT count(*) AS n FROM bookings GROUP BY apartment_id)),
               (SELECT max(n) FROM (SELECT count(*) AS n FROM bookings GROUP BY ALL))
    """).fetchone()
    assert top_copies * 3 >= total - 3
    assert top_user * 5 >= total and top_listing * 3 >= total
    attributes, top_attribute = con.execute(
        "SELECT (SELECT count(*) FROM apartment_attributes), "
        "(SELECT max(n) FROM (SELECT count(*) AS n FROM apartment_attributes GROUP BY id))"
    ).fetchone()
    assert top_attribute * 3 >= attributes - 3


def test_repeat_rate_exact_under_skew(spark, skewed):
    booked = duck(skewed).execute(f"SELECT user_id, {day('booking_date')} FROM bookings").fetchall()
    rows, days = Counter(), defaultdict(set)
    for user, booked_on in booked:
        if user is not None and booked_on is not None:
            rows[booked_on] += 1
            days[user].add(booked_on)
    repeaters = Counter(booked_on for found in days.values() if len(found) > 1 for booked_on in found)
    expected = {booked_on: (rows[booked_on], repeaters[booked_on]) for _, booked_on in booked if booked_on}
    found = jobs.repeat_customer_rate(spark, str(skewed)).collect()
    assert {row.booking_date: (row.total_users, row.repeat_customers) for row in found} == expected

# Sizes at which adaptive execution takes these small tables for large ones.
SMALL_SIZES = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture(scope="module")
def many_files(spark, skewed) -> Path:
    """The skewed tables in several files each, since a split follows the tasks that wrote a shuffle."""
    out = Path(tempfile.mkdtemp(prefix="lodgeflow-skew-files-"))
    for name in ("bookings", "user_viewing", "apartments", "apartment_attributes"):
        spark.read.parquet(f"{skewed}/{name}.parquet").repartition(8).write.parquet(f"{out}/{name}.parquet")
    return out
