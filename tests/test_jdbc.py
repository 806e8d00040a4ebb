"""Key-range split of JDBC extracts: every row falls in exactly one range for any bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgeflow.sources.jdbc import key_range_predicates
from lodgeflow.sources.tables import read_table


@pytest.mark.parametrize("lower,upper,n", [(0, 10, 4), (1_000_100, 1_000_900, 7), (5_000_000, 6_000_000, 3), (10, 10, 5), (0, 3, 8), (0, 1, 1)])
def test_ranges_cover_every_row_once(spark, data_dir, lower, upper, n):
    bookings = read_table(spark, str(data_dir / "odd"), "bookings")
    keyed = bookings.select("booking_id").union(spark.createDataFrame([(None,)], "booking_id bigint"))
    predicates = key_range_predicates("booking_id", lower, upper, n)
    hits = keyed.select(
        "booking_id", sum(F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END") for p in predicates).alias("hits")
    )
    assert hits.where(F.col("hits") != 1).count() == 0
