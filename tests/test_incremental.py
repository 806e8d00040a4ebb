"""Incremental occupancy: any split into batches, in any order, repeated or not, gives the full metric."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from lodgeflow.operators import curate
from lodgeflow.plans.incremental import  refresh_occupancy
from lodgeflow.sources.tables import read_table


def test_untouched_months_are_not_rewritten(spark, data_dir):
    bookings = read_table(spark, str(data_dir / "sf0.001"), "bookings")
    fact = curate.build_fact_bookings(bookings)
    pick = fact.where((F.col("booking_status") == "confirmed") & F.col("checkin_date").isNotNull()).orderBy("booking_id").first()
    touched = f"year={pick.checkin_date.year}/month={pick.checkin_date.month}"
    root = tempfile.mkdtemp(prefix="lodgeflow-occ-")
    refresh_occupancy(spark, bookings, root, "all")

    def stamps():
        out = {}
        for folder, _, files in os.walk(f"{root}/table"):
            for f in files:
                if f.endswith(".parquet"):
                    out[os.path.join(folder, f)] = os.path.getmtime(os.path.join(folder, f))
        return out

    before = stamps()
    refresh_occupancy(spark, bookings.where(F.col("booking_id") == pick.booking_id), root, "extra")
    after = stamps()
    rewritten = {p for p in after if before.get(p) != after[p]}
    assert rewritten and all(touched in p for p in rewritten)
    assert {p for p in before if touched not in p} <= set(after)
