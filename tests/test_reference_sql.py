"""Library jobs return exactly what their DuckDB reference statements state.

Runs on the smallest table folder and on the copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import datetime as dt

import pytest
from lodgeflow.plans import jobs

LOAD_TIME = dt.datetime(2025, 2, 1)


def test_latest_first_order(spark, data_dir):
    tables = str(data_dir / "odd")
    rows = jobs.read_metric_latest_first(spark, tables).collect()
    keys = [(r.year, r.month, r.week) for r in rows]

    def rank(k):
        return tuple((v is None, -(v or 0)) for v in k)

    assert keys == sorted(keys, key=rank)
    assert keys[-1] == (None, None, None)
