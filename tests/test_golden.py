"""Hand-computed results on a small set of planted cases.

Listings cover a Monday and the Sunday of the same ISO week, an inactive
listing, ISO week 1 in December, an impossible date, ISO week 52 in January
and an unknown flag.  Bookings cover swapped stay dates, a stay across a month
end and a leap day, a missing stay date, no usable date, a NULL user and a
status in the wrong case.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lodgeflow.operators import curate
from lodgeflow.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def apartments(spark):
    rows = [
        (1, 100.0, "USD", "01/01/2024", True),
        (2, 200.0, "EUR", "07/01/2024", True),
        (3, 900.0, "USD", "03/01/2024", False),
        (4, 80.0, "USD", "30/12/2024", True),
        (5, 60.0, "USD", "31/02/2024", True),
        (6, None, "USD", "01/01/2023", True),
        (7, 40.0, "USD", "02/01/2024", None),
    ]
    full = [(i, None, None, p, c, d, a, "2024-06-01 00:00:00") for i, p, c, d, a in rows]
    return spark.createDataFrame(full, schemas.APARTMENTS)


@pytest.fixture(scope="module")
def attributes(spark):
    def row(i, city, state):
        return (i, *([None] * 12), city, state, None, None)

    return spark.createDataFrame(
        [row(1, "Austin", "TX"), row(2, "Denver", "CO"), row(99, "Reno", "NV")], schemas.APARTMENT_ATTRIBUTES
    )


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        (1, 10, 1, "02/01/2024", "10/01/2024", "13/01/2024", 300.0, "confirmed"),
        (2, 10, 1, "03/01/2024", "05/02/2024", "30/01/2024", 600.0, "confirmed"),
        (3, 20, 2, "02/01/2024", "01/02/2024", "17/03/2024", 900.0, "confirmed"),
        (4, 20, 2, "02/01/2024", "01/04/2024", "03/04/2024", 400.0, "canceled"),
        (5, 30, 4, "08/01/2024", "01/03/2024", None, 80.0, "confirmed"),
        (6, 30, 1, "bad", "bad", None, 50.0, "confirmed"),
        (7, None, 1, "09/01/2024", "11/01/2024", "14/01/2024", 300.0, "confirmed"),
        (8, 40, 2, "03/01/2024", "01/05/2024", "02/05/2024", 200.0, "Confirmed"),
    ]
    bookings = spark.createDataFrame(
        [(b, u, a, bd, ci, co, p, "USD", s) for b, u, a, bd, ci, co, p, s in rows], schemas.BOOKINGS
    )
    return curate.build_fact_bookings(bookings)


@pytest.fixture(scope="module")
def dim(apartments, attributes):
    return curate.build_dim_apartments(apartments, attributes)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def approx(values):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in values]


def test_fact_orders_stay_dates(fact):
    got = {r.booking_id: (r.checkin_date, r.checkout_date, r.booking_duration) for r in fact.collect()}
    assert got[2] == (D(2024, 1, 30), D(2024, 2, 5), 6)
    assert got[5] == (D(2024, 3, 1), D(2024, 3, 1), 0)
    assert got[6] == (None, None, None)
