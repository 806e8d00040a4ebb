"""Cleaning of bookings, retention of customers, the way from view to booking, and attributes from pairs.  All rows are made up."""

from __future__ import annotations

from datetime import date

import pytest

from lodgeflow.operators import attributes
from lodgeflow.sources import schemas


def bookings(spark, *rows):
    """Rows of (booking id, user, booking day) and more columns by name."""
    names = schemas.BOOKINGS.fieldNames()
    defaults = dict.fromkeys(names) | {"apartment_id": 9, "booking_status": "confirmed"}
    full = [defaults | dict(zip(("booking_id", "user_id", "booking_date"), row[:3])) | (row[3] if len(row) > 3 else {}) for row in rows]
    return spark.createDataFrame([tuple(row[name] for name in names) for row in full], schemas.BOOKINGS)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([("EUR", "2")], "currency string, rate string").selectExpr("currency", "CAST(rate AS DECIMAL(18,6)) AS rate")


def test_every_listing_row_gets_its_pairs(spark):
    listings = [(1, "a", None, None, None, "05/03/2024", True, "x"), (1, "b", None, None, None, "5/3/2024", True, "y"), (2, "c", None, None, None, None, None, "z")]
    pairs = [(1, "bedrooms", "3"), (1, "Bedrooms", "4"), (1, "fee", "12.50"), (1, "square_feet", "9" * 30), (1, "has_photo", "YES"), (1, "body", " text "), (3, "fee", "1")]
    dim = attributes.build_dim_apartments_from_pairs(
        spark.createDataFrame(listings, schemas.APARTMENTS),
        spark.createDataFrame(pairs, "apartment_id long, attribute_key string, attribute_value string"),
    )
    assert dim.columns == schemas.DIM_APARTMENTS.fieldNames()
    got = {(r.title, r.listing_created_on, r.week, r.bedrooms, r.fee, r.square_feet, r.has_photo, r.body) for r in dim.collect()}
    assert got == {
        ("a", date(2024, 3, 5), 10, 3, 12.5, None, True, " text "),
        ("b", None, None, 3, 12.5, None, True, " text "),
        ("c", None, None, None, None, None, None, None),
    }
