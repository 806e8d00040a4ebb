"""Reports on cancellations, places and calls to action over planted rows.  All rows are made up."""

from __future__ import annotations

from datetime import date

import pytest

from lodgeflow.operators import reports
from lodgeflow.sources import schemas


def bookings(spark, *rows):
    names = schemas.BOOKINGS.fieldNames()
    defaults = dict.fromkeys(names) | {"apartment_id": 9, "booking_status": "confirmed", "booking_date": "05/03/2024"}
    full = [defaults | {"booking_id": n} | row for n, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row[name] for name in names) for row in full], schemas.BOOKINGS)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.sql("SELECT 'EUR' AS currency, CAST(2 AS DECIMAL(18,6)) AS rate")


def test_both_spellings_are_cancellations(spark):
    states = ["confirmed", " Canceled", "CANCELLED ", "no_show", None]
    rows = [{"booking_status": status} for status in states]
    rows += [{"booking_date": "5/3/2024"}, {"apartment_id": None}, {"apartment_id": 8, "booking_date": "03/03/2024"}]
    found = reports.cancellation_rate_weekly(bookings(spark, *rows)).collect()
    assert {tuple(r) for r in found} == {(date(2024, 3, 4), 9, 5, 2, 40.0), (date(2024, 2, 26), 8, 1, 0, 0.0)}


def test_a_stay_counts_once_in_every_place(spark, rates):
    stay = {"checkin_date": "05/03/2024", "checkout_date": "03/03/2024", "total_price": 10.0, "currency": " eur", "booking_id": 7}
    made = bookings(spark, stay, stay, stay | {"apartment_id": None, "total_price": None}, stay | {"checkin_date": None, "checkout_date": None})
    listings = spark.createDataFrame([(9,), (9,)], "id long")
    placed = [(9, "tx", "Waco "), (9, "TX ", "WACO"), (9, "TX", None), (9, None, "Lost"), (9, "OK", "Ada"), (5, "TX", "Gone")]
    places = reports.listing_places(listings, spark.createDataFrame(placed, "id long, state string, cityname string"))
    found = reports.location_report_monthly(made, places, rates).collect()
    one = (1, 2, 20.0, 10.0)
    assert sorted((tuple(r)[2:] for r in found), key=str) == sorted(
        [
            ("all", None, None, 2, 4, 20.0, 5.0),
            ("city", "OK", "ADA", *one),
            ("city", "TX", "WACO", *one),
            ("state", "OK", None, *one),
            ("state", "TX", None, *one),
        ],
        key=str,
    )


def test_bookings_follow_the_latest_call_to_action(spark, rates):
    views = [
        (1, 3, "2024-03-01 10:00:00", None, "Old"),
        (1, 4, "2024-03-05T23:59:59.5", None, " Book Now "),
        (1, 4, "2024-03-05 23:59:59", None, "earlier"),
        (1, 4, "2024-03-05T23:59:59.500", None, "call"),  # as late as the second; first in byte order is book_now
        (1, 4, "2024-03-06 00:00:00", None, "too late"),
        (1, 4, "2024-03-05 23:59:60", None, "no time"),
        (2, 4, "2024-03-05 10:00:00", None, "  "),
        (2, 4, "2024-02-05 10:00:00", None, "call"),
    ]
    price = {"total_price": 1.5, "currency": "EUR"}
    made = bookings(
        spark,
        {"user_id": 1} | price,
        {"user_id": 1, "booking_date": "04/03/2024"},
        {"user_id": 2} | price,
        {"user_id": 2, "booking_id": 50} | price,
        {"user_id": 2, "booking_id": 50} | price,
        {"user_id": 3},
        {"user_id": None},
        {"user_id": 1, "booking_status": "Confirmed"},
    )
    found = reports.bookings_by_call_to_action_monthly(made, spark.createDataFrame(views, schemas.USER_VIEWING), rates)
    assert {tuple(r)[2:] for r in found.collect()} == {("book_now", 1, 3.0), ("old", 1, None), ("call", 2, 6.0), (None, 2, None)}
