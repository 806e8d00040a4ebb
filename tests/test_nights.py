"""Nights held by bookings: clashes between stays, and revenue spread over nights.  All bookings are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from lodgeflow.operators import curate, nights
from lodgeflow.sources import schemas


def booking(n, listing, first, last, price=None, currency="USD", status="confirmed"):
    return (n, 1, listing, "01/01/2024", first, last, price, currency, status)


def clashes(spark, rows):
    fact = curate.build_fact_bookings(spark.createDataFrame(rows, schemas.BOOKINGS))
    return {tuple(row)[:2]: tuple(row)[2:] for row in nights.find_double_bookings(fact).collect()}


def test_clashes_of_planted_stays(spark):
    rows = [
        booking(1, 7, "28/01/2024", "03/02/2024"),
        booking(2, 7, "01/02/2024", "05/02/2024"),  # shares the nights of 1 and 2 February
        booking(3, 7, "05/02/2024", "06/02/2024"),  # starts on the day another ends
        booking(4, 8, "28/01/2024", "03/02/2024"),  # another listing
        booking(5, 9, "01/03/2024", "03/03/2024"),
        booking(5, 9, "02/03/2024", "06/03/2024"),  # repeats its own id
        booking(6, 9, "07/03/2024", "05/03/2024"),  # dates entered the wrong way round
        booking(7, 9, "05/03/2024", "07/03/2024", status="Confirmed"),
        booking(8, 9, "05/03/2024", "05/03/2024"),
        booking(9, None, "01/03/2024", "09/03/2024"),
        booking(10, 9, "31/02/2024", "09/03/2024"),
        booking(11, 10, "31/12/2023", "01/03/2024"),
        booking(12, 10, "29/02/2024", "02/03/2024"),
    ]
    expected = {(7, 1): (6, 2), (7, 2): (4, 2), (9, 5): (5, 1), (9, 6): (2, 1), (10, 11): (61, 1), (10, 12): (2, 1)}
    assert clashes(spark, rows) == expected
    assert clashes(spark, rows * 2) == expected
    assert clashes(spark, []) == {}


def test_clashes_of_one_busy_listing(spark):
    chance, first = random.Random(3), date(2024, 1, 1)
    stays = [(n, chance.randrange(400), chance.randrange(1, 70)) for n in range(600)]
    day = [(first + timedelta(n)).strftime("%d/%m/%Y") for n in range(480)]
    holders = defaultdict(set)
    for n, start, length in stays:
        for night in range(start, start + length):
            holders[night].add(n)
    expected = {
        (1, n): (length, shared)
        for n, start, length in stays
        if (shared := sum(len(holders[night]) > 1 for night in range(start, start + length)))
    }
    assert clashes(spark, [booking(n, 1, day[start], day[start + length]) for n, start, length in stays]) == expected
