"""Booked nights of listings as one bit per night of a month.

A stay yields one row per month it touches, whose 31-bit mask marks its nights.
Masks of a month combine with ``bit_or`` in any order and before the shuffle, so
neither a long stay nor a listing with very many stays expands into rows per
night, and no stay is compared with another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.sqltext import FACT_BOOKINGS_CTE
from lodgeflow.operators.curate import filter_confirmed_bookings


def night_count(nights: str | Column) -> Column:
    """How many nights a mask marks."""
    return F.bit_count(nights).cast("int")


def monthly_nights(fact: DataFrame, *columns: str | Column) -> DataFrame:
    """``month_start``, ``apartment_id``, the given columns and ``nights`` of every confirmed stay, by month.

    A stay holds the nights from its check-in to the day before its check-out;
    stays without a listing or without a night are left out.
    """
    stays = filter_confirmed_bookings(fact).where(
        F.col("apartment_id").isNotNull() & (F.col("booking_duration") >= 1)
    )
    months = F.sequence(
        F.trunc("checkin_date", "month"),
        F.trunc(F.date_sub("checkout_date", 1), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    pieces = stays.select("apartment_id", "checkin_date", "checkout_date", *columns, F.explode(months).alias("month_start"))
    # Days since the month's first; the night of day d is bit d.
    first = F.greatest(F.datediff("checkin_date", "month_start"), F.lit(0))
    end = F.datediff(F.least("checkout_date", F.add_months("month_start", 1)), "month_start")
    mask = F.expr("shiftleft(1L, _end) - shiftleft(1L, _first)")
    kept = [name for name in pieces.columns if name not in ("checkin_date", "checkout_date")]
    return pieces.withColumns({"_first": first, "_end": end}).select(*kept, mask.alias("nights"))


def find_double_bookings(fact: DataFrame) -> DataFrame:
    """Confirmed bookings that share nights of a listing with another booking.

    One row per listing and booking id with a double-booked night:
    ``booked_nights`` it holds there and how many of them are
    ``double_booked_nights``.  Rows that repeat a booking id hold its nights
    together and do not clash with each other.

    Each booking is first reduced to one mask per month.  Counting, per listing
    and month, the bookings that hold each of the 31 nights gives the mask of
    its double-booked nights, which goes back to the bookings by an equi-join:
    a listing with a large share of all bookings is spread over its months, and
    adaptive execution splits a hot month, since the masks are rebalanced.
    """
    held = monthly_nights(fact, "booking_id").groupBy("apartment_id", "month_start", "booking_id").agg(
        F.bit_or("nights").alias("nights")
    )
    shared_nights = sum(
        (F.when(F.count_if(F.col("nights").bitwiseAND(1 << day) != 0) > 1, 1 << day).otherwise(0) for day in range(1, 31)),
        F.when(F.count_if(F.col("nights").bitwiseAND(1) != 0) > 1, 1).otherwise(0),
    )
    clashes = (
        held.groupBy("apartment_id", "month_start")
        .agg(shared_nights.cast("long").alias("shared"))
        .where("shared != 0")
        .hint("rebalance")
    )
    # Months without a clash still count towards a booking's nights.
    by_month = held.join(clashes, ["apartment_id", "month_start"], "left").select(
        "apartment_id",
        "booking_id",
        night_count("nights").alias("booked"),
        night_count(F.col("nights").bitwiseAND(F.coalesce("shared", F.lit(0)))).alias("double_booked"),
    )
    return (
        by_month.groupBy("apartment_id", "booking_id")
        .agg(F.sum("booked").alias("booked_nights"), F.sum("double_booked").alias("double_booked_nights"))
        .where("double_booked_nights > 0")
    )


# Reference statement in DuckDB's dialect: one row per night.

FIND_DOUBLE_BOOKINGS_SQL = f"""
WITH {FACT_BOOKINGS_CTE.strip()},
held AS (
    SELECT DISTINCT apartment_id, booking_id, CAST(n AS DATE) AS night
    FROM fact_bookings,
         LATERAL unnest(generate_series(checkin_date, checkout_date - 1, INTERVAL 1 DAY)) AS t(n)
    WHERE booking_status = 'confirmed' AND apartment_id IS NOT NULL AND booking_duration >= 1
), counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY apartment_id, night) AS holders FROM held
)
SELECT apartment_id, booking_id, COUNT(*) AS booked_nights,
       COUNT(*) FILTER (WHERE holders > 1) AS double_booked_nights
FROM counted GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE holders > 1) > 0
"""
