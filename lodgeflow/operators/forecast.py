"""Demand forecasts from the marketplace's own history.

Both forecasts predict, for every series, a constant level: the median of the
series over a trailing window before the forecast start, with periods that had
no activity counted as zero.  Booked nights and bookings per period are
spiky (long stays, one-off weeks), and the median is the level that minimises
mean absolute error; on back-tests over earlier half-years it beats the
trailing mean by a wide margin.

Actuals hold one row per series and period, so each series has at most as many
values in its trailing window as the window has periods (12 months or 52
weeks).  One aggregation per series collects those values, pads the missing
periods with zeros and takes the exact median of the sorted array; no group
grows with the data, and the actuals are computed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.metrics import location_bookings_weekly, occupancy_rate_monthly


def _months(start: dt.date, first_offset: int, last_offset: int):
    s = F.lit(start)
    return F.sequence(F.add_months(s, first_offset), F.add_months(s, last_offset), F.expr("INTERVAL 1 MONTH"))


def _trailing_median(values: Column, length: int) -> Column:
    """Exact median of ``values`` padded with zeros to ``length`` entries (values are never negative)."""
    lower, upper = (length - 1) // 2, length // 2
    padded = F.concat(
        F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size(values)), F.array_sort(values)
    )
    return (F.element_at(padded, lower + 1) + F.element_at(padded, upper + 1)) / F.lit(2.0)


def forecast_monthly_occupancy(
    fact: DataFrame, start: dt.date = dt.date(2024, 7, 1), horizon_months: int = 6, history_months: int = 12
) -> DataFrame:
    """Predicted confirmed booked nights per listing for each month from ``start``.

    Listings are those with a confirmed stay checking in before ``start``; the
    prediction is the median of their monthly booked nights over the
    ``history_months`` before ``start``, zeros included.
    """
    begin = F.lit(start)
    actuals = (
        occupancy_rate_monthly(fact)
        .where(F.col("apartment_id").isNotNull() & F.col("year").isNotNull())
        .select(
            "apartment_id",
            F.make_date("year", "month", F.lit(1)).alias("m"),
            F.coalesce(F.col("booked_nights"), F.lit(0)).cast("bigint").alias("n"),
        )
        .where(F.col("m") < begin)
    )
    recent = F.col("m") >= F.add_months(begin, -history_months)
    level = actuals.groupBy("apartment_id").agg(
        _trailing_median(F.collect_list(F.when(recent, F.col("n"))), history_months).alias("level")
    )
    ahead = level.select(
        "apartment_id", "level", F.explode(_months(start, 0, horizon_months - 1)).alias("m")
    )
    return ahead.select(
        F.year("m").cast("int").alias("year"),
        F.month("m").cast("int").alias("month"),
        "apartment_id",
        F.greatest(F.col("level").cast("double"), F.lit(0.0)).alias("predicted_booked_nights"),
    )


def forecast_weekly_demand_by_location(
    fact: DataFrame,
    dim: DataFrame,
    start: dt.date = dt.date(2024, 7, 1),
    end: dt.date = dt.date(2024, 12, 30),
    history_weeks: int = 52,
) -> DataFrame:
    """Predicted bookings per location for each week starting ``start`` to ``end`` (Mondays).

    Locations are those with a booking in a week before ``start``; the
    prediction is the median of their weekly bookings over the
    ``history_weeks`` weeks before ``start``, zeros included.
    """
    begin = F.lit(start)
    actuals = location_bookings_weekly(fact, dim).where(F.col("week_start") < begin)
    recent = F.col("week_start") >= F.date_sub(begin, 7 * history_weeks)
    level = actuals.groupBy("cityname", "state").agg(
        _trailing_median(F.collect_list(F.when(recent, F.col("total_bookings"))), history_weeks).alias("level")
    )
    week = F.expr("INTERVAL 7 DAYS")
    ahead = level.select(
        "cityname", "state", "level", F.explode(F.sequence(begin, F.lit(end), week)).alias("week_start")
    )
    return ahead.select(
        "week_start",
        "cityname",
        "state",
        F.greatest(F.col("level").cast("double"), F.lit(0.0)).alias("predicted_bookings"),
    )
