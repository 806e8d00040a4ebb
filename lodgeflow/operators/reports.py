"""Monthly and weekly reports over bookings: places, calls to action, and cancellations.

Bookings are summed per listing or per user and day before they meet another
table, so neither a busy listing nor a busy account fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import parse_day_first, parse_view_time, week_start
from lodgeflow.functions.money import convert_amount, safe_percentage, with_rate
from lodgeflow.functions.sqltext import day, monday, view_time
from lodgeflow.operators.curate import build_fact_bookings, filter_confirmed_bookings


def _year_and_month(date: str) -> list[Column]:
    return [F.year(date).cast("int").alias("year"), F.month(date).cast("int").alias("month")]


def _revenue() -> Column:
    return F.sum(convert_amount(F.col("total_price"), F.col("_rate"))).alias("revenue")


def cancellation_rate_weekly(bookings: DataFrame) -> DataFrame:
    """Share of each listing's bookings of a week that were cancelled, in percent.

    Every row with a booking day and a listing counts, repeats included; both
    spellings of cancelled do, in any case.
    """
    canceled = F.lower(F.trim("booking_status")).isin("canceled", "cancelled")
    return (
        bookings.select(week_start(parse_day_first("booking_date")).alias("week_start"), "apartment_id", canceled.alias("canceled"))
        .where("week_start IS NOT NULL AND apartment_id IS NOT NULL")
        .groupBy("week_start", "apartment_id")
        .agg(F.count(F.lit(1)).alias("total_bookings"), F.count_if("canceled").alias("canceled_bookings"))
        .withColumn("cancellation_rate", safe_percentage(F.col("canceled_bookings"), F.col("total_bookings")))
    )


def listing_places(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """``id``, ``level``, ``state`` and ``cityname`` of every state and every city that a listing is placed in, once each.

    Names are compared without outer spaces and case.  A city needs its state.
    """
    state, city = F.upper(F.trim("state")), F.upper(F.trim("cityname"))
    no_city = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("state").alias("level"), state.alias("state"), no_city.alias("cityname")),
        F.struct(F.lit("city").alias("level"), state.alias("state"), city.alias("cityname")),
    )
    return (
        attributes.where(F.col("state").isNotNull())
        .select("id", F.inline(levels))
        .where("level = 'state' OR cityname IS NOT NULL")
        .distinct()
        .join(apartments.select("id").distinct(), "id", "left_semi")
    )


def location_report_monthly(bookings: DataFrame, places: DataFrame, rates: DataFrame) -> DataFrame:
    """Confirmed stays, nights and revenue in US dollars by month of check-in: per city, per state and over all.

    ``places`` comes from ``listing_places``.  A stay counts once in every row it
    belongs to, and in the total whether or not its listing has a place.
    Repeated booking rows count once.  Revenue is NULL where no price converts.
    """
    fact = build_fact_bookings(filter_confirmed_bookings(bookings).distinct()).where("checkin_date IS NOT NULL")
    sales = (
        with_rate(fact, rates, "currency")
        .groupBy(*_year_and_month("checkin_date"), "apartment_id")
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("booking_duration").alias("booked_nights"), _revenue())
    )
    placed = sales.join(places.withColumnRenamed("id", "apartment_id"), "apartment_id")
    everywhere = sales.withColumn("level", F.lit("all"))
    report = (
        placed.unionByName(everywhere, allowMissingColumns=True)
        .groupBy("year", "month", "level", "state", "cityname")
        .agg(*[F.sum(name).alias(name) for name in ("stays", "booked_nights", "revenue")])
    )
    revenue = F.col("revenue").cast("double")
    return report.select(
        "year", "month", "level", "state", "cityname", "stays", "booked_nights",
        revenue.alias("revenue_usd"),
        F.try_divide(revenue, F.col("booked_nights").cast("double")).alias("revenue_per_night_usd"),
    )


def bookings_by_call_to_action_monthly(bookings: DataFrame, views: DataFrame, rates: DataFrame) -> DataFrame:
    """Confirmed bookings and their revenue in US dollars by the call to action that the user met last.

    That is the one of the user's latest view, of any listing, up to the end of
    the booking day; views without a call to action are passed over.  Of views at
    the same time the first in byte order counts.  Bookings without such a view
    have NULL.  Both tables are reduced to one row per user and day, which one
    window puts in order, so views are never joined with bookings.
    """
    seen = parse_view_time("viewed_at")
    action = F.translate(F.lower(F.trim("call_to_action")), " ", "_")
    second = F.hour("time") * 3600 + F.minute("time") * 60 + F.extract(F.lit("SECOND"), F.col("time"))
    met = (
        views.select("user_id", seen.alias("time"), action.alias("call_to_action"))
        .where("user_id IS NOT NULL AND time IS NOT NULL AND call_to_action != ''")
        .groupBy("user_id", F.to_date("time").alias("day"))
        .agg(F.min(F.struct((-second).alias("latest"), "call_to_action"))["call_to_action"].alias("call_to_action"))
    )
    made = (
        with_rate(filter_confirmed_bookings(bookings).distinct(), rates, "currency")
        .withColumn("day", parse_day_first("booking_date"))
        .where("day IS NOT NULL")
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("bookings"), _revenue())
    )
    so_far = Window.partitionBy("user_id").orderBy("day", F.col("bookings").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        made.unionByName(met, allowMissingColumns=True)
        .withColumn("call_to_action", F.last("call_to_action", ignorenulls=True).over(so_far))
        .where("bookings IS NOT NULL")
        .groupBy(*_year_and_month("day"), "call_to_action")
        .agg(F.sum("bookings").alias("confirmed_bookings"), F.sum("revenue").cast("double").alias("revenue_usd"))
    )


# Reference statements in DuckDB's dialect.

CANCELLATION_RATE_WEEKLY_SQL = f"""
SELECT {monday(day('booking_date'))} AS week_start, apartment_id, COUNT(*) AS total_bookings,
       COUNT(*) FILTER (WHERE lower(trim(booking_status)) IN ('canceled', 'cancelled')) AS canceled_bookings,
       CAST(COUNT(*) FILTER (WHERE lower(trim(booking_status)) IN ('canceled', 'cancelled')) AS DOUBLE)
         * 100 / COUNT(*) AS cancellation_rate
FROM bookings WHERE apartment_id IS NOT NULL AND {day('booking_date')} IS NOT NULL
GROUP BY 1, 2
"""

LOCATION_REPORT_MONTHLY_SQL = f"""
WITH stays AS (
    SELECT row_number() OVER () AS stay, b.apartment_id, least(b.ci, b.co) AS checkin_date,
           abs(b.co - b.ci) AS nights, round(CAST(b.total_price AS DECIMAL(18,2)) * r.rate, 2) AS amount
    FROM (SELECT DISTINCT *, coalesce({day('checkin_date')}, {day('checkout_date')}) AS ci,
                 coalesce({day('checkout_date')}, {day('checkin_date')}) AS co FROM bookings) b
    LEFT JOIN currency_rates r ON upper(trim(b.currency)) = r.currency
    WHERE b.booking_status = 'confirmed' AND b.ci IS NOT NULL
), placed AS (
    SELECT DISTINCT s.stay, upper(trim(t.state)) AS state, upper(trim(t.cityname)) AS cityname
    FROM stays s JOIN apartments a ON a.id = s.apartment_id JOIN apartment_attributes t ON t.id = a.id
    WHERE t.state IS NOT NULL
), belongs AS (
    SELECT stay, 'city' AS level, state, cityname FROM placed WHERE cityname IS NOT NULL
    UNION ALL SELECT DISTINCT stay, 'state', state, NULL FROM placed
    UNION ALL SELECT stay, 'all', NULL, NULL FROM stays
)
SELECT CAST(year(checkin_date) AS INTEGER) AS year, CAST(month(checkin_date) AS INTEGER) AS month,
       level, state, cityname, COUNT(*) AS stays, CAST(SUM(nights) AS BIGINT) AS booked_nights,
       CAST(SUM(amount) AS DOUBLE) AS revenue_usd,
       CAST(SUM(amount) AS DOUBLE) / NULLIF(SUM(nights), 0) AS revenue_per_night_usd
FROM belongs JOIN stays USING (stay) GROUP BY 1, 2, 3, 4, 5
"""

BOOKINGS_BY_CALL_TO_ACTION_MONTHLY_SQL = f"""
WITH met AS (
    SELECT user_id, {view_time('viewed_at')} AS seen,
           MIN(replace(lower(trim(call_to_action)), ' ', '_')) AS call_to_action
    FROM user_viewing WHERE trim(call_to_action) <> '' AND {view_time('viewed_at')} IS NOT NULL
    GROUP BY 1, 2
), made AS (
    SELECT b.*, round(CAST(b.total_price AS DECIMAL(18,2)) * r.rate, 2) AS amount
    FROM (SELECT DISTINCT *, {day('booking_date')} AS booked FROM bookings) b
    LEFT JOIN currency_rates r ON upper(trim(b.currency)) = r.currency
    WHERE b.booking_status = 'confirmed' AND b.booked IS NOT NULL
)
SELECT CAST(year(b.booked) AS INTEGER) AS year, CAST(month(b.booked) AS INTEGER) AS month, m.call_to_action,
       COUNT(*) AS confirmed_bookings, CAST(SUM(b.amount) AS DOUBLE) AS revenue_usd
FROM made b ASOF LEFT JOIN met m ON b.user_id = m.user_id AND CAST(b.booked + 1 AS TIMESTAMP) > m.seen
GROUP BY 1, 2, 3
"""
