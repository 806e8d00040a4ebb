"""Column functions for the marketplace's date and time texts.

Booking and listing days arrive as day-first text (``dd/MM/yyyy``).  A text
counts as a day only when it has exactly that shape and names a real calendar
date; everything else (``5/3/2024``, `` 05/03/2024``, ``31/02/2024``, ISO text,
``unknown``) becomes NULL.  Every function here is a built-in Spark expression,
so it stays inside whole-stage code generation and does not depend on the
session's ANSI or time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Day-first pattern of every day text in the source tables.
DAY_FIRST_PATTERN = "dd/MM/yyyy"
# Two-digit day, two-digit month, four-digit year and nothing else.
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Viewing times: 'yyyy-MM-dd HH:mm:ss', or 'T' for the space with an optional
# fraction of seconds.
VIEW_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ ][0-9]{2}:[0-9]{2}:[0-5][0-9]|T[0-9]{2}:[0-9]{2}:[0-5][0-9]([.][0-9]+)?)\z"
# Listing modification stamps: 'yyyy-MM-dd HH:mm:ss'.
STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


# A time of day behind a day, and the two ways a day may be written before it.
TIME_OF_DAY = r" ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
LOOSE_DAY_FIRST_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
ISO_DAY_SHAPE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: str | Column) -> Column:
    """Day-first text to a date; NULL unless the text is exactly a real ``dd/MM/yyyy`` day."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_SHAPE), F.try_to_date(c, DAY_FIRST_PATTERN))


def parse_any_day(c: str | Column) -> Column:
    """A day in any of the forms that hosts and loads write: day first with or without leading zeros, or ISO.

    Outer spaces and a time of day are dropped.  What is left must name a real
    day in full; anything else is NULL.
    """
    text = F.regexp_replace(F.trim(_col(c)), TIME_OF_DAY, "")

    def named(shape: str, year: int, month: int, day: int) -> Column:
        parts = [F.lpad(F.regexp_extract(text, shape, at), size, "0") for at, size in ((year, 4), (month, 2), (day, 2))]
        return F.when(text.rlike(shape), F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd"))

    return F.coalesce(named(LOOSE_DAY_FIRST_SHAPE, 3, 2, 1), named(ISO_DAY_SHAPE, 1, 2, 3))


def parse_day_first_dates(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Parse the named day-first text columns in place; columns already typed as dates pass through."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.col(c) if types.get(c) == "date" else parse_day_first(c) for c in cols}
    )


def to_day(c: str | Column, dtype: str) -> Column:
    """A date column from either a date or a day-first text column."""
    c = _col(c)
    return c.cast(DateType()) if dtype == "date" else parse_day_first(c)


def ordered_stay(checkin: Column, checkout: Column) -> tuple[Column, Column]:
    """Earlier and later of two stay dates; with one NULL, both take the other."""
    return F.least(checkin, checkout), F.greatest(checkin, checkout)


def stay_nights(first: Column, last: Column) -> Column:
    """Nights between two ordered dates: 0 with one date, NULL with none, never negative."""
    return F.datediff(last, first).cast("int")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def calendar_parts(day: Column) -> dict[str, Column]:
    """Calendar year, calendar month and ISO-8601 week of a date, each taken independently."""
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "week": F.weekofyear(day).cast("int"),
    }


def days_in_month(day: Column) -> Column:
    """Number of days (28 to 31) in the month of ``day``."""
    return F.dayofmonth(F.last_day(day)).cast("int")


def parse_view_time(c: str | Column) -> Column:
    """Viewing time text to a zone-free timestamp, cut to microseconds.

    NULL when the text has another shape or is not a real time.
    """
    c = _col(c)
    ok = c.rlike(VIEW_TIME_SHAPE)
    date_part = F.substring(c, 1, 10)
    time_part = F.substring(c, 12, 8)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.substring(date_part, 1, 4).cast("int"),
            F.substring(date_part, 6, 2).cast("int"),
            F.substring(date_part, 9, 2).cast("int"),
            F.substring(time_part, 1, 2).cast("int"),
            F.substring(time_part, 4, 2).cast("int"),
            F.substring(c, 18, 9).cast("decimal(8,6)"),
        ),
    )


def view_day(c: str | Column) -> Column:
    """Calendar day of a viewing time as written, with no time-zone shift."""
    return F.to_date(parse_view_time(c))


def stamp_order_key(c: str | Column) -> Column:
    """Sort key for ``yyyy-MM-dd HH:mm:ss`` stamps.

    Well-formed stamps that name a real time sort by time (their text order is
    their time order) and above every other stamp; the rest sort among
    themselves as text.
    """
    c = _col(c)
    real = (
        c.rlike(STAMP_SHAPE)
        & F.try_make_timestamp_ntz(
            F.substring(c, 1, 4).cast("int"),
            F.substring(c, 6, 2).cast("int"),
            F.substring(c, 9, 2).cast("int"),
            F.substring(c, 12, 2).cast("int"),
            F.substring(c, 15, 2).cast("int"),
            F.substring(c, 18, 2).cast("decimal(8,6)"),
        ).isNotNull()
    )
    return F.struct(F.coalesce(real, F.lit(False)).alias("real"), c.alias("text"))
