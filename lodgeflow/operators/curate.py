"""Curated star schema: the booking fact and the listing and user dimensions.

Each function is a pure ``DataFrame -> DataFrame`` step that composes with
``df.transform``.  None of them shuffles except the listing join, an equi-join
that Spark plans by size (broadcast when the attribute side is small at run
time, sort-merge with skew splitting otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.dates import calendar_parts, ordered_stay, stay_nights, to_day
from lodgeflow.functions.sqltext import DIM_APARTMENTS_CTE, FACT_BOOKINGS_CTE, day
from lodgeflow.sources import schemas

FACT_COLUMNS = [f.name for f in schemas.FACT_BOOKINGS.fields]
LISTING_COLUMNS = [f.name for f in schemas.APARTMENTS.fields]
ATTRIBUTE_COLUMNS = [f.name for f in schemas.APARTMENT_ATTRIBUTES.fields if f.name != "id"]
VIEWING_COLUMNS = [f.name for f in schemas.USER_VIEWING.fields]
CONFIRMED = "confirmed"


def _stay_dates(bookings: DataFrame):
    types = dict(bookings.dtypes)
    entered_in = to_day("checkin_date", types["checkin_date"])
    entered_out = to_day("checkout_date", types["checkout_date"])
    return entered_in, entered_out


def curate_bookings(bookings: DataFrame) -> DataFrame:
    """Stay dates parsed but kept in the order entered, plus nights from the ordered dates."""
    entered_in, entered_out = _stay_dates(bookings)
    first, last = ordered_stay(entered_in, entered_out)
    return bookings.select(
        "booking_id",
        "user_id",
        "apartment_id",
        "booking_date",
        entered_in.alias("checkin_date"),
        entered_out.alias("checkout_date"),
        stay_nights(first, last).alias("booking_duration"),
        "total_price",
        "currency",
        "booking_status",
    )


def build_fact_bookings(bookings: DataFrame) -> DataFrame:
    """The booking fact: stay dates parsed and put in order, with the length of stay in nights.

    Any stored duration is ignored and recomputed; swapping a row's two stay
    dates does not change its output.
    """
    entered_in, entered_out = _stay_dates(bookings)
    first, last = ordered_stay(entered_in, entered_out)
    return bookings.select(
        "booking_id",
        "user_id",
        "apartment_id",
        "booking_date",
        first.alias("checkin_date"),
        last.alias("checkout_date"),
        stay_nights(first, last).alias("booking_duration"),
        "total_price",
        "currency",
        "booking_status",
    )


def filter_confirmed_bookings(fact: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``confirmed``; other spellings and NULL are dropped."""
    return fact.where(F.col("booking_status") == CONFIRMED)


def build_dim_users(user_viewing: DataFrame) -> DataFrame:
    """The user-engagement dimension: one row per viewing, unchanged and not deduplicated."""
    return user_viewing.select(*VIEWING_COLUMNS)


def join_listing_attributes(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every listing row with each of its wide attribute rows (or one row of NULLs).

    Attribute rows for unknown listings vanish; a listing with two attribute
    rows appears twice.

    The left join is planned as an inner join against the attribute rows plus
    one all-NULL row for each listing id that has none.  Adaptive execution
    can split a skewed key on either side of an inner join, but only the
    preserved side of a left join, so a listing id holding a large share of
    the attribute rows still spreads its pairs over many tasks.  The ids
    without attributes come from one aggregation over both id columns, which
    collapses repeated ids map-side; the full listing and attribute rows are
    each shuffled once, as in a plain left join.
    """
    keyed = apartments.where(F.col("id").isNotNull())
    no_attributes = [F.lit(None).cast(attributes.schema[c].dataType).alias(c) for c in ATTRIBUTE_COLUMNS]
    ids = keyed.select("id", F.lit(False).alias("_attributed")).unionByName(
        attributes.select("id", F.lit(True).alias("_attributed"))
    )
    bare_ids = ids.groupBy("id").agg(F.max("_attributed").alias("_attributed")).where(~F.col("_attributed"))
    right = attributes.select("id", *ATTRIBUTE_COLUMNS).unionByName(bare_ids.select("id", *no_attributes))
    matched = keyed.join(right, on="id", how="inner").select(*LISTING_COLUMNS, *ATTRIBUTE_COLUMNS)
    unkeyed = apartments.where(F.col("id").isNull()).select(*LISTING_COLUMNS, *no_attributes)
    return matched.unionByName(unkeyed)


def build_dim_apartments(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """The listing dimension: joined listings with the creation day parsed and its calendar year, month and ISO week."""
    joined = join_listing_attributes(apartments, attributes)
    created = to_day("listing_created_on", dict(joined.dtypes)["listing_created_on"])
    return joined.withColumn("listing_created_on", created).withColumns(
        calendar_parts(F.col("listing_created_on"))
    )


def weigh_listings(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """Listing rows with their calendar parts and ``dimension_rows``, how often each is in the listing dimension.

    A listing row is in the dimension once for each of its attribute rows, or
    once without any.  Metrics that need no attribute column weight by that
    number, so no listing is paired with its attribute rows.
    """
    rows = attributes.groupBy("id").agg(F.count(F.lit(1)).alias("dimension_rows")).hint("rebalance")
    created = to_day("listing_created_on", dict(apartments.dtypes)["listing_created_on"])
    return (
        apartments.join(rows, on="id", how="left")
        .withColumns({"dimension_rows": F.coalesce("dimension_rows", F.lit(1)), "listing_created_on": created})
        .withColumns(calendar_parts(F.col("listing_created_on")))
    )


def listing_locations(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """The distinct locations (``id``, ``cityname``, ``state``) that the listing dimension holds."""
    places = attributes.select("id", "cityname", "state").distinct()
    return places.join(apartments.select("id"), on="id", how="left_semi")


def filter_active_listings(dim: DataFrame) -> DataFrame:
    """Listing rows whose active flag is true; false and NULL are dropped."""
    return dim.where(F.col("is_active"))


# Reference statements in DuckDB's dialect over the source tables.

BUILD_FACT_BOOKINGS_SQL = f"WITH {FACT_BOOKINGS_CTE.strip()}\nSELECT * FROM fact_bookings"

CURATE_BOOKINGS_SQL = f"""
SELECT booking_id, user_id, apartment_id, booking_date, ci AS checkin_date, co AS checkout_date,
       CAST(abs(date_diff('day', least(ci, co), greatest(ci, co))) AS INTEGER) AS booking_duration,
       total_price, currency, booking_status
FROM (SELECT *, {day('checkin_date')} AS ci, {day('checkout_date')} AS co FROM bookings) b
"""

FILTER_CONFIRMED_BOOKINGS_SQL = (
    f"WITH {FACT_BOOKINGS_CTE.strip()}\nSELECT * FROM fact_bookings WHERE booking_status = 'confirmed'"
)

BUILD_DIM_USERS_SQL = "SELECT user_id, apartment_id, viewed_at, is_wishlisted, call_to_action FROM user_viewing"

JOIN_LISTING_ATTRIBUTES_SQL = """
SELECT a.id, a.title, a.source, a.price, a.currency, a.listing_created_on, a.is_active,
       a.last_modified_timestamp, t.category, t.body, t.amenities, t.bathrooms, t.bedrooms, t.fee,
       t.has_photo, t.pets_allowed, t.price_display, t.price_type, t.square_feet, t.address,
       t.cityname, t.state, t.latitude, t.longitude
FROM apartments a LEFT JOIN apartment_attributes t ON a.id = t.id
"""

BUILD_DIM_APARTMENTS_SQL = f"WITH {DIM_APARTMENTS_CTE.strip()}\nSELECT * FROM dim_apartments"

FILTER_ACTIVE_LISTINGS_SQL = (
    f"WITH {DIM_APARTMENTS_CTE.strip()}\nSELECT * FROM dim_apartments WHERE is_active = TRUE"
)
