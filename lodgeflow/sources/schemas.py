"""Declared schemas of every table the marketplace warehouse reads or writes.

Schemas are applied by name at each layer boundary (see ``conform_to_schema``),
so a source that drifts fails loudly instead of loading mismatched columns.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(decimal\((\d+),(\d+)\)|\w+)(\s+not null)?\s*(,|$)")


def ddl(text: str) -> StructType:
    """A schema from ``name type[ not null], ...`` text using simple column types and decimals."""
    fields, pos = [], 0
    while pos < len(text):
        m = _FIELD.match(text, pos)
        if not m:
            raise ValueError(f"cannot read column list at: {text[pos:]!r}")
        name, kind, precision, scale, not_null = m.group(1), m.group(2), m.group(3), m.group(4), m.group(5)
        data_type = DecimalType(int(precision), int(scale)) if precision else _SIMPLE[kind]
        fields.append(StructField(name, data_type, nullable=not not_null))
        pos = m.end()
    return StructType(fields)


# Operational source tables, as the load jobs receive them.
APARTMENTS = ddl(
    "id bigint, title string, source string, price double, currency string, "
    "listing_created_on string, is_active boolean, last_modified_timestamp string"
)
ATTRIBUTE_COLUMNS_DDL = (
    "category string, body string, amenities string, bathrooms bigint, bedrooms bigint, "
    "fee double, has_photo boolean, pets_allowed boolean, price_display string, "
    "price_type string, square_feet bigint, address string, cityname string, state string, "
    "latitude double, longitude double"
)
APARTMENT_ATTRIBUTES = ddl("id bigint, " + ATTRIBUTE_COLUMNS_DDL)
ATTRIBUTE_PAIRS = ddl(
    "apartment_id bigint, attribute_key string, attribute_value string"
)
BOOKINGS = ddl(
    "booking_id bigint, user_id bigint, apartment_id bigint, booking_date string, "
    "checkin_date string, checkout_date string, total_price double, currency string, "
    "booking_status string"
)
USER_VIEWING = ddl(
    "user_id bigint, apartment_id bigint, viewed_at string, is_wishlisted boolean, "
    "call_to_action string"
)
# Viewings as the operational database holds them, with typed times.
OPERATIONAL_VIEWING = ddl(
    "user_id bigint, apartment_id bigint, viewed_at timestamp_ntz, is_wishlisted boolean, "
    "call_to_action string"
)
LISTING_SUBMISSIONS = ddl(
    "submission_ref string, title string, source string, price double, currency string, "
    "listing_created_on string, submitted_at timestamp"
)
CURRENCY_RATES = ddl("currency string, rate decimal(18,6)")
ACCESS_POLICY = ddl("role string, value string")

SOURCES: dict[str, StructType] = {
    "apartments": APARTMENTS,
    "apartment_attributes": APARTMENT_ATTRIBUTES,
    "attribute_pairs": ATTRIBUTE_PAIRS,
    "bookings": BOOKINGS,
    "user_viewing": USER_VIEWING,
    "listing_submissions": LISTING_SUBMISSIONS,
    "currency_rates": CURRENCY_RATES,
    "access_policy": ACCESS_POLICY,
}

# Raw layer: the four operational tables copied unchanged, under their raw names.
RAW_TABLES: dict[str, str] = {
    "raw_apartments": "apartments",
    "raw_apartment_attr": "apartment_attributes",
    "raw_bookings": "bookings",
    "raw_user_viewing": "user_viewing",
}

# Curated star schema.
FACT_BOOKINGS = ddl(
    "booking_id bigint, user_id bigint, apartment_id bigint, booking_date string, "
    "checkin_date date, checkout_date date, booking_duration int, total_price double, "
    "currency string, booking_status string"
)
DIM_USERS = USER_VIEWING
LISTING_HISTORY = ddl(
    "id bigint, valid_from string, valid_to string, is_current boolean, title string, source string, "
    "price double, currency string, listing_created_on string, is_active boolean"
)
LISTING_JOINED = ddl(
    "id bigint, title string, source string, price double, currency string, "
    "listing_created_on string, is_active boolean, last_modified_timestamp string, "
    + ATTRIBUTE_COLUMNS_DDL
)
DIM_APARTMENTS = ddl(
    "id bigint, title string, source string, price double, currency string, "
    "listing_created_on date, is_active boolean, last_modified_timestamp string, "
    + ATTRIBUTE_COLUMNS_DDL
    + ", year int, month int, week int"
)
CURATED: dict[str, StructType] = {
    "fact_bookings": FACT_BOOKINGS,
    "dim_users": DIM_USERS,
    "dim_apartments": DIM_APARTMENTS,
}

# Metric tables.
AVG_LISTING_PRICE_WEEKLY = ddl(
    "year int, month int, week int, avg_price double"
)
OCCUPANCY_RATE_MONTHLY = ddl(
    "year int, month int, apartment_id bigint, booked_nights int, "
    "total_available_nights int, occupancy_rate double"
)
REPEAT_CUSTOMER_RATE = ddl(
    "booking_date date not null, total_users int, repeat_customers int, "
    "repeat_customer_rate double"
)
TOTAL_BOOKINGS_PER_USER_WEEKLY = ddl(
    "week_start date, user_id bigint, total_bookings bigint"
)
AVG_BOOKING_DURATION_MONTHLY = ddl(
    "year int, month int, avg_booking_duration double"
)
MOST_POPULAR_LOCATIONS_WEEKLY = ddl(
    "week_start date, cityname string, state string, total_bookings bigint, rank int"
)
TOP_PERFORMING_LISTINGS_WEEKLY = ddl(
    "week_start date, apartment_id bigint, total_revenue double, rank int"
)
METRICS: dict[str, StructType] = {
    "avg_listing_price_weekly": AVG_LISTING_PRICE_WEEKLY,
    "occupancy_rate_monthly": OCCUPANCY_RATE_MONTHLY,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE,
    "total_bookings_per_user_weekly": TOTAL_BOOKINGS_PER_USER_WEEKLY,
    "avg_booking_duration_monthly": AVG_BOOKING_DURATION_MONTHLY,
    "most_popular_locations_weekly": MOST_POPULAR_LOCATIONS_WEEKLY,
    "top_performing_listings_weekly": TOP_PERFORMING_LISTINGS_WEEKLY,
}

# Row-count reports written by the load jobs.
ROW_COUNTS = ddl("table_name string, row_count bigint")
