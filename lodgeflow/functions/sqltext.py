"""SQL text fragments for the DuckDB reference statements that tests compare queries against.

They restate the library's column rules (day parsing, stay ordering) in
DuckDB's dialect, so each reference statement can be read on its own.
"""

from __future__ import annotations


def day(expr: str) -> str:
    """DuckDB: day-first text to DATE, NULL unless exactly a real ``dd/MM/yyyy`` day."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END)"
    )


def monday(expr: str) -> str:
    """DuckDB: the Monday on or before a DATE."""
    return f"CAST(date_trunc('week', {expr}) AS DATE)"


def view_time(expr: str) -> str:
    """DuckDB: viewing time text to TIMESTAMP, NULL unless a real time in one of its two forms."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        f"( [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]|T[0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]([.][0-9]+)?)') "
        f"THEN try_cast(replace({expr}, 'T', ' ') AS TIMESTAMP) END)"
    )


# The booking fact restated: ordered stay dates and nights.
FACT_BOOKINGS_CTE = f"""
fact_bookings AS (
    SELECT booking_id, user_id, apartment_id, booking_date,
           least(ci, co) AS checkin_date,
           greatest(ci, co) AS checkout_date,
           CAST(date_diff('day', least(ci, co), greatest(ci, co)) AS INTEGER) AS booking_duration,
           total_price, currency, booking_status
    FROM (SELECT *, {day('checkin_date')} AS ci, {day('checkout_date')} AS co FROM bookings) b
)"""

# The listing dimension restated: left join, parsed creation day, calendar parts.
DIM_APARTMENTS_CTE = f"""
dim_apartments AS (
    SELECT a.id, a.title, a.source, a.price, a.currency,
           {day('a.listing_created_on')} AS listing_created_on,
           a.is_active, a.last_modified_timestamp,
           t.category, t.body, t.amenities, t.bathrooms, t.bedrooms, t.fee, t.has_photo,
           t.pets_allowed, t.price_display, t.price_type, t.square_feet, t.address,
           t.cityname, t.state, t.latitude, t.longitude,
           CAST(year({day('a.listing_created_on')}) AS INTEGER) AS year,
           CAST(month({day('a.listing_created_on')}) AS INTEGER) AS month,
           CAST(weekofyear({day('a.listing_created_on')}) AS INTEGER) AS week
    FROM apartments a LEFT JOIN apartment_attributes t ON a.id = t.id
)"""
