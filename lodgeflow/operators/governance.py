"""Privacy and access operators applied before data leaves the warehouse.

``pseudonymize_users`` hides user identity behind a keyed hash that keeps
joins by user working.  ``filter_rows_by_role`` makes role-scoped extracts
from a ``(role, value)`` policy table: ``*`` grants every row, otherwise a row
is visible when its column equals one of the role's values; a role with no
policy row sees nothing.  It shapes extracts and is not an access boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.privacy import keyed_user_hash
from lodgeflow.functions.sizing import broadcast_if_small

ALL_ROWS = "*"


def pseudonymize_users(
    df: DataFrame, secret: str, column: str = "user_id", renamed: str = "user_key"
) -> DataFrame:
    """Replace ``column`` in place by its keyed hash, named ``renamed``; NULL stays NULL."""
    return df.select(
        *[
            keyed_user_hash(F.col(c), secret).alias(renamed) if c == column else F.col(c)
            for c in df.columns
        ]
    )


def filter_rows_by_role(df: DataFrame, policy: DataFrame, role: str, on: str = "state") -> DataFrame:
    """Rows of ``df`` that ``role`` may see under ``policy(role, value)``; deny by default.

    A ``*`` grant returns ``df`` as it is.  Otherwise the role's values are
    matched by an equi semi join, which keeps rows unchanged and repeats
    repeated; the grants (one row per granted value) are broadcast when their
    size is within the broadcast bound and shuffled otherwise.
    """
    grants = policy.where(F.col("role") == role).select(F.col("value").alias("_grant")).distinct()
    if grants.where(F.col("_grant") == ALL_ROWS).limit(1).count() > 0:
        return df
    return df.join(broadcast_if_small(grants), df[on] == F.col("_grant"), "left_semi")


# Reference statements in DuckDB's dialect.

PSEUDONYMIZE_BOOKINGS_SQL = """
SELECT booking_id,
       CASE WHEN user_id IS NULL THEN NULL ELSE sha256('test-secret' || ':' || CAST(user_id AS VARCHAR)) END AS user_key,
       apartment_id, booking_date, checkin_date, checkout_date, total_price, currency, booking_status
FROM bookings
"""

PSEUDONYMIZE_VIEWINGS_SQL = """
SELECT CASE WHEN user_id IS NULL THEN NULL ELSE sha256('test-secret' || ':' || CAST(user_id AS VARCHAR)) END AS user_key,
       apartment_id, viewed_at, is_wishlisted, call_to_action
FROM user_viewing
"""

FILTER_ROWS_BY_ROLE_SQL = """
WITH d AS (
    SELECT a.*, t.* EXCLUDE (id) FROM apartments a LEFT JOIN apartment_attributes t ON a.id = t.id
), g AS (SELECT DISTINCT value FROM access_policy WHERE role = 'analyst')
SELECT d.id, d.title, d.source, d.price, d.currency,
       CASE WHEN regexp_full_match(d.listing_created_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(d.listing_created_on, '%d/%m/%Y') AS DATE) END AS listing_created_on,
       d.is_active, d.last_modified_timestamp, d.category, d.body, d.amenities, d.bathrooms, d.bedrooms,
       d.fee, d.has_photo, d.pets_allowed, d.price_display, d.price_type, d.square_feet, d.address,
       d.cityname, d.state, d.latitude, d.longitude,
       CAST(year(CAST(try_strptime(CASE WHEN regexp_full_match(d.listing_created_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN d.listing_created_on END, '%d/%m/%Y') AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(try_strptime(CASE WHEN regexp_full_match(d.listing_created_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN d.listing_created_on END, '%d/%m/%Y') AS DATE)) AS INTEGER) AS month,
       CAST(weekofyear(CAST(try_strptime(CASE WHEN regexp_full_match(d.listing_created_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN d.listing_created_on END, '%d/%m/%Y') AS DATE)) AS INTEGER) AS week
FROM d
WHERE EXISTS (SELECT 1 FROM g WHERE g.value = '*') OR d.state IN (SELECT value FROM g)
"""
