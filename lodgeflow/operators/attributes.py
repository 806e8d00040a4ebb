"""Key/value listing attributes to and from the typed wide layout.

The operational store keeps attributes as ``(apartment_id, attribute_key,
attribute_value)`` rows; the warehouse needs one typed column per attribute.
The pivot names its output columns up front, so Spark plans it as a single
grouped aggregation with no pass to discover keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from lodgeflow.functions.dates import calendar_parts, parse_day_first_dates
from lodgeflow.functions.parsing import strict_bigint, strict_boolean, strict_double
from lodgeflow.functions.sqltext import day
from lodgeflow.sources import schemas
from lodgeflow.sources.schemas import ddl

# Typed wide attribute columns that key/value rows can fill, in output order.
PIVOT_SCHEMA = ddl(
    "apartment_id bigint, bathrooms bigint, bedrooms bigint, fee double, has_photo boolean, "
    "pets_allowed boolean, price_type string, square_feet bigint, amenities string, "
    "cityname string, state string"
)


# Every attribute column of the listing dimension.
DIMENSION_ATTRIBUTES = StructType(
    [StructField("apartment_id", LongType()), *(f for f in schemas.APARTMENT_ATTRIBUTES.fields if f.name != "id")]
)


def _typed(c, data_type):
    if isinstance(data_type, LongType):
        return strict_bigint(c)
    if isinstance(data_type, DoubleType):
        return strict_double(c)
    if isinstance(data_type, BooleanType):
        return strict_boolean(c)
    if isinstance(data_type, StringType):
        return c
    raise TypeError(f"no text conversion to {data_type}")


def pivot_attributes(
    kv: DataFrame,
    schema: StructType = PIVOT_SCHEMA,
    key_col: str = "attribute_key",
    value_col: str = "attribute_value",
    id_col: str = "apartment_id",
) -> DataFrame:
    """One typed wide row per listing id; keys match column names exactly, unknown keys are ignored."""
    fields = [f for f in schema.fields if f.name != id_col]
    names = [f.name for f in fields]
    wide = kv.groupBy(id_col).pivot(key_col, names).agg(F.max(value_col))
    return wide.select(
        F.col(id_col),
        *[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in fields],
    )


def build_dim_apartments_from_pairs(apartments: DataFrame, kv: DataFrame) -> DataFrame:
    """The listing dimension where attributes exist only as key/value rows: one row per listing row.

    The pivot leaves one wide row per listing, which meets every version and
    copy of the listing.  The wide rows are rebalanced, so adaptive execution
    can split a listing id that holds a large share of the listing rows.
    """
    wide = pivot_attributes(kv, DIMENSION_ATTRIBUTES).hint("rebalance")
    joined = apartments.join(wide, apartments["id"] == wide["apartment_id"], "left").select(*schemas.LISTING_JOINED.fieldNames())
    dated = parse_day_first_dates(joined, ["listing_created_on"])
    return dated.withColumns(calendar_parts(F.col("listing_created_on")))


def unpivot_attributes(
    wide: DataFrame,
    id_col: str = "apartment_id",
    key_col: str = "attribute_key",
    value_col: str = "attribute_value",
) -> DataFrame:
    """Typed wide rows back to text key/value rows, one per non-NULL value."""
    cols = [c for c in wide.columns if c != id_col]
    as_text = wide.select(id_col, *[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot([id_col], cols, key_col, value_col).where(F.col(value_col).isNotNull())


# Reference statement in DuckDB's dialect.

PIVOT_ATTRIBUTES_SQL = """
WITH p AS (
    SELECT apartment_id,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'bathrooms') AS bathrooms,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'bedrooms') AS bedrooms,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'fee') AS fee,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'has_photo') AS has_photo,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'pets_allowed') AS pets_allowed,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'price_type') AS price_type,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'square_feet') AS square_feet,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'amenities') AS amenities,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'cityname') AS cityname,
           MAX(attribute_value) FILTER (WHERE attribute_key = 'state') AS state
    FROM attribute_pairs GROUP BY apartment_id
)
SELECT apartment_id,
       CASE WHEN regexp_full_match(bathrooms, '-?[0-9]+') THEN TRY_CAST(bathrooms AS BIGINT) END AS bathrooms,
       CASE WHEN regexp_full_match(bedrooms, '-?[0-9]+') THEN TRY_CAST(bedrooms AS BIGINT) END AS bedrooms,
       CASE WHEN regexp_full_match(fee, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(fee AS DOUBLE) END AS fee,
       CASE WHEN lower(has_photo) IN ('true', 'yes', '1') THEN TRUE
            WHEN lower(has_photo) IN ('false', 'no', '0') THEN FALSE END AS has_photo,
       CASE WHEN lower(pets_allowed) IN ('true', 'yes', '1') THEN TRUE
            WHEN lower(pets_allowed) IN ('false', 'no', '0') THEN FALSE END AS pets_allowed,
       price_type,
       CASE WHEN regexp_full_match(square_feet, '-?[0-9]+') THEN TRY_CAST(square_feet AS BIGINT) END AS square_feet,
       amenities, cityname, state
FROM p
"""


def _attribute_sql(name: str, data_type) -> str:
    value = f"MAX(attribute_value) FILTER (WHERE attribute_key = '{name}')"
    if isinstance(data_type, LongType):
        return f"CASE WHEN regexp_full_match({value}, '-?[0-9]+') THEN TRY_CAST({value} AS BIGINT) END AS {name}"
    if isinstance(data_type, DoubleType):
        return f"CASE WHEN regexp_full_match({value}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({value} AS DOUBLE) END AS {name}"
    if isinstance(data_type, BooleanType):
        return (
            f"CASE WHEN lower({value}) IN ('true', 'yes', '1') THEN TRUE "
            f"WHEN lower({value}) IN ('false', 'no', '0') THEN FALSE END AS {name}"
        )
    return f"{value} AS {name}"


BUILD_DIM_APARTMENTS_FROM_PAIRS_SQL = f"""
WITH wide AS (
    SELECT apartment_id, {', '.join(_attribute_sql(f.name, f.dataType) for f in DIMENSION_ATTRIBUTES.fields[1:])}
    FROM attribute_pairs GROUP BY apartment_id
)
SELECT a.* REPLACE ({day('a.listing_created_on')} AS listing_created_on), w.* EXCLUDE (apartment_id),
       CAST(year({day('a.listing_created_on')}) AS INTEGER) AS year,
       CAST(month({day('a.listing_created_on')}) AS INTEGER) AS month,
       CAST(weekofyear({day('a.listing_created_on')}) AS INTEGER) AS week
FROM apartments a LEFT JOIN wide w ON a.id = w.apartment_id
"""
