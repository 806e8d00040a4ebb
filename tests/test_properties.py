"""Properties of the booking fact and the metrics on generated bookings, including odd rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeflow.operators import attributes, curate
from lodgeflow.sources import schemas

day_texts = st.one_of(
    st.dates(dt.date(2023, 1, 1), dt.date(2024, 12, 31)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.sampled_from(["31/02/2024", "5/3/2024", " 05/03/2024", "2024-03-05", "unknown", ""]),
    st.none(),
)
booking = st.tuples(
    st.integers(1, 10**6),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.integers(1, 4)),
    day_texts,
    day_texts,
    day_texts,
    st.one_of(st.none(), st.floats(0, 5000, allow_nan=False).map(lambda v: round(v, 2))),
    st.sampled_from(["USD", " usd ", None]),
    st.sampled_from(["confirmed", "Confirmed", "canceled", None]),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def test_pivot_round_trip(spark):
    wide = spark.createDataFrame(
        [
            (1, 2, 1, 25.5, True, False, "per_month", 900, "gym,pool", "Oakdale", "OR"),
            (2, None, 3, None, None, True, None, None, None, "Ærøskøbing", "WA"),
            (3, -1, None, 0.0, False, None, "weekly", 1150, "", None, None),
        ],
        attributes.PIVOT_SCHEMA,
    )
    back = attributes.pivot_attributes(attributes.unpivot_attributes(wide))
    got = {r.apartment_id: tuple(r) for r in back.collect()}
    assert got == {r.apartment_id: tuple(r) for r in wide.collect()}


def test_pivot_strict_typing(spark):
    # Made-up host entries with values that do not fit their column.
    kv = spark.createDataFrame(
        [(1, "bedrooms", "studio"), (1, "Bedrooms", "2"), (1, "square_feet", "1,150"), (1, "fee", "25.00"),
         (1, "has_photo", "YES"), (1, "pets_allowed", "n/a"), (2, "parking_spots", "2")],
        schemas.ATTRIBUTE_PAIRS,
    )
    got = {r.apartment_id: r for r in attributes.pivot_attributes(kv).collect()}
    assert set(got) == {1, 2}
    assert got[1].bedrooms is None and got[1].square_feet is None and got[1].fee == 25.0
    assert got[1].has_photo is True and got[1].pets_allowed is None
    assert all(v is None for k, v in got[2].asDict().items() if k != "apartment_id")


stay = st.tuples(
    st.integers(1, 3),
    st.dates(dt.date(2023, 12, 1), dt.date(2024, 12, 31)),
    st.integers(1, 70),
)


@SETTINGS
@given(st.integers(1, 12).flatmap(lambda n: st.tuples(st.just(n), st.lists(st.integers(0, 40), max_size=n))))
def test_trailing_median_pads_missing_periods_with_zeros(spark, case):
    import statistics

    from lodgeflow.operators.forecast import _trailing_median

    length, values = case
    df = spark.createDataFrame([(values,)], "v array<bigint>")
    got = df.select(_trailing_median(F.col("v"), length).alias("m")).first().m
    assert got == statistics.median(values + [0] * (length - len(values)))


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.integers(1, 6)), min_size=1, max_size=12),
    st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["a", "b", None])), max_size=12),
)
def test_listing_join_equals_a_plain_left_join(spark, listing_ids, attribute_rows):
    from collections import Counter

    listing_rows = [(i, f"t{n}", None, None, None, None, True, "2024-01-01 00:00:00") for n, i in enumerate(listing_ids)]
    listings_df = spark.createDataFrame(listing_rows, schemas.APARTMENTS)
    attribute_df = spark.createDataFrame(
        [(i, c) + (None,) * (len(schemas.APARTMENT_ATTRIBUTES.fields) - 2) for i, c in attribute_rows],
        schemas.APARTMENT_ATTRIBUTES,
    )
    got = curate.join_listing_attributes(listings_df, attribute_df)
    plain = listings_df.join(attribute_df, on="id", how="left").select(*got.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))
