"""Values at the edges of what amounts and texts may hold; all rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.dates import view_day
from lodgeflow.functions.money import cents, convert_amount, exact_mean, fractional_amount
from lodgeflow.functions.parsing import strict_bigint, strict_double


def test_means_keep_fractions_of_a_cent_and_large_prices(spark):
    small = spark.createDataFrame([(0.004,), (0.004,), (None,)], "price double")
    assert small.agg(exact_mean(fractional_amount("price"))).first()[0] == pytest.approx(0.004)
    large = spark.createDataFrame([(3e16,)], "price double")
    assert large.agg(exact_mean(fractional_amount("price")), F.sum(cents("price")).cast("double")).first() == (3e16, 3e16)


def test_large_amounts_convert(spark):
    rows = spark.createDataFrame([(2e14,), (10.0,), (None,)], "amount double")
    converted = convert_amount(F.col("amount"), F.lit("1.500000").cast("decimal(18,6)")).cast("double")
    assert [row[0] for row in rows.select(converted).collect()] == [3e14, 15.0, None]


def test_amounts_beyond_the_type_raise(spark):
    with pytest.raises(Exception, match="does not fit"):
        spark.createDataFrame([(1e30,)], "price double").select(cents("price")).collect()


def test_final_newlines_and_second_sixty_do_not_parse(spark):
    numbers = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [tuple(r) for r in numbers.select(strict_bigint(F.col("v")), strict_double(F.col("v"))).collect()] == [
        (None, None),
        (12, 12.0),
    ]
    times = ["2024-01-31 23:59:60", "2024-01-31 23:59:59\n", "2024-01-31 23:59:59"]
    days = spark.createDataFrame([(t,) for t in times], "t string").select(view_day("t").cast("string")).collect()
    assert [row[0] for row in days] == [None, None, "2024-01-31"]
