"""Column functions for money, currency codes and rates.

Money is summed and converted in decimal so results do not depend on the order
in which Spark adds partial sums; it is turned into double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.sizing import broadcast_if_small

# Exact types of amounts: summed to the cent for revenue, and with fractions of a cent for means.
CENTS = "decimal(28,2)"
FRACTIONS = "decimal(28,6)"
# Working type for an amount read as its shortest decimal text before a rate is applied.
AMOUNT = "decimal(22,8)"


def clean_currency(c: str | Column) -> Column:
    """Currency code with leading and trailing spaces removed and letters upper-cased; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def cents(c: str | Column) -> Column:
    """An amount as an exact decimal to the cent; an error if it is too large for one."""
    return _fitting(c, CENTS)


def fractional_amount(c: str | Column) -> Column:
    """An amount as an exact decimal with six places; an error if it is too large for one."""
    return _fitting(c, FRACTIONS)


def _fitting(c: str | Column, kind: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    exact = c.try_cast(kind)
    lost = c.isNotNull() & exact.isNull() & ~F.isnan(c.cast("double"))
    return F.when(lost, F.raise_error(F.concat(F.lit(f"amount does not fit {kind}: "), c.cast("string")))).otherwise(exact)


def exact_amount(c: Column) -> Column:
    """A double amount read as its shortest decimal text."""
    return c.try_cast(AMOUNT)


def convert_amount(amount: Column, rate: Column) -> Column:
    """``amount * rate`` rounded half away from zero to cents, as a decimal.

    The product is exact unless the amount is too large for the working type;
    then it is computed in double, whose rounding such amounts carry anyway.
    """
    return F.coalesce(
        F.round(exact_amount(amount) * rate, 2).cast(CENTS),
        F.round(amount.cast("double") * rate.cast("double"), 2).try_cast(CENTS),
    )


def with_rate(df: DataFrame, rates: DataFrame, currency_col: str, rate_col: str = "_rate") -> DataFrame:
    """Attach each row's rate from ``rates(currency, rate)``, matched on the cleaned code.

    The rates table has one row per currency code, so it is normally a few
    hundred rows and is broadcast; a rates table above the broadcast bound is
    joined by shuffling both sides instead.
    """
    lookup = rates.select(F.col("currency").alias("_rate_code"), F.col("rate").alias(rate_col))
    return df.join(
        broadcast_if_small(lookup), clean_currency(df[currency_col]) == F.col("_rate_code"), "left"
    ).drop("_rate_code")


def safe_percentage(num: Column, den: Column) -> Column:
    """``num * 100 / den`` as double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def exact_mean(amount: Column, weight: Column | None = None) -> Column:
    """Aggregate: mean of a decimal amount, summed exactly and divided once as double; NULL when none.

    With a ``weight``, a whole number, each amount counts that many times.
    """
    if weight is None:
        return F.try_divide(F.sum(amount).cast("double"), F.count(amount).cast("double"))
    counted = F.sum(F.when(amount.isNotNull(), weight))
    return F.try_divide(F.sum(amount * weight).cast("double"), counted.cast("double"))
