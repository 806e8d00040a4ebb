"""Strict text-to-type conversions for key/value attribute values.

Attribute values are free text typed by hosts; a value becomes a number or a
flag only when its whole text has the expected shape, otherwise NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and digits only.
INTEGER_SHAPE = r"^-?[0-9]+\z"
# Optional minus sign, digits, and an optional decimal point followed by digits.
DECIMAL_SHAPE = r"^-?[0-9]+([.][0-9]+)?\z"
# Flag words, compared ignoring case.
TRUE_WORDS = ("true", "yes", "1")
FALSE_WORDS = ("false", "no", "0")


def strict_bigint(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("bigint"))


def strict_double(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def strict_boolean(c: Column) -> Column:
    v = F.lower(c)
    return F.when(v.isin(*TRUE_WORDS), F.lit(True)).when(v.isin(*FALSE_WORDS), F.lit(False))


