"""Keyed pseudonyms for user identifiers.

A user id becomes the lower-case hex SHA-256 digest of ``secret + ':' + id``
written in plain decimal.  Equal ids give equal keys in every table hashed with
the same secret, so joins by user keep working while raw ids stay hidden.  The
secret appears in query plans; pass it from a secret store, not from code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_user_hash(c: Column, secret: str) -> Column:
    """Keyed SHA-256 pseudonym of an id; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(secret + ":"), c.cast("string")), 256)
