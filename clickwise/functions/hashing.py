"""Repeatable hashing used for seeded, partition-independent randomness.

``seeded_hash(*parts)`` is the first 15 hex digits of the lowercase MD5 of the
parts joined by ``':'`` (integers in decimal), read as a non-negative 60-bit
integer.  The value depends only on the row's own fields, never on
partitioning or task order, so draws made with it repeat exactly on any
cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 60: dividing a 15-hex-digit hash by it gives a uniform value in [0, 1).
HASH_SPAN = float(2**60)


def _as_text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def hash_text(*parts) -> Column:
    """The ``':'``-joined text that ``seeded_hash`` digests."""
    return F.concat_ws(":", *[_as_text(p) for p in parts])


def seeded_hash(*parts) -> Column:
    """60-bit integer from the MD5 of the ``':'``-joined parts (a bigint column)."""
    digest = F.md5(hash_text(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_uniform(*parts) -> Column:
    """Uniform value in [0, 1) derived from ``seeded_hash``."""
    return seeded_hash(*parts).cast("double") / F.lit(HASH_SPAN)
