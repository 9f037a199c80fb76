"""NaN handling and repeatable hash sampling as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the first eight hex digits of an MD5 digest read as an unsigned number
# lie in [0, 2^32).
_HASH_RANGE = 4294967296


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_number(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL.

    Spark lets NaN reach ``avg`` and ``max`` (NaN sorts above every number),
    so single-column statistics clean their input with this first and then
    rely on the aggregates skipping NULL.
    """
    x = _col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def is_present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x)


def keyed_fraction(key: str | Column, seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on the key and the seed.

    It is the first eight hex digits of ``md5('<seed>:<key>')`` read as an
    unsigned 32-bit number and divided by 2^32. Rows sharing a key always get
    the same number, whatever the partitioning or row order, so a split or
    sample built on it is repeatable and never separates copies of a key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket / F.lit(float(_HASH_RANGE))


def keyed_bucket(key: str | Column, seed: int) -> Column:
    """The unsigned 32-bit number behind :func:`keyed_fraction`."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_below(key: str | Column, seed: int, fraction: float) -> Column:
    """True for keys whose hash bucket lies below ``fraction * 2^32``."""
    return keyed_bucket(key, seed) < F.lit(fraction * _HASH_RANGE)


def row_fraction(cols: list[str], seed: int) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of whole row contents.

    Used to split tables without a key. Exact copies of a row land on the
    same side, so duplicates never leak between training and test rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_HASH_RANGE)) / F.lit(float(_HASH_RANGE))
