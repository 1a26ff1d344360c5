"""Deterministic hash-based randomness that depends on row values, not on row order or task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and column values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def hash_bucket(count: Column | int, *columns: Column | str) -> Column:
    """Hash the column values to a deterministic bucket from 0 to ``count - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def count_chunks(size: Column, chunk_size: Column | int) -> Column:
    """Return the number of chunks of at most ``chunk_size`` needed to hold ``size``, with a minimum of one."""
    return F.greatest(F.ceil(size / chunk_size), F.lit(1)).cast("int")
