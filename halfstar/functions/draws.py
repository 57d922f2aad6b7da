"""Seeded, hash-based random values that depend on a row's contents, never on row order or partitioning.

Results are therefore deterministic across task retries and clusters.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

_FRACTION_BITS = 53

# The probability of a Poisson(1) count exceeding this is below the resolution of a uniform sample.
_MAX_POISSON_COUNT = 18


def pair_hash(seed: int) -> Column:
    """Return the lower-case hex MD5 of 'seed:user_id:movie_id'."""
    return md5(concat_ws(":", lit(str(seed)), "user_id", "movie_id"))


def _parse_hex(hex_string: Column, start: int, length: int) -> Column:
    return conv(substring(hex_string, start, length), 16, 10).cast("long")


def pair_hash_sort_keys(seed: int) -> list[Column]:
    """Return integer sort keys that give the same order as ``pair_hash``, breaking ties by user and movie."""
    digest = pair_hash(seed)
    hash_keys = [_parse_hex(digest, start, 15) for start in (1, 16, 31)]
    return [*hash_keys, col("user_id"), col("movie_id")]


def assign_fold(seed: int, num_folds: int) -> Column:
    """Assign a zero-based cross-validation fold: the first eight hex digits of the hash modulo ``num_folds``."""
    return (_parse_hex(pair_hash(seed), 1, 8) % num_folds).cast("int")


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and the key columns."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def uniform_to_poisson(sample: Column) -> Column:
    """Convert a uniform sample to a Poisson(1) count, used as a row's weight in a bootstrap resample."""
    cdf = math.exp(-1)
    count = when(sample < cdf, 0)
    for k in range(1, _MAX_POISSON_COUNT):
        cdf += math.exp(-1) / math.factorial(k)
        count = count.when(sample < cdf, k)
    return count.otherwise(_MAX_POISSON_COUNT)
