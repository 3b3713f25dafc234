"""Deterministic random sampling based only on a seed, a salt and the row key.

Unlike ``rand`` and ``randn``, the results are stable across repartitioning and task retries.
Samples for different salts or keys are independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from [0, 1)."""
    hash_value = F.xxhash64(F.xxhash64(F.lit(f"{seed}/{salt}")), *key_cols)
    return F.shiftrightunsigned(hash_value, 64 - MANTISSA_BITS) * 2.0**-MANTISSA_BITS


def uniform_int(
    bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Sample an integer uniformly from 0 to ``bound - 1``, inclusive."""
    return F.floor(uniform(seed, salt, *key_cols) * bound)


def standard_normal(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(1.0 - uniform(seed, f"{salt}/radius", *key_cols)))
    return radius * F.cos(math.tau * uniform(seed, f"{salt}/angle", *key_cols))
