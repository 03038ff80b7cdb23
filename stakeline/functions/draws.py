"""Deterministic pseudorandom values derived from a hash of the row's key.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def uniform_draw(*key_columns: Column | str) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*key_columns), 12) + 0.5) / float(2**52)


def normal_draw(*key_columns: Column | str) -> Column:
    """Return a standard normal value using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform_draw(*key_columns, lit("radius"))))
    return radius * cos(2 * math.pi * uniform_draw(*key_columns, lit("angle")))
