"""Special functions and deterministic random sampling.

Random values are derived by hashing a row's columns. Unlike ``rand``, they do not depend on
partitioning, so task retries and reordered inputs produce the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName, as_column

_STIRLING_SHIFT = 7


def log_gamma(x: ColumnOrName) -> Column:
    """Compute the log-gamma function for positive ``x``, to about nine decimal places."""
    x = as_column(x)
    z = x + _STIRLING_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    stirling = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - F.log(math.prod(x + i for i in range(_STIRLING_SHIFT)))


def uniform_draw(seed: int, *key_columns: ColumnOrName) -> Column:
    """Return a uniform value in the open interval (0, 1), determined by the seed and keys."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 12) + 0.5
    ) / 2.0**52
