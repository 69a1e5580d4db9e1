"""Column expressions that check a temperature against a sensor's accepted range.

Spark orders NaN above every number, so a NaN reading counts as too high. A null limit produces a
null flag, so filtering on it drops the row.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSOLUTE_ZERO = -273.15


def is_finite(column: str = "temperature") -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def is_above_max_temp(margin: float = 0) -> Column:
    """Check whether ``temperature`` is strictly above ``max_accept_temp`` plus a margin."""
    return F.col("temperature") > F.col("max_accept_temp") + margin


def is_below_min_temp(margin: float = 0) -> Column:
    """Check whether ``temperature`` is strictly below ``min_accept_temp`` minus a margin."""
    return F.col("temperature") < F.col("min_accept_temp") - margin


def normal_limits(
    mean_col: str, sigma_col: str, tail_prob: float = 0.01
) -> dict[str, Column]:
    """Return normal quantiles ``low_limit`` and ``high_limit``, with ``tail_prob`` in each tail."""
    half_width = F.col(sigma_col) * NormalDist().inv_cdf(1 - tail_prob)
    return {
        "low_limit": F.col(mean_col) - half_width,
        "high_limit": F.col(mean_col) + half_width,
    }
