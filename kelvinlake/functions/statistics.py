"""Column helpers for outlier-robust statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
SIGMA_PER_MAD = 1.4826

# Lower bound on a sensor's spread, in degrees, to avoid division by zero for stuck sensors.
MIN_SIGMA = 0.05


def clip(value: Column, bound: Column | float) -> Column:
    """Clip ``value`` to ``[-bound, bound]``, preserving nulls."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def median_of_sorted(sorted_array: Column | str) -> Column:
    """Return the median of a sorted array: its middle value, or the mean of the middle two."""
    n = F.size(sorted_array)
    lower, upper = (F.get(sorted_array, F.shiftright(index, 1)) for index in (n - 1, n))
    return lower / 2 + upper / 2


def robust_sigma(mad: Column) -> Column:
    """Estimate the standard deviation from the MAD, with a lower bound of ``MIN_SIGMA``."""
    return F.greatest(mad * SIGMA_PER_MAD, F.lit(MIN_SIGMA))
