"""Logarithmic bucketing, for histograms whose size does not grow with the table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log1p, signum

BANDS_PER_LOG_UNIT = 128


def value_band(value: Column | str) -> Column:
    """Return the value's log-scale band index. Bands are under 1% wide and non-decreasing in the value.

    The logarithm of a double stays below 710, so there are at most 182,000 bands for any
    data, and about 2,000 for realistic personal balances.
    """
    return floor(signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)
