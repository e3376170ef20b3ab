"""Which values of a skewed distribution are frequent enough to be treated apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_frequent(counts: DataFrame, column: str, limit: int) -> int:
    """The least power of two that at most ``limit`` rows of ``counts`` reach in ``column``.

    Counts are grouped by their binary digits, so only 63 rows at most reach the driver.
    """
    digits = counts.groupBy(F.length(F.bin(column)).alias("digits")).count().collect()
    number, least = 0, 63
    for row in sorted(digits, reverse=True):
        number += row["count"]
        if number > limit:
            break
        least = row["digits"]
    return 1 << least - 1
