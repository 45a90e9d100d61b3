"""Fixed-width value bands with text labels.

Bands stand in for a shop's exact conversion rate and order value in the prompts.
They are computed on the exact (unrounded for display) values and have no upper
limit, so every non-negative value gets a band whatever the month's maximum is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_aov(aov: Column, width: int = 25) -> Column:
    """Left-closed band of whole-number edges: 25.00 -> '25-50', 24.99 -> '0-25'.

    NULL for a negative or missing value.
    """
    lo = (F.floor(aov / F.lit(width)) * width).cast("long")
    return F.when(aov >= 0, F.format_string("%d-%d", lo, lo + F.lit(width)))


def band_conversion_rate(rate: Column, width: float = 0.5) -> Column:
    """Right-closed band with 2-place edges: 1.00 -> '0.50-1.00', 1.01 -> '1.00-1.50'.

    Zero falls in the first band. NULL for a negative or missing value. The step
    count is taken on the exact decimal, and the edges are multiples of the width,
    which print exactly at two places.
    """
    steps = F.ceil(rate / F.lit(width).cast("decimal(10,4)"))
    lo_steps = F.greatest(steps - 1, F.lit(0)).cast("double")
    lo = lo_steps * F.lit(float(width))
    return F.when(rate >= 0, F.format_string("%.2f-%.2f", lo, lo + F.lit(float(width))))
