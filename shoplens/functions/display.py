"""Display strings for figures that a text model may quote.

Values are rounded half to even on their exact decimal value (12.5 -> 12, 13.5 -> 14,
0.125 -> 0.12) and printed with ',' between groups of three digits and a leading '-'
for negatives. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_number(value: Column, places: int) -> Column:
    exact = value.cast("decimal(38,6)")
    return F.format_number(F.bround(exact, places), places)


def format_whole(value: Column) -> Column:
    """Whole-number display: 1234567.5 -> '1,234,568'."""
    return display_number(value, 0)


def format_decimal(value: Column) -> Column:
    """Two-place display: 1.015 -> '1.02', 0.125 -> '0.12'."""
    return display_number(value, 2)
