"""Exact ratio columns: conversion rate and average order value.

Both ratios are rounded half away from zero to two places on the exact quotient.
The quotient is formed in whole hundredths with integer arithmetic on wide decimals,
so no intermediate rounding (and no binary float) can move a value across a .xx5
edge, and a zero or missing divisor gives NULL instead of failing the query. A ratio
too large for its column fails the query instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_half_away_quotient(numerator: Column, denominator: Column) -> Column:
    """Nearest whole number to numerator / denominator, ties away from zero.

    Both inputs are whole numbers (any integral or scale-0 decimal column). Returns a
    decimal(38,0); NULL when either side is NULL or the denominator is 0.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    twice = F.nullif(F.abs(d) * 2, F.lit(0)).cast(_WIDE)
    raised = (F.abs(n) * 2 + F.abs(d)).cast(_WIDE)
    # Without its remainder the dividend is a multiple of the divisor, so the division is exact.
    magnitude = ((raised - raised % twice).cast(_WIDE) / twice).cast(_WIDE)
    sign = F.signum(n) * F.signum(d)
    return (magnitude * sign.cast("decimal(1,0)")).cast(_WIDE)


def conversion_rate(transactions: Column, sessions: Column) -> Column:
    """100 x transactions / sessions in percent, decimal(10,2); NULL for no visits."""
    hundredths = round_half_away_quotient(transactions.cast(_WIDE) * 10000, sessions)
    return (hundredths / F.lit(100)).cast("decimal(10,2)")


def average_order_value(revenue: Column, transactions: Column) -> Column:
    """revenue / transactions, decimal(20,2); NULL for no orders or no revenue."""
    cents = (revenue * 100).cast(_WIDE)
    hundredths = round_half_away_quotient(cents, transactions)
    return (hundredths / F.lit(100)).cast("decimal(20,2)")
