"""Column expressions against exact Python decimal arithmetic on generated values.

Each property draws a batch of values with hypothesis and evaluates the whole batch
in one Spark query, so the check stays fast.
"""

from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from shoplens.functions import bands, display, ratios

cents = st.integers(min_value=-10**12, max_value=10**12).map(lambda c: Decimal(c) / 100)
counts = st.integers(min_value=0, max_value=10**9)


def half_away(q: Decimal, places: str) -> Decimal:
    return q.quantize(Decimal(places), rounding=ROUND_HALF_UP)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(cents, counts, counts).filter(lambda x: x[1] < 999_999 * max(1, x[2])), min_size=1, max_size=60))
def test_ratios_match_exact_rounding(spark, rows):
    df = spark.createDataFrame([(str(r), t, s) for r, t, s in rows], "r string, t long, s long")
    got = df.select(
        ratios.conversion_rate(F.col("t"), F.col("s")).alias("cr"),
        ratios.average_order_value(F.col("r").cast("decimal(28,2)"), F.col("t")).alias("aov"),
    ).collect()
    for (r, t, s), g in zip(rows, got):
        want_cr = half_away(Decimal(100 * t) / Decimal(s), "0.01") if s else None
        want_aov = half_away(r / Decimal(t), "0.01") if t else None
        assert g.cr == want_cr, (t, s)
        assert g.aov == want_aov, (r, t)


def test_a_ratio_too_large_for_its_column_is_an_error(spark):
    df = spark.createDataFrame([(10**6, 1)], "t long, s long")
    with pytest.raises(ArithmeticException, match="100000000"):
        df.select(ratios.conversion_rate(F.col("t"), F.col("s"))).collect()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9).map(lambda c: Decimal(c) / 100), min_size=1,
                max_size=60))
def test_bands_hold_their_values(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "v string").select(F.col("v").cast("decimal(20,2)").alias("v"))
    got = df.select(bands.band_aov(F.col("v")).alias("a"), bands.band_conversion_rate(F.col("v")).alias("c")).collect()
    for v, g in zip(values, got):
        if v < 0:
            assert g.a is None and g.c is None
            continue
        lo = (v / 25).to_integral_value(rounding=ROUND_FLOOR) * 25
        assert g.a == f"{lo}-{lo + 25}"
        steps = (v * 2).to_integral_value(rounding=ROUND_CEILING)
        clo = max(steps - 1, 0) * Decimal("0.5")
        assert g.c == f"{clo:.2f}-{clo + Decimal('0.5'):.2f}"
        a_lo, a_hi = (Decimal(x) for x in g.a.split("-"))
        assert a_lo <= v < a_hi
        c_lo, c_hi = (Decimal(x) for x in g.c.split("-"))
        assert (c_lo < v <= c_hi) or (v == 0 and c_lo == 0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-10**15, max_value=10**15).map(lambda c: Decimal(c) / 1000), min_size=1,
                max_size=60))
def test_display_rounds_half_to_even(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "v string").select(
        F.col("v").cast("decimal(30,3)").alias("v"))
    got = df.select(display.format_whole(F.col("v")).alias("w"), display.format_decimal(F.col("v")).alias("d")).collect()
    for v, g in zip(values, got):
        # A value that rounds to zero is shown without a sign.
        whole = v.quantize(Decimal("1"), rounding=ROUND_HALF_EVEN) + 0
        two = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) + 0
        assert g.w == f"{whole:,}"
        assert g.d == f"{two:,}"
