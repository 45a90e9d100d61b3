"""Comparable shops and forecasts against plain Python over the same rows."""

import datetime as dt
import math
from decimal import Decimal
from statistics import median

import pytest

from shoplens.operators.forecast import revenue_forecast
from shoplens.operators.history import monthly_totals
from shoplens.operators.peers import similar_shops
from shoplens.plans import history, monthly
from shoplens.sources.tables import read_facts
from tests.support import data_dir


def nearest_by_comparing_all(rows, count):
    members = [r for r in rows if r.category is not None and min(r.revenue, r.transactions, r.sessions) > 0]
    expected = {}
    for a in members:
        def distance(b):
            return round(math.dist(*[[math.log(x) for x in (float(r.revenue), r.transactions, r.sessions)] for r in (a, b)]), 12)

        others = sorted((distance(b), b.domain) for b in members if b.category == a.category and b.domain != a.domain)
        for n, (far, name) in enumerate(others[:count]):
            expected[a.domain, a.category, n + 1] = (name, pytest.approx(far, abs=1e-9))
    return expected


def found_neighbours(df):
    rows = df.collect()
    found = {(r.domain, r.category, r["rank"]): (r.similar_domain, r.distance) for r in rows}
    assert len(found) == len(rows)
    return found


def test_comparable_shops_across_blocks(spark):
    # Two clusters, twelve shops with the same figures, outliers, and shops that don't count.
    figures = [(1000 + 37 * i % 400, 10 + i % 9, 500 + 13 * i) for i in range(60)] + [(9, 1, 4 + i) for i in range(20)]
    figures += [(1100, 12, 700)] * 12 + [(10**12, 10**9, 10**11), (1, 1, 10**9), (0, 5, 5), (5, -1, 5)]
    rows = [(f"s{i:03}.example", "one", Decimal(r), t, s) for i, (r, t, s) in enumerate(figures)]
    rows += [(d, c, Decimal(5), 5, 5) for d, c in [("s001.example", "two"), ("a.example", "two"), ("only.example", "three"), ("none.example", None)]]
    metrics = spark.createDataFrame(rows, "domain string, category string, revenue decimal(28,2), transactions long, sessions long")
    expected = nearest_by_comparing_all(metrics.collect(), 3)
    assert found_neighbours(similar_shops(metrics, count=3, block=7)) == expected
    assert similar_shops(metrics.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparable_shops_of_a_month(spark, scale):
    expected = nearest_by_comparing_all(monthly.domain_metrics(spark, data_dir(scale)).collect(), 5)
    assert found_neighbours(monthly.similar_shops(spark, data_dir(scale))) == expected


def test_forecasts_beat_the_month_before_and_look_at_no_later_month(spark):
    base = data_dir("sf0.01")
    rows = history.revenue_forecast(spark, base).collect()
    last = max(r.period for r in rows)
    assert len({r.period for r in rows}) == 13 and all(r.actual is None for r in rows if r.period == last)
    assert all(r.expected >= 0 and math.isfinite(r.expected) for r in rows)
    judged = [r for r in rows if r.actual is not None and r.actual > 0]
    assert len(judged) > 500
    ours, naive = (median(abs(float(getattr(r, c)) - float(r.actual)) / float(r.actual) for r in judged) for c in ("expected", "last_revenue"))
    assert ours <= 0.8 * naive

    cut = sorted({r.period for r in rows})[6]
    earlier = revenue_forecast(monthly_totals(read_facts(spark, base).where(f"date < DATE'{cut}'")))
    assert {r.domain: r.expected for r in earlier.collect() if r.period == cut} == {r.domain: r.expected for r in rows if r.period == cut}


def test_forecasts_of_made_up_shops(spark):
    def month(n):
        return dt.date(2020 + n // 12, n % 12 + 1, 1)

    # Each December is at e times the level of the other months.
    december = [("season", month(n), Decimal(272 if n % 12 == 11 else 100)) for n in range(35)]
    rows = december + [("new", month(34), Decimal(7)), ("gone", month(30), Decimal(7)), ("refunds", month(34), Decimal(-7)), (None, month(34), Decimal(1)), ("none", month(34), None)]
    totals = spark.createDataFrame(rows, "domain string, period date, revenue decimal(28,2)")
    coming = {r.domain: (round(r.expected, 6), r.last_revenue, r.actual) for r in revenue_forecast(totals).where(f"period = DATE'{month(35)}'").collect()}
    assert coming == {"season": (round(100 * math.e, 6), 100, None), "new": (round(7 * math.e, 6), 7, None), "refunds": (0, -7, None)}
    assert revenue_forecast(totals.limit(0)).isEmpty()
