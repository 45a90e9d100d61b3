import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators.market import market_report, revenue_shifts
from shoplens.plans import expected_sql as X
from shoplens.plans import history
from shoplens.sources import schemas
from shoplens.streaming.jobs import overdue_deliveries
from tests.support import assert_same_rows, data_dir, duck_rows, spark_rows


def month(n):
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def series(spark, *shops):
    rows = [(name, month(n), None if v is None else Decimal(v)) for name, values in shops for n, v in enumerate(values)]
    return spark.createDataFrame(rows, "domain string, period date, revenue decimal(28,2)")


def test_lasting_shifts_are_found_and_peaks_are_not(spark):
    flat = [10] * 20
    peak = [*flat[:9], 100_000, *flat[:10]]
    up = [*flat[:8], *[25] * 12]
    both = [*[10] * 8, *[30] * 8, *[10] * 8]
    gap = [*[10] * 7, None, *[30] * 8]
    slow = [*[10] * 6, 15, 19, 22, 30, 40, 50, *[50] * 6]
    totals = series(spark, ("flat", flat), ("peak", peak), ("up", up), ("both", both), ("gap", gap), ("slow", slow), (None, up), ("zero", [*[0] * 6, *[9] * 6]))
    found = sorted((r["domain"], r["period"], r["before"], r["after"]) for r in revenue_shifts(totals).collect())
    assert found == [
        ("both", month(6), 10, 30), ("both", month(14), 30, 10), ("slow", month(8), 10, 45), ("up", month(6), 10, 25),
    ]
    assert {r["domain"] for r in revenue_shifts(totals, 3).collect()} == {"both", "slow"}
    assert revenue_shifts(totals.limit(0)).isEmpty()


def test_a_shop_counts_once_in_each_group(spark):
    totals = spark.createDataFrame(
        [("a", month(0), Decimal(10), 1, 5), ("a", month(1), Decimal(20), 2, None), ("b", month(0), None, 4, 8), (None, month(0), Decimal(1), 1, 1)],
        "domain string, period date, revenue decimal(28,2), transactions long, sessions long",
    )
    listings = [("a", "Toys", "US"), ("a", "Toys", "US"), ("a", "Toys", "UK"), ("a", "null", "US"), ("a", "", "US"), ("b", None, "DE"), ("c", "Toys", "US")]
    report = market_report(totals, spark.createDataFrame(listings, "domain string, category string, country string"))
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in report.collect()}
    assert len(rows) == report.count()
    assert rows["month", month(0), False, False, None, None] == (3, 11, 6, 14)
    assert rows["year", month(0), False, False, None, None] == (3, 31, 8, 14)
    assert rows["quarter", month(0), False, True, None, "Toys"] == (1, 30, 3, 5)
    assert rows["month", month(1), True, False, "US", None] == (1, 20, 2, 0)
    assert rows["month", month(0), True, True, "US", None] == (1, 10, 1, 5)
    assert rows["month", month(0), True, False, None, None] == (1, 1, 1, 1)
    assert rows["month", month(0), True, False, "DE", None] == (1, 0, 4, 8)


def test_shops_are_shuffled_once_for_the_report(spark):
    totals = spark.createDataFrame([("a", month(0), Decimal(1), 1, 1)], "domain string, period date, revenue decimal(28,2), transactions long, sessions long")
    report = market_report(totals, spark.createDataFrame([("a", "Toys", "US")], "domain string, category string, country string"))
    shuffles = report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(domain#")
    assert shuffles == 2, "one for the shops and one for their listings"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (history.market_report, X.MARKET_REPORT_SQL), (history.revenue_shifts, X.REVENUE_SHIFTS_SQL), (overdue_deliveries, X.OVERDUE_DELIVERIES_SQL),
])
def test_reports_match_sql(spark, scale, job, sql):
    cols, rows = spark_rows(job(spark, data_dir(scale)))
    expected_cols, expected = duck_rows(data_dir(scale), sql)
    assert cols == expected_cols
    assert_same_rows(rows, expected)


def test_alerts_are_raised_completed_and_withdrawn_once(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")

    def notice(period, at):
        row = ("k", period, dt.datetime.fromisoformat(at + "+00:00"), "ObjectCreated:Put", 1, "s")
        spark.createDataFrame([row], schemas.DELIVERIES).coalesce(1).write.mode("append").parquet(f"{base}/fact_deliveries.parquet")

    def alerts():
        found = overdue_deliveries(spark, base, out_dir=out, restarts=1)
        return {r["period"]: r["arrived_at"] and r["arrived_at"].isoformat() for r in found.collect()}

    def news():
        return sorted((r["batch"], r["period"], r["change"]) for r in spark.read.parquet(f"{out}/news").collect())

    notice(month(0), "2020-02-03T00:00:00")
    notice(None, "2020-04-15T00:00:00")
    assert alerts() == {month(1): None, month(2): None}
    notice(month(1), "2020-04-16T00:00:00")
    assert alerts() == {month(1): "2020-04-16T00:00:00", month(2): None}
    notice(month(2), "2020-04-14T23:59:59")
    notice(month(0), "2020-04-20T00:00:00")
    assert alerts() == {month(1): "2020-04-16T00:00:00"}
    assert [x[1:] for x in news()] == [(month(1), "raised"), (month(2), "raised"), (month(1), "arrived"), (month(2), "withdrawn")]
