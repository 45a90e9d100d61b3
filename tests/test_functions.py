import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import bands, dates, display, ratios, replies


def one(spark, expr, value, type_):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first().y


def test_reporting_period_and_export_name(spark):
    cases = {"2024-01-15": "2023-12-01", "2024-03-31": "2024-02-01", "2023-10-15": "2023-09-01"}
    for run, want in cases.items():
        got = one(spark, dates.reporting_period, dt.date.fromisoformat(run), "date")
        assert got == dt.date.fromisoformat(want)
    assert one(spark, dates.export_name, dt.date(2023, 9, 1), "date") == "2023-09-descriptions.csv"
    assert one(spark, dates.export_name, None, "date") is None
    assert one(spark, dates.month_label, dt.date(2023, 9, 1), "date") == "September, 2023"


def test_order_value_bands(spark):
    cases = {"25.00": "25-50", "24.99": "0-25", "1000.00": "1000-1025", "0.00": "0-25", "-0.01": None}
    for v, want in cases.items():
        assert one(spark, bands.band_aov, Decimal(v), "decimal(20,2)") == want, v


def test_conversion_rate_bands(spark):
    cases = {"1.00": "0.50-1.00", "1.01": "1.00-1.50", "0.00": "0.00-0.50", "0.13": "0.00-0.50",
             "250.00": "249.50-250.00", "-1.00": None}
    for v, want in cases.items():
        assert one(spark, bands.band_conversion_rate, Decimal(v), "decimal(10,2)") == want, v


def test_display_rounds_half_to_even_with_separators(spark):
    whole = {"12.50": "12", "13.50": "14", "1234567.50": "1,234,568", "-1234567.50": "-1,234,568", "0.00": "0"}
    for v, want in whole.items():
        assert one(spark, display.format_whole, Decimal(v), "decimal(30,3)") == want, v
    two = {"1.015": "1.02", "0.125": "0.12", "1234.5": "1,234.50"}
    for v, want in two.items():
        assert one(spark, display.format_decimal, Decimal(v), "decimal(30,3)") == want, v
    assert one(spark, display.format_whole, None, "decimal(30,3)") is None


def test_ratios_round_half_away_from_zero_and_guard_divisors(spark):
    df = spark.createDataFrame(
        [(1, 800, "1234.50", 50), (0, 0, "10.00", 0), (None, 5, None, 3), (-1, 800, "-1234.50", 50)],
        "t long, s long, r string, n long",
    ).select(
        ratios.conversion_rate(F.col("t"), F.col("s")).alias("cr"),
        ratios.average_order_value(F.col("r").cast("decimal(28,2)"), F.col("n")).alias("aov"),
    )
    got = [(r.cr, r.aov) for r in df.collect()]
    assert got == [(Decimal("0.13"), Decimal("24.69")), (None, None), (None, None),
                   (Decimal("-0.13"), Decimal("-24.69"))]


def test_reply_text_reads_only_valid_replies(spark):
    # Replies below are made up for the test, including broken ones.
    ok = '{"choices": [{"message": {"content": "Caf\\u00e9, \\"quoted\\"\\n line "}}], "usage": {"total_tokens": 7}}'
    cases = [
        (ok, 'Café, "quoted"\n line ', 7),
        ('{"choices": [], "usage": {"total_tokens": 3}}', None, 3),
        ('{"choices": [{"message": {"content": null}}]}', None, None),
        ('{"choices": [{"message": {"content": ""}}]}', "", None),
        ('{"choices": [{"message": {"content": "cut', None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "r string").select(
        replies.reply_text(F.col("r")).alias("t"), replies.reply_tokens(F.col("r")).alias("n")
    )
    assert [(r.t, r.n) for r in df.collect()] == [(c[1], c[2]) for c in cases]


def test_zone_dependent_values_ignore_the_session_time_zone(spark):
    ts = dt.datetime(2023, 2, 12, 19, 38, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(ts, dt.date(2023, 9, 1))], "t timestamp, p date")
            r = df.select(
                dates.format_in_zone(F.col("t"), "Europe/Berlin", "dd/MM/yyyy HH:mm", zone).alias("berlin"),
                F.unix_micros(dates.month_start_utc(F.col("p"), 2)).alias("late"),
            ).first()
            seen.add((r.berlin, r.late))
        assert seen == {("12/02/2023 20:38", 1698796800 * 10**6)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
