from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import benchmarks as B
from shoplens.operators import metrics as M
from tests.example import PERIOD, categories_df, facts_df

EXPECTED_METRICS = {
    ("a.example", "Books"): ("1000.00", 10, 1000, "1.00", "100.00", "both", "100-125", "0.50-1.00"),
    ("b.example", "Books"): ("200.00", 16, 500, "3.20", "12.50", "both", "0-25", "3.00-3.50"),
    ("c.example", "Books"): ("400.00", 16, 1000, "1.60", "25.00", "both", "25-50", "1.50-2.00"),
    ("c.example", "Toys"): ("400.00", 16, 1000, "1.60", "25.00", "both", "25-50", "1.50-2.00"),
    ("d.example", "Books"): ("100.00", 1, 800, "0.13", "100.00", "both", "100-125", "0.00-0.50"),
    ("e.example", None): ("1234.50", 50, 2000, "2.50", "24.69", "right_only", "0-25", "2.00-2.50"),
    ("f.example", None): ("0.00", 3, 100, "3.00", "0.00", "both", "0-25", "2.50-3.00"),
    ("g.example", None): ("0.00", 0, 50, "0.00", "0.00", "right_only", "0-25", "0.00-0.50"),
}

# metric: (high, low, median, p10, p90, leader), as display strings, for Books.
EXPECTED_BOOKS = {
    "revenue": ("1,000", "100", "300", "130", "820", "a.example"),
    "transactions": ("16", "1", "13", "4", "16", "c.example"),
    "sessions": ("1,000", "500", "900", "590", "1,000", "a.example"),
    "conv_rate": ("3.20", "0.13", "1.30", "0.39", "2.72", "b.example"),
    "aov": ("100", "12", "62", "16", "100", "a.example"),
}


def metrics(spark):
    return M.domain_metrics(facts_df(spark), categories_df(spark), PERIOD)


def test_metrics_columns_and_values(spark):
    m = metrics(spark)
    assert m.columns == ["domain", "category", "revenue", "transactions", "sessions", "conv_rate", "aov", "_merge"]
    typed = B.typed_profiles(m).collect()
    got = {
        (r.domain, r.category): (str(r.revenue), r.transactions, r.sessions, str(r.conv_rate), str(r.aov), r._merge,
                                 r.binned_aov, r.binned_conv_rate)
        for r in typed
    }
    assert got == {k: (v[0], v[1], v[2], v[3], v[4], v[5], v[6], v[7]) for k, v in EXPECTED_METRICS.items()}


def test_books_display_statistics_and_leaders(spark):
    prof = B.display_profiles(B.typed_profiles(metrics(spark)))
    assert len(prof.columns) == 40
    row = prof.where("domain = 'a.example' AND category = 'Books'").first()
    for m, (high, low, med, p10, p90, lead) in EXPECTED_BOOKS.items():
        assert row[f"cat_high_{m}"] == high, m
        assert row[f"cat_low_{m}"] == low, m
        assert row[f"cat_median_{m}"] == med, m
        assert row[f"cat_percentile_10_{m}"] == p10, m
        assert row[f"cat_percentile_90_{m}"] == p90, m
        assert row[f"top_cat_{m}_domain"] == lead, m
    assert row["conv_rate"] == Decimal("1.00")


def test_uncategorised_group_has_statistics(spark):
    prof = B.typed_profiles(metrics(spark)).where("category IS NULL").collect()
    assert len(prof) == 3
    assert all(r.cat_high_revenue == Decimal("1234.50") for r in prof)
    assert all(r.top_cat_revenue_domain == "e.example" for r in prof)


def test_one_member_category_statistics_equal_its_values(spark):
    toys = B.typed_profiles(metrics(spark)).where("category = 'Toys'").first()
    for s in ("cat_high", "cat_low", "cat_median", "cat_percentile_10", "cat_percentile_90"):
        assert Decimal(toys[f"{s}_revenue"]) == Decimal("400")


def test_results_do_not_depend_on_input_order(spark):
    from tests.example import CATEGORIES, FACTS

    a = B.typed_profiles(metrics(spark)).collect()
    b = B.typed_profiles(
        M.domain_metrics(facts_df(spark, list(reversed(FACTS))), categories_df(spark, list(reversed(CATEGORIES))),
                         PERIOD).repartition(3)
    ).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_shown_profiles_equal_the_typed_ones_in_display_form(spark):
    for groups in (["category"], ["period", "category"]):
        rows = metrics(spark).withColumn("period", F.to_date(F.lit("2023-09-01")))
        got, want = B.shown_profiles(rows, groups), B.display_profiles(B.typed_profiles(rows, groups))
        assert got.dtypes == want.dtypes
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_a_history_is_stored_by_month_without_another_sort(spark, tmp_path):
    rows = metrics(spark).withColumn("period", F.to_date(F.lit("2023-09-01")))
    rows.write.parquet(str(tmp_path / "rows"))
    plan = B.shown_profiles(spark.read.parquet(str(tmp_path / "rows")), ["period", "category"]).sortWithinPartitions("period")
    assert plan._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
