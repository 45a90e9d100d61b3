"""The Spark jobs against plain SQL statements run in DuckDB over the same tables."""

import pytest

from shoplens.plans import expected_sql as X
from shoplens.plans import history, monthly, results
from tests.support import assert_same_rows, data_dir, duck_rows, spark_rows

PERIOD = "2023-09-01"

JOBS = {
    "domain_metrics": (monthly.domain_metrics, X.DOMAIN_METRICS_SQL),
    "typed_profiles": (monthly.typed_profiles, X.TYPED_PROFILES_SQL),
    "domain_profiles": (monthly.domain_profiles, X.DOMAIN_PROFILES_SQL),
    "category_benchmarks": (monthly.category_benchmarks, X.CATEGORY_BENCHMARKS_SQL),
    "order_by_revenue": (monthly.order_by_revenue, X.ORDER_BY_REVENUE_SQL),
    "country_benchmarks": (monthly.country_benchmarks, X.COUNTRY_BENCHMARKS_SQL),
    "latest_descriptions": (results.latest_descriptions, X.LATEST_DESCRIPTIONS_SQL),
    "generation_failures": (results.generation_failures, X.GENERATION_FAILURES_SQL),
    "run_summary": (results.run_summary, X.RUN_SUMMARY_SQL),
    "monthly_growth": (history.monthly_growth, X.MONTHLY_GROWTH_SQL),
    "fact_anomalies": (history.fact_anomalies, X.FACT_ANOMALIES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, scale, name):
    job, sql = JOBS[name]
    base = data_dir(scale)
    cols, rows = spark_rows(job(spark, base))
    ecols, erows = duck_rows(base, X.with_period(sql, PERIOD))
    assert cols == ecols
    assert_same_rows(rows, erows)


def test_export_order_is_revenue_then_domain(spark):
    rows = monthly.order_by_revenue(spark, data_dir("odd")).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.revenue, r.domain is not None, r.domain or "", r.category is not None, r.category or "") for r in rows]
    assert keys == sorted(keys)


def test_backfill_month_equals_single_month(spark, tmp_path):
    base = data_dir("sf0.001")
    back = history.backfill_profiles(spark, base, out_dir=str(tmp_path / "profiles"))
    month = back.where(f"period = DATE'{PERIOD}'").drop("period")
    single = monthly.domain_profiles(spark, base)
    assert month.columns == single.columns
    assert sorted(map(repr, month.collect())) == sorted(map(repr, single.collect()))


def test_approximate_percentiles_within_rank_bound(spark):
    base = data_dir("sf0.01")
    approx = {r.category: r for r in monthly.approx_category_percentiles(spark, base).collect()}
    m = monthly.domain_metrics(spark, base).collect()
    for cat, r in approx.items():
        for metric in ("revenue", "conv_rate", "aov"):
            vals = sorted(float(x[metric]) for x in m if x.category == cat)
            n = len(vals)
            for p, name in ((0.1, "p10"), (0.5, "median"), (0.9, "p90")):
                v = r[f"{name}_{metric}"]
                ranks = [i + 1 for i, x in enumerate(vals) if x == v]
                assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_approximate_distinct_shops_within_five_percent(spark):
    base = data_dir("sf0.01")
    approx = {(r.period, r.category): r.domains for r in history.approx_distinct_domains(spark, base).collect()}
    _, exact = duck_rows(base, "WITH " + X.HISTORY_CTE + """
        SELECT period, category, COUNT(DISTINCT domain) FROM history GROUP BY period, category""")
    assert len(exact) == len(approx)
    for period, category, n in exact:
        assert abs(approx[(period, category)] - n) <= 0.05 * n
