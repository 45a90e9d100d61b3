import datetime as dt
from decimal import Decimal

from shoplens.operators.benchmarks import shown_profiles
from shoplens.plans.narratives import PROMPT_FIELDS, outdated_descriptions, prompt_features
from shoplens.sources.tables import read_facts
from tests.support import data_dir, duck_rows


def test_outdated_texts_match_one_run_at_a_time(spark, tmp_path):
    """Each run's prompts are computed on their own, from a copy of the facts as they stood."""
    base = data_dir("sf0.001")
    found = [r.asDict() for r in outdated_descriptions(spark, base).collect()]
    assert len(found) == len({(r["period"], r["domain"], r["category"]) for r in found})
    requested = dict(duck_rows(base, "SELECT run_id, requested_at FROM run_requests")[1])
    runs = sorted({(r["period"], r["run_id"]) for r in found if r["run_id"] in requested})
    changed = {(r["period"], r["run_id"]) for r in found if r["state"] in ("changed", "new")}
    chosen = [*[x for x in runs if x in changed][:2], runs[0]]
    categories = spark.read.parquet(f"{base}/domain_categories.parquet")
    for n, (period, run) in enumerate(chosen):
        now = {(r["domain"], r["category"]): r for r in prompt_features(spark, base, period.isoformat()).collect()}
        folder = tmp_path / str(n)
        moment = requested[run]
        known = read_facts(spark, base).where(f"date = DATE'{period}' AND loaded_at <= TIMESTAMP'{moment}'")
        known.write.parquet(f"{folder}/domain_facts.parquet")
        categories.write.parquet(f"{folder}/domain_categories.parquet")
        then = {(r["domain"], r["category"]): r for r in prompt_features(spark, str(folder), period.isoformat()).collect()}
        for row in (r for r in found if (r["period"], r["run_id"]) == (period, run)):
            key = row["domain"], row["category"]
            if key not in now:
                expected = "gone", None
            elif key not in then:
                expected = "new", None
            else:
                differ = sum(now[key][f] != then[key][f] for f in PROMPT_FIELDS)
                expected = "changed" if differ else "same", differ
            assert (row["state"], row["changed_fields"]) == expected


def test_texts_of_unlisted_runs_are_unknown(spark, tmp_path):
    base = data_dir("sf0.001")
    for name in ("domain_facts", "domain_categories", "generation_log", "run_requests"):
        rows = spark.read.parquet(f"{base}/{name}.parquet")
        (rows.limit(0) if name == "run_requests" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {(r["state"], r["changed_fields"]) for r in outdated_descriptions(spark, str(tmp_path)).collect()} == {("unknown", None)}


def test_profiles_of_some_shops_use_the_statistics_of_all(spark):
    rows = [(dt.date(2023, 9, 1), d, c, Decimal(r), 1, 2, Decimal(50), Decimal(r), "both") for d, c, r in (("a", "x", 10), ("b", "x", 30), ("c", None, 5), ("d", None, 7))]
    columns = "period date, domain string, category string, revenue decimal(28,2), transactions long, sessions long, conv_rate decimal(10,2), aov decimal(20,2), _merge string"
    history = spark.createDataFrame(rows, columns)
    some = "domain IN ('a', 'c')"
    found = shown_profiles(history, ["period", "category"], history.where(some)).collect()
    assert {r.domain: r.top_cat_revenue_domain for r in found} == {"a": "b", "c": "d"}
    assert sorted(map(repr, found)) == sorted(map(repr, shown_profiles(history, ["period", "category"]).where(some).collect()))
