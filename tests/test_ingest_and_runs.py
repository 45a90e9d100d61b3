import re

from pyspark.sql import functions as F

from shoplens.plans import narratives, storage

from shoplens.sources.tables import read_facts, read_run_requests
from tests.support import data_dir


def test_ingest_quarantines_and_reruns_idempotently(spark, tmp_path):
    base = data_dir("odd")
    out = str(tmp_path / "ingest")
    first = storage.ingest_facts(spark, base, out_dir=out)
    first_rows = sorted(map(repr, first.collect()))
    n_first = len(first_rows)
    quarantine = spark.read.parquet(out + "/quarantine")
    total = read_facts(spark, base).count()
    assert n_first + quarantine.count() == total
    assert quarantine.where("reason IS NULL").count() == 0
    assert first.where("domain IS NULL OR date IS NULL OR transactions < 0 OR sessions < 0").count() == 0
    n_quarantine = quarantine.count()
    again = storage.ingest_facts(spark, base, out_dir=out)
    assert sorted(map(repr, again.collect())) == first_rows
    assert spark.read.parquet(out + "/quarantine").count() == n_quarantine


def test_stored_facts_are_partitioned_by_month(spark, tmp_path):
    out = str(tmp_path / "ingest")
    storage.ingest_facts(spark, data_dir("sf0.001"), out_dir=out)
    months = spark.read.parquet(out + "/facts").select("month").distinct().count()
    assert months == read_facts(spark, data_dir("sf0.001")).select(F.trunc("date", "month")).distinct().count()


def python_matches(spark, base):
    """Brute force: every request pattern against every distinct domain with Python re."""
    domains = [r.domain for r in read_facts(spark, base).select("domain").distinct().collect() if r.domain is not None]
    out = set()
    for r in read_run_requests(spark, base).collect():
        if r.domain_pattern is None:
            continue
        try:
            rx = re.compile(r.domain_pattern)
        except re.error:
            continue
        out |= {(r.run_id, d) for d in domains if rx.search(d)}
    return out


def test_filter_domains_equals_brute_force(spark):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        got = {(r.run_id, r.domain) for r in narratives.filter_domains(spark, base).collect()}
        assert got == python_matches(spark, base)


def test_trial_profiles_select_pattern_rows_of_their_month(spark):
    base = data_dir("sf0.01")
    rows = narratives.trial_profiles(spark, base).select("run_id", "period", "domain").collect()
    requests = {r.run_id: r for r in read_run_requests(spark, base).collect()}
    assert rows
    for r in rows:
        req = requests[r.run_id]
        assert req.trigger == "trial"
        assert re.search(req.domain_pattern, r.domain)
        want = req.period_override or (req.run_date.replace(day=1) - __import__("datetime").timedelta(days=1)).replace(day=1)
        assert r.period == want


def test_patterns_are_checked_in_the_java_dialect(spark):
    assert not narratives.valid_pattern(spark, "([unclosed")
    assert not narratives.valid_pattern(spark, "(?P<name>x)")
    assert narratives.valid_pattern(spark, r"\p{L}+\.example$")
    assert narratives.valid_pattern(spark, "")
