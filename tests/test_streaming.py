from shoplens.plans import history
from shoplens.streaming import jobs
from tests.support import data_dir


def test_dedupe_restart_emits_no_sequencer_twice(spark, tmp_path):
    base = data_dir("odd")
    out = jobs.dedupe_deliveries(spark, base, out_dir=str(tmp_path / "n"), restarts=2)
    raw = spark.read.parquet(base + "/fact_deliveries.parquet")
    assert out.count() == raw.select("sequencer").distinct().count()
    assert out.select("sequencer").distinct().count() == out.count()


def test_streaming_totals_equal_batch_totals_after_restart(spark, tmp_path):
    base = data_dir("sf0.001")
    got = jobs.streaming_domain_totals(spark, base, out_dir=str(tmp_path / "t"), restarts=1)
    from shoplens.operators.history import monthly_totals
    from shoplens.sources.tables import read_facts

    want = monthly_totals(read_facts(spark, base)).select("domain", "period", "revenue", "transactions",
                                                          "sessions", "rows")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_refresh_equals_backfill_of_delivered_months(spark, tmp_path):
    base = data_dir("sf0.001")
    got = jobs.refresh_on_arrival(spark, base, out_dir=str(tmp_path / "r"), restarts=1)
    back = history.backfill_profiles(spark, base, out_dir=str(tmp_path / "b"))
    delivered = spark.read.parquet(base + "/fact_deliveries.parquet").where("period IS NOT NULL").select("period")
    want = back.join(delivered.distinct(), "period", "left_semi")
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
