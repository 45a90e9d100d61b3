import datetime as dt
import json

from pyspark.sql import functions as F

from shoplens.operators import descriptions as D
from shoplens.operators import generation as G


class Scripted:
    """Client whose behaviour per prompt is scripted; replies are made up for the test."""

    script = {}

    def complete(self, prompt, settings):
        plan = self.script[prompt]
        step = plan["calls"] = plan.get("calls", 0) + 1
        outcome = plan["outcomes"][min(step, len(plan["outcomes"])) - 1]
        if outcome == "busy":
            raise TimeoutError("busy")
        if outcome == "reject":
            err = ValueError("bad key")
            err.permanent = True
            raise err
        if outcome == "empty":
            return json.dumps({"choices": []})
        return json.dumps({"choices": [{"message": {"content": f"text for {prompt}"}}]})


def test_retry_outcomes():
    Scripted.script = {
        "p1": {"outcomes": ["ok"]},
        "p2": {"outcomes": ["busy", "busy", "ok"]},
        "p3": {"outcomes": ["busy"]},
        "p4": {"outcomes": ["reject"]},
        "p5": {"outcomes": ["empty"]},
    }
    c = Scripted()
    slept = []
    got = {p: G.call_with_retry(c, p, G.DEFAULT_SETTINGS, 4, 5.0, slept.append)[1:3] for p in Scripted.script}
    assert got == {"p1": ("ok", 1), "p2": ("ok", 3), "p3": ("failed", 4), "p4": ("rejected", 1), "p5": ("ok", 1)}
    assert slept == [5.0] * 5


class Counting:
    """Counts calls per prompt; the answers are made up for the test."""

    def complete(self, prompt, settings):
        if prompt.startswith("fail"):
            raise RuntimeError("down")
        return json.dumps({"choices": [{"message": {"content": f"about {prompt} " * 10}}]})


def prompts(spark, names):
    rows = [(dt.date(2023, 9, 1), n, None if n.endswith("s") else "Books", "peer", n) for n in names]
    return spark.createDataFrame(rows, "period date, domain string, category string, route string, prompt string")


def test_generate_stores_every_outcome(spark, tmp_path):
    out = str(tmp_path / "r")
    res = G.generate(prompts(spark, ["a", "b", "fail-c", "ds"]), Counting, partitions=3, max_attempts=2, delay=0)
    res.write.parquet(out)
    rows = {r.domain: r for r in spark.read.parquet(out).collect()}
    assert {k: r.status for k, r in rows.items()} == {"a": "ok", "b": "ok", "fail-c": "failed", "ds": "ok"}
    assert rows["fail-c"].attempts == 2 and rows["fail-c"].response is None
    assert rows["ds"].category is None


def test_every_row_failing_and_empty_input(spark, tmp_path):
    res = G.generate(prompts(spark, ["fail-1", "fail-2"]), Counting, partitions=2, max_attempts=1, delay=0)
    assert {r.status for r in res.collect()} == {"failed"}
    empty = G.generate(prompts(spark, []), Counting, partitions=2, max_attempts=1, delay=0)
    assert empty.count() == 0


def test_resume_sends_only_missing_requests(spark, tmp_path):
    out = str(tmp_path / "r")
    first = G.generate(prompts(spark, ["a", "fail-b"]), Counting, partitions=2, max_attempts=1, delay=0)
    first.withColumn("run_id", F.lit(1).cast("long")).write.parquet(out)
    stored = spark.read.parquet(out)
    todo = D.without_description(prompts(spark, ["a", "fail-b", "c"]), D.latest_descriptions(stored))
    assert sorted(r.domain for r in todo.collect()) == ["c", "fail-b"]


class FailsOnStandalone:
    """Rejects every standalone prompt; the replies are made up for the test."""

    def complete(self, prompt, settings):
        if "category" not in prompt:
            err = RuntimeError("rejected")
            err.permanent = True
            raise err
        return json.dumps({"choices": [{"message": {"content": "peer text " * 10}}]})


class Answers:
    """Answers every prompt; the replies are made up for the test."""

    def complete(self, prompt, settings):
        return json.dumps({"choices": [{"message": {"content": "text " * 20}}]})


def test_rerun_into_the_same_folder_sends_only_missing_requests(spark, tmp_path):
    from shoplens.plans import narratives
    from tests.support import data_dir

    base = data_dir("sf0.001")
    out = str(tmp_path / "run")
    first = narratives.domain_narratives(spark, base, FailsOnStandalone, out_dir=out, max_attempts=1, delay=0,
                                         batches=3)
    first_rows = first.collect()
    failed = {(r.domain, r.category) for r in first_rows if r.status != "ok"}
    assert failed and all(r.route == "standalone" for r in first_rows if r.status != "ok")
    second = narratives.domain_narratives(spark, base, Answers, out_dir=out, max_attempts=1, delay=0)
    rows = second.collect()
    per_key = {}
    for r in rows:
        per_key.setdefault((r.domain, r.category), []).append(r.status)
    assert {k for k, v in per_key.items() if len(v) == 2} == failed
    assert all(v == ["ok"] for k, v in per_key.items() if k not in failed)
