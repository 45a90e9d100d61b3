"""Small cases with expected values worked out by hand."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.ratios import average_order_value, conversion_rate
from shoplens.functions.replies import reply_text
from shoplens.operators import history as H
from shoplens.operators.facts import fact_anomalies
from shoplens.sources import ingest
from shoplens.sources.exports import publish
from shoplens.sources.schemas import BY_NAME
from shoplens.sources.tables import read_facts


def month(n):
    return dt.date(2023, n, 1)


def history(spark, rows):
    rows = [(month(m), d, c, Decimal(r)) for m, d, c, r in rows]
    return spark.createDataFrame(rows, "period date, domain string, category string, revenue decimal(28,2)")


def test_growth_needs_the_month_before_and_counts_missing_domains(spark):
    rows = [(1, "a", "x", 200), (2, "a", "x", 250), (4, "a", "x", 1), (2, None, None, 0), (3, None, None, 5), (3, "a", "y", 1)]
    found = {(r.period.month, r.domain): (r.prev_revenue, r.change, r.change_pct) for r in H.monthly_growth(history(spark, rows)).collect()}
    assert found == {(2, "a"): (200, 50, 25), (3, None): (0, 5, None)}


def test_churn_compares_with_the_month_before(spark):
    rows = [(1, "a", "x", 1), (1, "b", "x", 1), (2, "a", "x", 1), (2, None, "x", 1), (4, "a", "x", 1)]
    found = {r.period.month: (r.joined, r.left, r.stayed) for r in H.category_churn(history(spark, rows)).collect()}
    assert found == {1: (2, 0, 0), 2: (1, 1, 1), 4: (1, 0, 0)}


def test_churn_over_the_turn_of_the_year_keeps_no_row_per_month(spark):
    months = [(2022, 11), (2022, 12), (2022, 12), (2023, 1), (2023, 12), (2025, 1)]
    rows = [(dt.date(y, m, 1), d, None) for y, m in months for d in ("a", None)] + [(dt.date(2023, 2, 1), "b", None)]
    churn = H.category_churn(spark.createDataFrame(rows, "period date, domain string, category string"))
    found = {(r.period.year, r.period.month): (r.joined, r.left, r.stayed) for r in churn.collect()}
    assert found == {(2022, 11): (2, 0, 0), (2022, 12): (0, 0, 2), (2023, 1): (0, 0, 2), (2023, 2): (1, 2, 0), (2023, 12): (2, 0, 0), (2025, 1): (2, 0, 0)}
    assert "lag(" not in churn._jdf.queryExecution().optimizedPlan().toString()


def test_shares_and_leaders_against_the_month_before(spark):
    rows = [(1, "a", "x", 30), (1, "b", "y", 10), (2, "a", "x", 5), (2, "c", "x", 5), (2, "b", "y", 10), (4, "b", "x", 1)]
    h = history(spark, rows)
    shares = {(r.period.month, r.category): (r.share, r.change_points) for r in H.category_share_shift(h).collect()}
    assert shares == {(1, "x"): (0.75, None), (1, "y"): (0.25, None), (2, "x"): (0.5, -25), (2, "y"): (0.5, 25), (4, "x"): (1, None)}
    later = history(spark, [(1, "a", "x", 3), (2, "b", "x", 4), (4, "c", "x", 4)])
    changes = [(r.period.month, r.old_leader, r.new_leader) for r in H.leader_changes(H.category_leader_history(later)).collect()]
    assert changes == [(2, "a", "b")]


def test_ratios_just_below_a_half_round_down(spark):
    df = spark.createDataFrame([(Decimal("10000.00"), 100, 2_000_001, 2_000_001), (Decimal("-1.25"), 0, 0, 10)],
                               "revenue decimal(28,2), orders long, visits long, many long")
    found = df.select(conversion_rate(F.col("orders"), F.col("visits")), average_order_value(F.col("revenue"), F.col("many"))).collect()
    assert [tuple(r) for r in found] == [(Decimal("0.00"), Decimal("0.00")), (None, Decimal("-0.13"))]


def test_only_valid_replies_have_a_text(spark):
    # Replies made up for the test; all but the first are no valid JSON.
    good = '{"choices": [{"message": {"content": "Fine."}}]}'
    replies = [good, good.replace('"', "'"), good + " and more", good + "," + good, good[:-3], "", None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, r string")
    assert {r[0]: r[1] for r in df.select("i", reply_text(F.col("r"))).collect()} == {0: "Fine.", **{i: None for i in range(1, 7)}}


def fact(domain, file, day=1, orders=1):
    return (domain, dt.date(2023, 9, day), Decimal(1), orders, 1, file, dt.datetime(2023, 10, 1))


def test_a_late_delivery_adds_to_its_month(spark, tmp_path):
    table, quarantine = str(tmp_path / "facts"), str(tmp_path / "quarantine")
    schema = BY_NAME["domain_facts"]

    def stored(*rows):
        ingest.store_facts(spark.createDataFrame(list(rows), schema), table, quarantine)
        return ingest.read_stored_facts(spark, table).count(), spark.read.parquet(quarantine).count()

    first = [fact("a", "f1"), fact("a", "f1"), fact("b", "f1", 15), fact(None, "f1"), fact("c", None)]
    assert stored(*first) == (4, 1)
    assert stored(fact("a", "late/f2"), fact("x", "late/f2", orders=-1)) == (5, 2)
    assert stored(*first) == (5, 2)
    assert stored(fact("b", "f1")) == (3, 2)


def test_months_have_one_folder_however_many_files_arrive(spark, tmp_path):
    schema = BY_NAME["domain_facts"]
    rows = [fact("a", f"f{i}") for i in range(5)]
    # A table with a folder for each file, as they were stored before.
    old = spark.createDataFrame([fact("b", "old"), fact("b", "f0")], schema).selectExpr("*", "trunc(date, 'month') AS month", "source_file AS delivery")
    for stored in ("new", "old"):
        table = tmp_path / stored
        if stored == "old":
            old.write.partitionBy("month", "delivery").parquet(str(table))
        ingest.store_facts(spark.createDataFrame(rows, schema), str(table), str(tmp_path / f"{stored}-quarantine"))
        assert [p.name for p in table.glob("**/*") if p.is_dir()] == ["month=2023-09-01"]
        found = ingest.read_stored_facts(spark, str(table)).collect()
        assert sorted(r.source_file for r in found) == [r[5] for r in rows] + ["old"] * (stored == "old")


def test_a_replacement_that_stops_halfway_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    table, quarantine = str(tmp_path / "facts"), str(tmp_path / "quarantine")

    def store(*rows):
        ingest.store_facts(spark.createDataFrame(list(rows), BY_NAME["domain_facts"]), table, quarantine)

    write = ingest._write_months

    def stop(rows, path, mode, *more):
        if path == table:
            shutil.rmtree(f"{table}/month=2023-09-01")
            raise OSError("stopped")
        write(rows, path, mode, *more)

    store(fact("a", "f1"), fact("b", "f2"))
    with monkeypatch.context() as m, pytest.raises(OSError, match="stopped"):
        m.setattr(ingest, "_write_months", stop)
        store(fact("c", "f1"))
    store(fact("d", "f3"))
    assert sorted(r.domain for r in ingest.read_stored_facts(spark, table).collect()) == ["b", "c", "d"]


def test_facts_with_other_numeric_types_are_cast(spark, tmp_path):
    df = spark.createDataFrame([fact("a", "f")], BY_NAME["domain_facts"])
    df.withColumn("sessions", F.col("sessions").cast("decimal(20,0)")).write.parquet(str(tmp_path / "domain_facts.parquet"))
    found = read_facts(spark, str(tmp_path))
    assert found.schema["sessions"].dataType.simpleString() == "bigint" and found.first().sessions == 1


def test_a_failed_publication_leaves_earlier_exports(spark, tmp_path):
    out = str(tmp_path / "exports")
    rows = spark.createDataFrame([("a", "one", "2023-09-descriptions.csv"), ("b", "two", "2023-10-descriptions.csv")],
                                 "domain string, description string, export_name string")
    publish(spark, rows, out)
    failing = rows.withColumn("description", F.when(F.col("domain") == "b", F.raise_error(F.lit("disk full"))).otherwise("new"))
    with pytest.raises(Exception, match="disk full"):
        publish(spark, failing, out)
    assert [r.description for r in spark.read.csv(f"{out}/2023-09-descriptions.csv", header=True).collect()] == ["one"]
    publish(spark, rows.where("domain = 'a'").withColumn("description", F.lit("new")), out)
    assert [r.description for r in spark.read.csv(f"{out}/2023-09-descriptions.csv", header=True).collect()] == ["new"]
    assert sorted(os.listdir(out)) == ["2023-09-descriptions.csv", "2023-10-descriptions.csv"]
    assert sorted(os.listdir(tmp_path)) == ["exports", "exports.replaced"]


def test_anomalies_group_rows_only_after_they_are_dealt_out(spark):
    rows = [fact("a", "f"), fact("a", "f"), fact("a", "g"), fact(None, "f", 15)]
    found = fact_anomalies(spark.createDataFrame(rows, BY_NAME["domain_facts"]))
    assert [tuple(r) for r in found.collect()] == [(dt.date(2023, 9, 1), 4, 1, 1, 1, 0, 0, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan.rpartition("Exchange")[2]
