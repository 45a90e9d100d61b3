"""Findings for reviewers on small made-up tables, with expected values worked out by hand."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from shoplens.sources import schemas
from shoplens.sources.tables import read_deliveries, read_facts
from shoplens.streaming.jobs import ingest_arrivals
from tests.support import data_dir

FIELDS = (
    "revenue", "binned_aov", "binned_conv_rate", "cat_median_revenue", "cat_high_revenue", "cat_percentile_90_aov", "cat_percentile_10_aov",
    "cat_percentile_90_conv_rate", "cat_percentile_10_conv_rate", "top_cat_revenue_domain", "top_cat_sessions_domain",
)


def test_arriving_files_are_stored_once(spark, tmp_path):
    base = data_dir("sf0.001")
    found = ingest_arrivals(spark, base, out_dir=str(tmp_path / "a"), restarts=1)
    announced = [r.file_key for r in read_deliveries(spark, base).select("file_key").distinct().collect()]
    rows = read_facts(spark, base).where(F.col("source_file").isin(announced) & F.col("domain").isNotNull())
    rows = rows.where("date IS NOT NULL AND coalesce(transactions, 0) >= 0 AND coalesce(sessions, 0) >= 0")
    assert sorted(map(repr, found.collect())) == sorted(map(repr, rows.collect()))


def test_arriving_files_share_the_folder_of_their_month(spark, tmp_path):
    rows = [("a", dt.date(2023, 9, 1), Decimal(1), 1, 1, f"f{i}", dt.datetime(2023, 10, 1)) for i in range(4)]
    spark.createDataFrame(rows, schemas.BY_NAME["domain_facts"]).write.parquet(f"{tmp_path}/domain_facts.parquet")
    out = tmp_path / "out"
    # f0 is announced again, f1 arrives late and f3 never does.
    for n, files in enumerate((["f0", "f2"], ["f1", "f0"])):
        notices = [(f, None, dt.datetime(2023, 10, 1), "ObjectCreated:Put", 1, f"{n}{f}") for f in files]
        spark.createDataFrame(notices, schemas.BY_NAME["fact_deliveries"]).write.mode("append").parquet(f"{tmp_path}/fact_deliveries.parquet")
        found = ingest_arrivals(spark, str(tmp_path), out_dir=str(out))
    assert sorted(r.source_file for r in found.collect()) == ["f0", "f1", "f2"]
    assert [p.name for p in (out / "facts").glob("**/*") if p.is_dir()] == ["month=2023-09-01"]


def client_that_counts(path):
    """A client that answers with a made-up text and notes each call in a file."""

    class Client:
        def complete(self, prompt, settings):
            with open(path, "a") as f:
                f.write("x\n")
            return '{"choices": [{"message": {"content": "A steady month."}}]}'

    return Client
