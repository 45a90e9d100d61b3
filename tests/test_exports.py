import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans import storage
from shoplens.sources.exports import read_csv, write_csv
from tests.support import data_dir

SCHEMA = T.StructType(
    [T.StructField("period", T.DateType()), T.StructField("domain", T.StringType()),
     T.StructField("category", T.StringType()), T.StructField("description", T.StringType())]
)


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Texts below are made up for the test.
    rows = [
        (dt.date(2023, 9, 1), "a,b.example", None, 'He said "fine", then left'),
        (dt.date(2023, 9, 1), "  spaced.example  ", "", "line one\nline two\r\nline three"),
        (dt.date(2023, 9, 1), "ü.example", "Möbel & Wohnen", ""),
        (dt.date(2023, 9, 1), "n.example", "x", None),
        (dt.date(2023, 9, 1), "q.example", "x", '"'),
        (dt.date(2023, 9, 1), "b.example", "x", "back\\slash \\\"mix\\"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df, str(tmp_path / "out"))
    back = [tuple(r) for r in read_csv(spark, str(tmp_path / "out"), SCHEMA).collect()]
    assert sorted(map(repr, back)) == sorted(map(repr, rows))
    text = "".join(open(os.path.join(tmp_path / "out", f), encoding="utf-8").read()
                   for f in sorted(os.listdir(tmp_path / "out")) if f.endswith(".csv"))
    assert text.startswith("period,domain,category,description")


def test_publish_month_replaces_only_its_month(spark, tmp_path):
    base = data_dir("sf0.01")
    out = str(tmp_path / "exports")
    first = storage.publish_month(spark, base, "2023-09-01", out_dir=out)
    other = storage.publish_month(spark, base, "2023-10-01", out_dir=out)
    n_sep, n_oct = first.count(), other.count()
    again = storage.publish_month(spark, base, "2023-09-01", out_dir=out)
    assert again.count() == n_sep
    assert sorted(os.listdir(out)) == ["2023-09-descriptions.csv", "2023-10-descriptions.csv"]
    assert read_csv(spark, out + "/2023-10-descriptions.csv", storage.EXPORT_SCHEMA).count() == n_oct


def test_publish_month_without_descriptions_fails_and_keeps_export(spark, tmp_path):
    base = data_dir("sf0.01")
    out = str(tmp_path / "exports")
    storage.publish_month(spark, base, "2023-09-01", out_dir=out)
    with pytest.raises(RuntimeError):
        storage.publish_month(spark, base, "2019-09-01", out_dir=out)
    assert os.listdir(out) == ["2023-09-descriptions.csv"]


def test_publish_month_writes_in_revenue_order(spark, tmp_path):
    base = data_dir("sf0.01")
    out = str(tmp_path / "exports")
    storage.publish_month(spark, base, "2023-09-01", out_dir=out)
    folder = out + "/2023-09-descriptions.csv"
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".csv"))
    written = []
    for f in parts:
        written += [tuple(r) for r in spark.read.options(header="true", multiLine="true", escape='"')
                    .csv(os.path.join(folder, f)).collect()]
    rows = storage.export_rows(spark, base).where("period = DATE'2023-09-01'").collect()
    expected = sorted(rows, key=lambda r: (-r._rev, r.domain or "", r.category is not None, r.category or ""))
    assert [w[0] for w in written] == [r.domain for r in expected]


def test_merge_is_idempotent(spark, tmp_path):
    base = data_dir("sf0.001")
    merged = storage.merge_generation_results(spark, base, out_dir=str(tmp_path / "m"))
    v1 = spark.read.parquet(str(tmp_path / "m" / "v1"))
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, v1.select(*merged.columns).collect()))
    keys = merged.select("period", "domain", "category", "request_hash")
    assert keys.count() == keys.distinct().count()


def test_no_part_file_grows_with_the_rows_of_a_task(spark, tmp_path):
    rows = spark.range(250_000).coalesce(1).select(F.col("id").cast("string").alias("text"))
    write_csv(rows, str(tmp_path / "out"))
    files = [f for f in os.listdir(tmp_path / "out") if f.endswith(".csv")]
    assert len(files) == 3
    assert read_csv(spark, str(tmp_path / "out"), rows.schema).distinct().count() == 250_000
