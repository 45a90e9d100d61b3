import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.sources.mixed import load_mixed
from shoplens.sources.schemas import FACTS

LOADED = dt.datetime(2023, 10, 2, 3, 4, 5, 678901)
ROW = ("a,\"b\"\n ", dt.date(2023, 9, 1), Decimal("10.50"), 3, 40, "f", LOADED)
TEXT = "domain string, date string, transactionrevenue string, transactions string, sessions string, source_file string, loaded_at string"


def text_row(**changed):
    row = dict(zip(FACTS.fieldNames(), ["x", "2023-09-01", "10.50", "3", "40", "f", "2023-10-02 03:04:05.678901Z"]))
    return tuple((row | changed).values())


def test_sources_of_other_types_give_the_same_rows(spark):
    same = spark.createDataFrame([ROW, ROW, (None,) * 7], FACTS)
    # Made-up sources: decimals with more places, dates as timestamps, everything as text.
    wide = same.withColumns({
        "transactions": F.col("transactions").cast("decimal(22,2)"), "transactionrevenue": F.col("transactionrevenue").cast("decimal(22,4)"),
        "sessions": F.col("sessions").cast("double"), "date": F.timestamp_micros(F.unix_date("date").cast("long") * 86_400_000_000),
    }).withColumn("other", F.lit(1))
    texts = spark.createDataFrame([text_row(domain=ROW[0]), text_row(domain=ROW[0], transactions="3.0", transactionrevenue="+10.5"), (None,) * 7], TEXT)
    rows, aside = load_mixed([same, wide.select(*reversed(wide.columns)), texts, same.limit(0)], FACTS)
    assert rows.schema.simpleString() == FACTS.simpleString()
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([ROW] * 6 + [(None,) * 7] * 3, key=str)
    assert aside.isEmpty()


@pytest.mark.parametrize(("column", "value"), [
    ("transactions", "3.5"), ("transactions", "99999999999999999999"), ("sessions", "many"), ("sessions", ""), ("sessions", "1e3"),
    ("transactionrevenue", "10.005"), ("transactionrevenue", "0.0000000000000000000001"), ("date", "2023-02-30"), ("date", "2023-09-01 10:00"),
    ("loaded_at", "2023-10-02 03:04:05.1234567"), ("loaded_at", "yesterday"),
])
def test_a_value_that_would_change_sets_its_row_aside(spark, column, value):
    texts = spark.createDataFrame([text_row(), text_row(**{column: value})], TEXT)
    rows, aside = load_mixed([texts], FACTS)
    assert rows.count() == 1
    kept = aside.collect()
    assert [(r[column], r["reason"]) for r in kept] == [(value, f"{column} is no {FACTS[column].dataType.simpleString()}")]


def test_typed_values_that_would_change_and_missing_columns(spark):
    typed = spark.createDataFrame(
        [(Decimal("1.5"), dt.datetime(2023, 9, 1, 0, 0, 1)), (Decimal("2.0"), dt.datetime(2023, 9, 1))], "transactions decimal(5,1), date timestamp"
    )
    for name in ("domain", "transactionrevenue", "sessions", "source_file", "loaded_at"):
        typed = typed.withColumn(name, F.lit(None).cast("string"))
    rows, aside = load_mixed([typed], FACTS)
    assert [(r["transactions"], r["date"]) for r in rows.collect()] == [(2, dt.date(2023, 9, 1))]
    assert aside.first()["reason"] == "date is no date; transactions is no bigint"
    with pytest.raises(ValueError, match="sessions"):
        load_mixed([typed.drop("sessions")], FACTS)
