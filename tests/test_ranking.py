import random

from pyspark.sql import functions as F

from shoplens.operators.ranking import global_positions


def test_positions_follow_the_total_order_across_partitions(spark):
    # Keep the sort's partitions apart, so offsets between partitions are exercised.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        check_positions(spark)
    finally:
        spark.conf.set(key, before)


def check_positions(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(-50, 50), f"d{rnd.randint(0, 10**6):07d}" if i % 97 else None, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "v int, d string, i int").repartition(7)
    ranked = global_positions(df, [F.col("v").desc(), F.col("d").asc_nulls_first(), F.col("i").asc()], "pos")
    parts = ranked.select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    got = sorted((r.pos, r.i) for r in ranked.collect())
    want = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or "", r[2]))
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))
    assert [i for _, i in got] == [r[2] for r in want]
