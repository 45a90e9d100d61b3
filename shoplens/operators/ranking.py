"""Global 1-based positions in a total order, without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Instead the rows are
sorted with a range-partitioned sort (spread over all partitions), each row gets its
index inside its partition, and a table with one count per partition (a few hundred
rows at most) supplies each partition's offset. The sorted, tagged rows are written
once to the shared checkpoint folder, so both uses read the same partitions and
indexes, also after the loss of an executor. The order must be total (ties broken by
the caller's sort keys) for positions to be repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.session import materialized


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    tagged = materialized(
        df.sort(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per partition: a running sum over it is tiny whatever the data size.
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    position = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mono") - F.col("_first")) + 1
    return joined.withColumn(name, position.cast("int")).drop("_part", "_mono", "_first", "_before")
