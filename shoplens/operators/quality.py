"""Data-quality reports returned as tables of checks.

Each report is a small aggregate over the whole input computed in one pass, returned
as rows of ``check, observed, passed`` (or per-group counters) so a job can store,
show or alert on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS_COLUMNS = ("domain", "category", "revenue", "transactions", "sessions", "conv_rate", "aov", "_merge")


def check_table(df: DataFrame, min_rows: int = 30000, expected_columns=METRICS_COLUMNS) -> DataFrame:
    """Not empty, more than ``min_rows`` rows, no NULL revenue, columns in order."""
    in_place = sum(1 for i, c in enumerate(expected_columns) if i < len(df.columns) and df.columns[i] == c)
    exact = list(df.columns) == list(expected_columns)
    has_revenue = "revenue" in df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(F.col("revenue").isNull()) if has_revenue else F.lit(0)).cast("long").alias("nulls"),
    )
    checks = F.array(
        F.struct(F.lit("not_empty").alias("check"), F.col("n").alias("observed"), (F.col("n") > 0).alias("passed")),
        F.struct(F.lit("min_rows").alias("check"), F.col("n").alias("observed"),
                 (F.col("n") > min_rows).alias("passed")),
        F.struct(F.lit("no_null_revenue").alias("check"), F.col("nulls").alias("observed"),
                 (F.col("nulls") == 0).alias("passed")),
        F.struct(F.lit("columns").alias("check"), F.lit(in_place).cast("long").alias("observed"),
                 F.lit(exact).alias("passed")),
    )
    return counts.select(F.explode(checks).alias("c")).select("c.check", "c.observed", "c.passed")
