"""Quality profile and ingestion checks of delivered fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import is_month_start

FACT_COLUMNS = ["domain", "date", "transactionrevenue", "transactions", "sessions", "source_file", "loaded_at"]


def unusable_reason():
    """Why a fact row cannot be used, or NULL for a usable row."""
    return (
        F.when(F.col("domain").isNull(), "null_domain")
        .when(F.col("date").isNull(), "null_date")
        .when(F.col("transactions") < 0, "negative_transactions")
        .when(F.col("sessions") < 0, "negative_sessions")
    )


def fact_anomalies(facts: DataFrame) -> DataFrame:
    """Per month: rows, exact repeats, off-day dates, missing values, zero visits, refunds.

    Exact repeats are found by grouping on all seven columns; the month profile is then a small
    second aggregation over the distinct rows weighted by their counts. Few rows repeat, so a task
    that groups them holds nearly all it reads. The rows are therefore dealt out evenly first,
    repeats together, however many of them one file holds.
    """
    grouped = facts.hint("rebalance", *FACT_COLUMNS).groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    k = F.col("_k")

    def weighted(cond):
        return F.sum(F.when(cond, k).otherwise(0)).cast("long")

    return grouped.groupBy(F.trunc(F.col("date"), "month").alias("month")).agg(
        F.sum(k).cast("long").alias("rows"),
        (F.sum(k) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        weighted(~is_month_start(F.col("date"))).alias("off_day_rows"),
        weighted(F.col("domain").isNull()).alias("null_domain_rows"),
        weighted(
            F.col("transactionrevenue").isNull() | F.col("transactions").isNull() | F.col("sessions").isNull()
        ).alias("null_metric_rows"),
        weighted(F.col("sessions") == 0).alias("zero_session_rows"),
        weighted(F.col("transactionrevenue") < 0).alias("negative_revenue_rows"),
    )
