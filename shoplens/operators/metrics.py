"""Extract stage: one month of per-shop totals and ratios, joined to categories.

The plan aggregates both inputs before joining them (facts to one row per domain,
categories to distinct pairs), so the join never multiplies raw fact rows and the
sums cannot be inflated by per-country category rows. The period filter is an
equality on ``date`` and is pushed into the Parquet scan, or prunes partitions of a
fact table stored partitioned by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ratios import average_order_value, conversion_rate
from shoplens.sources.schemas import METRIC_NAMES

MATCHED = "both"
UNMATCHED = "right_only"


def as_date(period: str | dt.date) -> dt.date:
    if isinstance(period, dt.date):
        return period
    return dt.date.fromisoformat(str(period))


def filter_period(facts: DataFrame, period: str | dt.date) -> DataFrame:
    """Fact rows dated exactly on the month's first day; other days never match."""
    return facts.where(F.col("date") == F.lit(as_date(period)))


def domain_totals(facts: DataFrame, period: str | dt.date, with_rows: bool = False) -> DataFrame:
    """Summed revenue, orders and visits per domain (exact text) for one month.

    NULLs are skipped and an all-NULL group sums to NULL. Spark aggregates partially
    before the shuffle, so a shop holding a large share of the rows costs one partial
    row per input split, not a hot reducer.
    """
    aggs = [
        F.sum("transactionrevenue").alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.sum("sessions").alias("sessions"),
    ]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return filter_period(facts, period).groupBy("domain").agg(*aggs)


def with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "conv_rate", conversion_rate(F.col("transactions"), F.col("sessions"))
    ).withColumn("aov", average_order_value(F.col("revenue"), F.col("transactions")))


def distinct_categories(categories: DataFrame) -> DataFrame:
    """Distinct (domain, category) pairs with a category; country is ignored."""
    return categories.where(F.col("category").isNotNull()).select("domain", "category").distinct()


def usable_category(category):
    """A stored category, with the placeholder texts 'null' and '' read as missing."""
    return F.when(~category.isin("null", ""), category)


def usable_pairs(categories: DataFrame) -> DataFrame:
    """Distinct (domain, category) pairs with the placeholders 'null' and '' read as NULL.

    The placeholders are mapped before the pairs are made distinct, so a shop that
    stores both placeholders still yields one uncategorised pair.
    """
    return (
        categories.where(F.col("category").isNotNull())
        .select("domain", usable_category(F.col("category")).alias("category"))
        .distinct()
    )


def attach_categories(pairs: DataFrame, measured: DataFrame) -> DataFrame:
    """Right outer join of measured shops to category pairs, with a ``_merge`` marker.

    Every measured row appears once per pair of the same domain (SQL equality, so a
    NULL domain matches nothing) with ``_merge = 'both'``, or once with a NULL category
    and ``_merge = 'right_only'``. Neither side is forced to broadcast: adaptive
    execution switches to a broadcast join at run time when a side proves small.
    """
    tagged = pairs.select(
        F.col("domain").alias("_cat_domain"), "category", F.lit(True).alias("_matched")
    )
    joined = tagged.join(measured, tagged["_cat_domain"] == measured["domain"], "right")
    return joined.select(
        measured["domain"],
        tagged["category"],
        *[measured[c] for c in measured.columns if c != "domain"],
        F.when(F.col("_matched"), F.lit(MATCHED)).otherwise(F.lit(UNMATCHED)).alias("_merge"),
    )


def fill_metrics(df: DataFrame) -> DataFrame:
    """Missing metrics count as 0 in every later statistic."""
    return df.fillna(0, subset=list(METRIC_NAMES))


def domain_metrics(facts: DataFrame, categories: DataFrame, period: str | dt.date) -> DataFrame:
    """The 8-column extract stage for one month.

    Columns: domain, category, revenue, transactions, sessions, conv_rate, aov, _merge.
    One row per measured domain and usable category; uncategorised shops have a NULL
    category. Missing metrics are filled with 0.
    """
    measured = with_ratios(domain_totals(facts, period))
    joined = attach_categories(usable_pairs(categories), measured)
    return fill_metrics(joined).select(
        "domain", "category", "revenue", "transactions", "sessions", "conv_rate", "aov", "_merge"
    )
