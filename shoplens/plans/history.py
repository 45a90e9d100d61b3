"""Jobs over the whole history: every month's profiles, leaders, growth and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start_utc
from shoplens.operators import benchmarks as B
from shoplens.operators import facts as FQ
from shoplens.operators import forecast as FC
from shoplens.operators import history as H
from shoplens.operators import market as MK
from shoplens.session import materialized, work_dir
from shoplens.sources.tables import read_categories, read_deliveries, read_facts


def history_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.metrics_history(read_facts(spark, base_dir), read_categories(spark, base_dir))


def stored_history_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month's metrics written once, for jobs that read them from several branches."""
    return materialized(history_of(spark, base_dir))


def profiles_history(metrics_history: DataFrame) -> DataFrame:
    """Display profiles of every month in ``metrics_history``, ``period`` first."""
    return B.shown_profiles(metrics_history, ["period", "category"])


def backfill_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles of every month in one job, stored partitioned by period and read back."""
    out = out_dir or work_dir(spark, "profiles")
    profiles = profiles_history(stored_history_of(spark, base_dir))
    write_profiles(profiles, out)
    return read_profiles(spark, out)


def write_profiles(profiles: DataFrame, table_dir: str) -> None:
    """Store profiles partitioned by period, replacing only the periods present."""
    (
        profiles.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(table_dir)
    )


def read_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    df = spark.read.parquet(table_dir)
    return df.select("period", *[c for c in df.columns if c != "period"])


def category_leader_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue leader, members and revenue of every category in every month."""
    return H.category_leader_history(history_of(spark, base_dir))


def monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month revenue change of each shop and category."""
    return H.monthly_growth(history_of(spark, base_dir))


def approx_distinct_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct shops per category and month."""
    return H.approx_distinct_domains(history_of(spark, base_dir))


def fact_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality profile of the delivered facts per month."""
    return FQ.fact_anomalies(read_facts(spark, base_dir))


def period_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reported month: data files, notices, repeats, arrival span and late files."""
    n = read_deliveries(spark, base_dir).where(F.col("period").isNotNull())
    late_after = month_start_utc(F.col("period"), 2)
    return n.groupBy("period").agg(
        F.count_distinct("file_key").alias("data_files"),
        F.count(F.lit(1)).alias("notices"),
        (F.count(F.lit(1)) - F.count_distinct("sequencer")).alias("repeated_notices"),
        F.min("event_time").alias("first_arrival"),
        F.max("event_time").alias("last_arrival"),
        F.count_distinct(F.when(F.col("event_time") >= late_after, F.col("file_key"))).alias("late_files"),
    )


def leader_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a category's revenue leader changed, with both leaders."""
    return H.leader_changes(H.category_leader_history(history_of(spark, base_dir)))


def category_share_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of all revenue per month and its month-over-month change."""
    return H.category_share_shift(history_of(spark, base_dir))


def leader_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive months in which one shop led its category."""
    return H.leader_tenure(H.category_leader_history(history_of(spark, base_dir)))


def category_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shops that joined, left or stayed in each category from one month to the next."""
    return H.category_churn(history_of(spark, base_dir))


def market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shops, revenue, orders and visits by country and category, with all subtotals."""
    return MK.market_report(H.monthly_totals(read_facts(spark, base_dir)), read_categories(spark, base_dir))


def revenue_shifts(spark: SparkSession, base_dir: str, factor: float = 2) -> DataFrame:
    """Months in which a shop's revenue moved lastingly to another level."""
    return MK.revenue_shifts(H.monthly_totals(read_facts(spark, base_dir)), factor)


def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop's expected revenue for the month not yet delivered, with forecasts of the past year to judge it by."""
    return FC.revenue_forecast(H.monthly_totals(read_facts(spark, base_dir)))
