"""Jobs over the stored generation results and the job-request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import export_name as export_name_of
from shoplens.functions.dates import reporting_period as reporting_period_of
from shoplens.operators import descriptions as D
from shoplens.plans.monthly import DEFAULT_PERIOD, metrics_of, route_of
from shoplens.sources.tables import read_deliveries, read_generation_log, read_run_requests


def extract_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply text of every stored result row, paired with its shop."""
    return D.extract_completion(read_generation_log(spark, base_dir))


def latest_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usable description per shop, category and month."""
    return D.latest_descriptions(read_generation_log(spark, base_dir))


def union_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All successful descriptions of all runs, repeats kept."""
    return D.union_descriptions(read_generation_log(spark, base_dir))


def generation_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests still without a usable description, with their last failure."""
    return D.generation_failures(read_generation_log(spark, base_dir))


def generation_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts and token use per month and route."""
    return D.generation_usage(read_generation_log(spark, base_dir))


def run_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job request: generation outcomes and finishing time."""
    return D.run_outcomes(read_run_requests(spark, base_dir), read_generation_log(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: the completion notice of the monthly job."""
    return D.run_summary(read_generation_log(spark, base_dir))


def check_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality report on the usable descriptions per month and route."""
    return D.check_descriptions(D.latest_descriptions(read_generation_log(spark, base_dir)))


def stale_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months whose data changed after their descriptions were generated."""
    latest = D.latest_descriptions(read_generation_log(spark, base_dir))
    return D.stale_exports(latest, read_deliveries(spark, base_dir))


def resume_generation(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Requests a resumed run of the month must still send."""
    m = metrics_of(spark, base_dir, period)
    todo = m.select(
        F.lit(period).cast("date").alias("period"), "domain", "category", route_of(F.col("category")).alias("route")
    )
    latest = D.latest_descriptions(read_generation_log(spark, base_dir))
    return D.without_description(todo, latest)


def reporting_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting month of each job request."""
    r = read_run_requests(spark, base_dir)
    return r.select("run_id", "run_date", reporting_period_of(F.col("run_date"), F.col("period_override")).alias("period"))


def export_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly export file name of each job request."""
    r = read_run_requests(spark, base_dir)
    period = reporting_period_of(F.col("run_date"), F.col("period_override"))
    return r.select("run_id", period.alias("period")).select(
        "run_id", "period", export_name_of(F.col("period")).alias("export_name")
    )
