"""Jobs that store, publish or export tables and return what was written, read back.

Outputs go under a fresh folder of the session's shared checkpoint folder unless an
output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import export_name as export_name_of
from shoplens.operators import descriptions as D
from shoplens.operators import metrics as M
from shoplens.operators.descriptions import final_results
from shoplens.operators.history import monthly_totals
from shoplens.plans.monthly import DEFAULT_PERIOD
from shoplens.session import work_dir
from shoplens.sources import ingest
from shoplens.sources.exports import publish, read_csv, write_csv
from shoplens.sources.tables import read_categories, read_facts, read_generation_log

EXPORT_SCHEMA = T.StructType([T.StructField("domain", T.StringType()), T.StructField("description", T.StringType())])
STORED_SCHEMA = T.StructType(
    [
        T.StructField("period", T.DateType()),
        T.StructField("domain", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def scan_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact row with the declared types."""
    return read_facts(spark, base_dir)


def scan_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category row with the declared types."""
    return read_categories(spark, base_dir)


def ingest_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store usable facts partitioned by month (quarantining the rest); return them."""
    out = out_dir or work_dir(spark, "facts")
    ingest.store_facts(read_facts(spark, base_dir), f"{out}/facts", f"{out}/quarantine")
    return ingest.read_stored_facts(spark, f"{out}/facts")


def ingest_categories(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the category list without repeated rows; return the stored rows."""
    out = out_dir or work_dir(spark, "categories")
    ingest.store_categories(read_categories(spark, base_dir), f"{out}/categories")
    return spark.read.parquet(f"{out}/categories").select("domain", "category", "country")


def export_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the usable descriptions as CSV with a header and read them back."""
    out = out_dir or work_dir(spark, "descriptions-csv")
    latest = D.latest_descriptions(read_generation_log(spark, base_dir))
    write_csv(latest.select("period", "domain", "category", "description"), f"{out}/descriptions")
    return read_csv(spark, f"{out}/descriptions", STORED_SCHEMA)


def export_rows(spark: SparkSession, base_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Usable descriptions with the export order key (the domain's month revenue)."""
    facts = read_facts(spark, base_dir)
    latest = D.latest_descriptions(read_generation_log(spark, base_dir))
    if periods is not None:
        latest = latest.join(periods, "period", "left_semi")
    revenue = monthly_totals(facts).select(
        F.col("period").alias("_p"), F.col("domain").alias("_d"), F.col("revenue").alias("_rev")
    )
    j = latest.join(revenue, (latest["period"] == revenue["_p"]) & (latest["domain"] == revenue["_d"]), "left")
    return j.select(
        "period", "domain", "category", "description",
        F.coalesce(F.col("_rev"), F.lit(0)).alias("_rev"),
        export_name_of(F.col("period")).alias("export_name"),
    )


def export_order() -> list:
    """Export order: the domain's month revenue, highest first, then domain, then category."""
    return [F.col("_rev").desc(), F.col("domain").asc_nulls_first(), F.col("category").asc_nulls_first()]


def publish_month(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD, out_dir: str | None = None
) -> DataFrame:
    """Publish the month's descriptions as ``<out>/<yyyy-MM>-descriptions.csv``.

    Rows are written highest revenue first. Only that month's folder is replaced, and
    only when the month has at least one description; otherwise the job fails and any
    earlier export stays.
    """
    out = out_dir or work_dir(spark, "exports")
    p = M.as_date(period)
    rows = export_rows(spark, base_dir).where(F.col("period") == F.lit(p)).orderBy(*export_order())
    paths = publish(spark, rows.select("domain", "description", "export_name"), out)
    if not paths:
        raise RuntimeError(f"no usable descriptions for {p}; the earlier export is kept")
    return read_csv(spark, paths[0], EXPORT_SCHEMA)


def publish_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every month that has descriptions, each as ``<yyyy-MM>-descriptions.csv``.

    All months are written in one job. Months without descriptions keep any earlier export.
    """
    out = out_dir or work_dir(spark, "exports")
    rows = export_rows(spark, base_dir).orderBy(F.col("export_name"), *export_order())
    paths = publish(spark, rows.select("domain", "description", "export_name"), out)
    if not paths:
        raise RuntimeError("no usable descriptions; earlier exports are kept")
    month = F.regexp_extract("_metadata.file_path", r"(\d{4}-\d{2})-descriptions\.csv", 1)
    back = read_csv(spark, paths, EXPORT_SCHEMA)
    return back.select(F.to_date(F.concat(month, F.lit("-01"))).alias("period"), "domain", "description")


def merge_generation_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the stored results as result batches into one table, twice.

    The stored table holds one row per request; merging the same batches again
    leaves it unchanged. Each merge writes a new version folder, so a failed merge
    never damages the version it read.
    """
    out = out_dir or work_dir(spark, "results")
    log = read_generation_log(spark, base_dir)
    first = f"{out}/v1"
    upsert(spark, None, log, first)
    second = f"{out}/v2"
    upsert(spark, first, log, second)
    return spark.read.parquet(second)


def upsert(spark: SparkSession, current_dir: str | None, batch: DataFrame, new_dir: str) -> None:
    """Merge ``batch`` into the table at ``current_dir`` and write it to ``new_dir``."""
    cols = D.LOG_COLUMNS
    merged = batch.select(*cols)
    if current_dir is not None:
        merged = spark.read.parquet(current_dir).select(*cols).unionByName(merged)
    final_results(merged).write.mode("errorifexists").parquet(new_dir)
