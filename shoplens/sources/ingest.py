"""Ingestion of delivered files into stored tables.

Facts are split into usable rows and a quarantine with a reason, and stored by month, so a
reader of one month opens only that month's folder, however many files delivered it. A rerun
over the same delivery changes nothing. Categories are stored without exact repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.facts import FACT_COLUMNS, unusable_reason
from shoplens.session import materialized


def split_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with a ``reason`` column)."""
    tagged = facts.withColumn("reason", unusable_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _delivery() -> Column:
    """What a row was delivered with: its file or, if it names none, the time it was loaded."""
    unnamed = F.concat(F.lit("unnamed-"), F.coalesce(F.date_format("loaded_at", "yyyyMMddHHmmssSSSSSS"), F.lit("undated")))
    return F.coalesce("source_file", unnamed).alias("delivery")


def _write_months(rows: DataFrame, table_dir: str, mode: str, replaced: str = "dynamic") -> None:
    writer = rows.hint("rebalance", "month").write.mode(mode).option("partitionOverwriteMode", replaced)
    writer.partitionBy("month").parquet(table_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def _put_months(spark: SparkSession, schema: T.StructType, table_dir: str) -> None:
    """Let the months that were completed in ``<table_dir>.months`` take their place in the table.

    That folder is emptied last. If a run stops before, the next one does this again, so the
    other files of such a month lose no rows.
    """
    waiting = f"{table_dir}.months"
    if not _exists(spark, f"{waiting}/_SUCCESS"):
        return
    months = spark.read.schema(schema).parquet(waiting)
    if not months.isEmpty():
        _write_months(months, table_dir, "overwrite")
        _write_months(spark.createDataFrame([], schema), waiting, "overwrite", "static")


def _store_deliveries(rows: DataFrame, table_dir: str) -> None:
    """Add rows to their months, in place of those that the same file delivered for the same month before.

    Rows of new files are appended. Only months in which a file is replaced are written anew.
    """
    spark, table_dir = rows.sparkSession, table_dir.rstrip("/")
    month = F.coalesce(F.trunc(F.col("date"), "month"), F.lit("1900-01-01").cast("date"))
    placed = rows.withColumn("month", month)
    _put_months(spark, placed.schema, table_dir)
    if _exists(spark, table_dir):
        stored = spark.read.schema(placed.schema).parquet(table_dir)
        new = materialized(placed.select("month", _delivery()).distinct())
        known = stored.select("month", _delivery()).distinct()
        if "delivery" in stored.columns:  # a table that has a folder for each file gets one for each month
            known = known.select("month")
        else:
            known = known.join(new, ["month", "delivery"], "left_semi").select("month")
        # There are as many months as the calendar has; as literals they reach the scans.
        if months := [r["month"] for r in known.distinct().collect()]:
            again = F.col("month").isin(months)
            kept = stored.where(again).withColumn("delivery", _delivery()).join(new, ["month", "delivery"], "left_anti")
            whole = kept.select(*placed.columns).union(placed.where(again))
            _write_months(whole, f"{table_dir}.months", "overwrite", "static")
            _put_months(spark, placed.schema, table_dir)
            placed = placed.where(~again)
    _write_months(placed, table_dir, "append")


def store_facts(facts: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write usable facts by month, and the quarantine beside them.

    Both writes replace only what the same file delivered for the same month before. A late
    or restated file adds to its month, and storing a file again changes nothing. Rows that
    name no file count as delivered together when they were loaded at the same time.
    """
    good, bad = split_facts(facts)
    _store_deliveries(good, table_dir)
    _store_deliveries(bad, quarantine_dir)


def read_stored_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*FACT_COLUMNS)


def store_categories(categories: DataFrame, table_dir: str) -> None:
    """Write the category list without exact repeats (NULLs compare equal)."""
    categories.select("domain", "category", "country").distinct().write.mode("overwrite").parquet(table_dir)
