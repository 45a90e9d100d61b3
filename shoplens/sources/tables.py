"""Typed reads of the input tables.

Every reader selects the declared columns and casts them to the agreed types, so a source
that stores, say, counts as decimals still yields the declared table. Parquet readers keep predicate
pushdown and column pruning: callers filter and select after the read and Catalyst
pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema when one is known."""
    schema = schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is None:
        return reader.parquet(table_path(base_dir, name))
    # The files' own schema comes from one footer; a declared one would fail on other types.
    return conform(reader.parquet(table_path(base_dir, name)), schema)


def read_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "domain_facts")


def read_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "domain_categories")


def read_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fact_deliveries")


def read_generation_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "generation_log")


def read_run_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_requests")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a relational table over JDBC and conform it to ``schema``.

    ``predicates`` (one WHERE clause per partition, for example one per month) split
    the read into parallel range queries; filters applied afterwards are pushed into
    each query by Spark's JDBC source.
    """
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, schema)
