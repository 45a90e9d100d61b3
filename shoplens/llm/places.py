"""A lasting name for each row of a table, whatever way the table is read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialized


def with_places(docs: DataFrame) -> tuple[DataFrame, Column]:
    """The table, and each row's file and position in it.

    Unlike ``monotonically_increasing_id``, these stay the same when a later read divides the files
    in another way, as Spark does when executors come or go. Rows that don't come straight from
    Parquet files are stored first.
    """
    try:
        return docs, _place(docs)
    except AnalysisException:
        docs = materialized(docs)
        return docs, _place(docs)


def _place(docs: DataFrame) -> Column:
    file = docs.metadataColumn("_metadata")
    place = F.struct(file["file_path"].alias("file"), file["row_index"].alias("at"))
    docs.select(place)  # fails here for other sources
    return place
