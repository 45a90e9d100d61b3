"""Exact duplicates: documents whose texts are the same but for the amount of white space.

Copies are combined in three stages, each of which compares the full texts. A task first
combines the copies in its own part of the table, so it passes on one row for each text
however often that occurs. These rows are merged by digest and salt, where the salt spreads
the parts of a very common text over many tasks. The salts' winners are then merged into one
row for each text. Only the digest goes back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.places import with_places
from shoplens.session import materialized

SALTS = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digested(docs: DataFrame, place: Column, id_col: str, text_col: str) -> DataFrame:
    text = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"), place.alias("row"))
    return text.withColumn("digest", F.unhex(F.sha2("content", 256)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per document: id, row, keep_id, group_size, kept, text_sha256.

    Of equal texts the document with the smallest id stays, a NULL id last; among rows that
    share that id too, the first one in the table. ``row`` says where the row is stored, so the
    same one stays however the table is divided among tasks. Other columns are ignored; an empty
    table gives an empty one.
    """
    docs, place = with_places(docs)
    return _copies(docs, place, id_col, text_col, salts)


def _copies(docs: DataFrame, place: Column, id_col: str, text_col: str, salts: int = SALTS) -> DataFrame:
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    rows = _digested(docs, place, id_col, text_col)
    parts = rows.select(
        "digest", "content", order.alias("first"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt")
    )
    merged = parts.groupBy("digest", "content", "salt").agg(F.min("first").alias("first"), F.count("*").alias("copies"))
    texts = merged.groupBy("digest", "content").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
    # Two texts with one SHA-256 digest would need each other's rows told apart below.
    groups = texts.groupBy("digest").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.count("*").alias("texts")
    )
    groups = groups.where("copies > 1").select(
        "digest", "copies",
        F.when(F.col("texts") == 1, F.col("first")).otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest"))).alias("first"),
    )
    # Stored on their own, the groups leave Spark free to split the join at a very common text.
    found = rows.select("id", "row", "digest").join(materialized(groups), "digest", "left")
    return found.select(
        F.col("id").alias(id_col),
        "row",
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their own columns."""
    docs, place = with_places(docs)
    dropped = _copies(docs, place, id_col, text_col).where("NOT kept").select("row")
    rows = docs.select(F.struct("*").alias("doc"), place.alias("row"))
    return rows.join(dropped, "row", "left_anti").select("doc.*")
