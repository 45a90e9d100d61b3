"""From raw documents to a training mix.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from a folder and applies the
stages in order; each works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.decontaminate import remove_leaks
from shoplens.llm.exact_duplicates import drop_exact_duplicates
from shoplens.llm.language import drop_unknown_languages, fit_languages
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_duplicates import drop_near_duplicates
from shoplens.session import materialized
from shoplens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are in; the others go."""
    return drop_unknown_languages(docs, fit_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and in which slot it first does."""
    report, _ = mix_sources(docs)
    return report.drop("row")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_content),
    ("decontamination", unseen_benchmark),
    ("source mix", weighted_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
