"""The jobs of this package over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontaminate import find_leaks
from shoplens.llm.exact_duplicates import exact_duplicates
from shoplens.llm.language import fit_languages, identify_languages
from shoplens.llm.licenses import find_licenses
from shoplens.llm.main_text import extract_main_text
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.passages import remove_repeated_passages
from shoplens.llm.phrases import find_phrases
from shoplens.llm.recurrent import score_texts
from shoplens.llm.token_alignment import rate_links, tokenizer_file
from shoplens.llm.url_rules import judge_addresses
from shoplens.sources.tables import read_table

# Verdict, host and beginning of the path.
URL_RULES = """
    SELECT * FROM VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
    AS rules(verdict, host, path)
"""


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the address rules on every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_addresses(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how much of it, and which items, stem from the benchmark."""
    found = find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the copy that stays, the number of copies and the text's digest."""
    return exact_duplicates(read_table(spark, sf_dir, "documents")).drop("row")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the group of near-duplicates by four-word shingles, and whether it stays."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its words a mix of the sources takes."""
    report, _ = mix_sources(read_table(spark, sf_dir, "documents"))
    return report.select("doc_id", "size", "source_size", "target", "taken")


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages that an earlier one has, and how much was removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def license_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return find_licenses(read_table(spark, sf_dir, "documents"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how the tokens of two vocabularies align, and how common the links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    rated = rate_links(read_table(spark, sf_dir, "documents").select("doc_id", "text"), *files)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_phrases(read_table(spark, sf_dir, "documents").select("text", "lang"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable a language model finds every document; a seventh is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
