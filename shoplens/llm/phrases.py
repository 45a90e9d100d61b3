"""Phrases whose words occur together more often than chance would have it.

The texts' runs of ``LONGEST`` words are the edges of a de Bruijn graph: each leads from the node
of its first words to that of its last ones. Only these longest runs are counted. Every word begins
exactly one of them, or a shorter one where its piece of text ends. So the number of times that a
shorter phrase occurs is the flow through its node: the edges that begin with it and the piece ends
that do.

Most runs of words are rare and can't matter. A first pass over the texts counts words and pairs of
neighbours by hash; the common ones go into a filter of fixed size, and an edge ends before the first
pair or word that isn't in it. The filter never leaves out a common pair. Where it lets a rare one
pass, the edge is longer than it need be and the counts are the same.

A phrase that always goes on in the same way is an inner node of an unary path, which is compacted to
its longest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.blocks import BLOCK_BYTES
from shoplens.llm.words import Words, find_words, mix, text_blocks
from shoplens.session import materialized

LONGEST = 5
FILTER_WORDS = 1 << 21  # of 64 bits each, 16 MB

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_INSIDE = np.ones(256, dtype=bool)
_INSIDE[list(b" \t" + _BREAKS)] = False
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(_BREAKS)] = True


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a block, the text of each, and whether the next one is in the same piece."""
    words = find_words(data, offsets, _INSIDE)
    text = np.repeat(np.arange(len(offsets) - 1), words.counts)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[words.data])])
    joined = np.zeros(len(text), dtype=bool)
    joined[:-1] = (text[1:] == text[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
    return words, text, joined


def _keys(words: Words, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of each pair with the next word, in the language of the text."""
    one = mix(words.hashes + langs)
    return one, mix(one * np.uint64(31) + np.append(words.hashes[1:], np.uint64(0)))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang_hash"].to_numpy().view(np.uint64)
        for row, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
            words, text, joined = _pieces(data, offsets)
            one, two = _keys(words, langs[row + text])
            keys, counts = np.unique(np.concatenate([one, two[joined]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int32())], names=["key", "n"])


def _filter(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each word and pair that occurs ``least`` times; at most ``FILTER_WORDS`` rows reach the driver."""
    common = texts.mapInArrow(_count_pairs, "key long, n int").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod("key", F.lit(64 * FILTER_WORDS))
    bits = common.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    found = bits.toArrow()
    words = np.zeros(FILTER_WORDS, dtype=np.uint64)
    words[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def _has(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys.view(np.int64) % (64 * len(words))
    return (words[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1


def _edges(shared):
    """The longest runs of common words from each word on, equal ones of a block as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang_hash"].to_numpy().view(np.uint64)
            for row, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                words, text, joined = _pieces(data, offsets)
                one, two = _keys(words, langs[row + text])
                n = len(one)
                common = _has(shared.value, one)
                joined &= common & _has(shared.value, two)
                length = common.astype(np.int64)
                onwards = joined.copy()
                key, check = np.where(common, one, langs[row + text]), words.hashes * common
                for i in range(1, LONGEST):
                    # Whether the run from each word on has an i-th further word.
                    length += onwards
                    at = np.flatnonzero(onwards)
                    key[at] = mix(key[at] * np.uint64(31) + words.hashes[at + i])
                    check[at] = check[at] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[at + i]
                    onwards[:n - i] &= joined[i:]
                    onwards[n - i:] = False
                _, first, which, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                # Different runs with one hash are told apart by another and stay rows of their own.
                alone = np.flatnonzero(check != check[first[which]])
                np.subtract.at(counts, which[alone], 1)
                first, counts = np.append(first, alone), np.append(counts, np.ones(len(alone), dtype=np.int64))
                raw, start, end = words.data.tobytes(), words.start.tolist(), words.end.tolist()
                phrases = [b" ".join([raw[start[j]:end[j]] for j in range(i, i + k)]).decode() for i, k in zip(first.tolist(), length[first].tolist())]
                lang = batch["lang"].take(pa.array(row + text[first]))
                yield pa.RecordBatch.from_arrays([lang, pa.array(phrases, pa.string()), pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])

    return run


def _first_words(phrase: Column, n: Column | int) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), F.lit(n) if isinstance(n, int) else n)


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100) -> DataFrame:
    """How often each phrase of up to ``LONGEST`` words occurs, if at least ``least`` times: lang, phrase, size, a.

    Words are runs of anything but blanks and tabs within pieces of text, which ``.,;:!?`` and line
    ends divide; A-Z count as a-z. Occurrences may overlap. The empty phrase, of size 0, has the
    number of all words of the language. A NULL language is ``und``; a NULL or empty text has no words.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_filter(texts, least))
    edges = texts.mapInArrow(_edges(shared), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    # The flow through a node is what begins with its words.
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    flows = materialized(edges.withColumn("size", size)).select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), "size")).alias("k"))
    flows = flows.select("lang", F.when(F.col("k") == 0, "").otherwise(_first_words(F.col("phrase"), F.col("k"))).alias("phrase"), "k", "n")
    counts = flows.groupBy("lang", "phrase", F.col("k").alias("size")).agg(F.sum("n").alias("a"))
    return materialized(counts.where(f"a >= {least} OR size = 0"))


def find_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Candidates are phrases of 2 to ``LONGEST`` words that occur ``a >= least`` times. Cut in two, the
    first part occurs ``l`` times and the rest ``r`` times, and the score is floor(1000 a n / (l r)),
    where ``n`` counts the language's words; the cut with the lowest score counts, the first one of
    equals. A candidate within a longer one that occurs as often is left out. Ranks are by score
    and a, both descending, then by the phrase's bytes. See ``phrase_counts`` for words and counts.
    """
    counts = phrase_counts(docs, text_col, lang_col, least)
    phrases = counts.where("size > 1")
    # A phrase within a longer one that is as frequent is also within one that is a word longer.
    shorter = F.array(_first_words(F.col("phrase"), F.col("size") - 1), _first_words(F.col("phrase"), 1 - F.col("size")))
    inner = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").distinct()
    ends = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = ends.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _first_words(F.col("phrase"), F.col("k"))).withColumn("right", _first_words(F.col("phrase"), F.col("k") - F.col("size")))
    parts = counts.where("size > 0").select("lang", "phrase", "a")
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    cuts = cuts.join(counts.where("size = 0").select("lang", F.col("a").alias("n")), "lang")
    score = F.expr("(1000 * CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(15, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
