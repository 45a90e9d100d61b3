"""Removing passages that occurred before, in the same or in another document.

A document is cut into sentences, and every run of several consecutive sentences is hashed:
from each sentence on, and up to each sentence, the shortest run with at least
``RUN_SENTENCES`` sentences and ``RUN_WORDS`` words. Runs that occur in several documents stay
in the one with the smallest id; elsewhere, all sentences that such a run covers are removed.
A run that recurs within a document stays where it occurs first.

Sentences end at a full stop, question or exclamation mark before white space, and at line
ends. One of more than ``SENTENCE_WORDS`` words counts as several, so that text without marks,
lists and tables are covered too. It is divided before each word whose hash, taken with the
next word, is the smallest within ``REACH`` words. That doesn't depend on where the sentence
begins, so a passage is divided in the same places wherever it stands. Where words repeat and
none is the smallest, every ``PIECE_WORDS`` words are a piece. Case (A-Z) and white space
don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.places import with_places
from shoplens.llm.words import SPACED, Words, find_words, hash_ranges, mix, text_blocks
from shoplens.session import materialized

RUN_SENTENCES = 3
RUN_WORDS = 25
SENTENCE_WORDS = 12
REACH = 2  # with more, pieces get so long that some passages of 50 words hold no whole run
PIECE_WORDS = 24

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?")] = True


def _places(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its place in its sentence and the length of that."""
    begins = np.flatnonzero(opens)
    lengths = np.diff(np.append(begins, len(opens)))
    return np.arange(len(opens)) - np.repeat(begins, lengths), np.repeat(lengths, lengths)


def _lows(hashes: np.ndarray) -> np.ndarray:
    """Which words begin the smallest pair within ``REACH`` words, the first one of equals."""
    top = np.iinfo(np.uint64).max
    pairs = mix(hashes + np.uint64(31) * np.append(hashes[1:], np.uint64(0)))
    padded = np.concatenate([np.full(REACH, top), pairs, np.full(REACH, top)])
    near = np.lib.stride_tricks.sliding_window_view(padded, len(pairs))
    return (pairs < near[:REACH].min(axis=0)) & (pairs <= near[REACH + 1:].min(axis=0))


class Runs:
    """Sentences and runs of a block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        words = find_words(data, offsets, SPACED)
        n = len(words.start)
        texts = len(offsets) - 1
        lines = np.concatenate([[0], np.cumsum(words.data == ord("\n"))])
        opens = np.ones(n, dtype=bool)
        opens[1:] = _ENDS[words.data[words.end[:-1] - 1]] | (lines[words.start[1:]] > lines[words.end[:-1]])
        opens[words.first[:-1][words.counts > 0]] = True
        if n:
            place, length = _places(opens)
            opens |= _lows(words.hashes) & (place >= REACH) & (length > SENTENCE_WORDS)
        self.words = words
        self.at = np.flatnonzero(_places(opens)[0] % PIECE_WORDS == 0)  # first word of each sentence
        self.first = np.searchsorted(self.at, words.first)  # first sentence of each text
        sums = np.append(self.at, n)  # words before each sentence
        text = np.repeat(np.arange(texts), np.diff(self.first))
        order = np.arange(len(self.at))
        down = np.maximum(np.searchsorted(sums, sums[:-1] + RUN_WORDS), order + RUN_SENTENCES)
        up = np.minimum(np.searchsorted(sums, sums[1:] - RUN_WORDS, side="right") - 1, order - RUN_SENTENCES + 1)
        a = np.concatenate([order, up])
        b = np.concatenate([down, order + 1])
        text = np.concatenate([text, text])
        fits = (a >= self.first[text]) & (b <= self.first[text + 1])
        runs = np.unique((a[fits] << 32) | b[fits])
        self.a, self.b = runs >> 32, runs & 0xFFFFFFFF
        self.text = np.searchsorted(self.first, self.a, side="right") - 1
        self.hashes = hash_ranges(words.hashes, sums[self.a], sums[self.b]).view(np.int64)

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """Which sentences the given runs cover."""
        edges = np.zeros(len(self.at) + 1, dtype=np.int64)
        np.add.at(edges, self.a[repeated], 1)
        np.add.at(edges, self.b[repeated], -1)
        return np.cumsum(edges[:-1]) > 0


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of every text."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            runs = Runs(data, offsets)
            order = np.lexsort((runs.hashes, runs.text))
            text, hashes = runs.text[order], runs.hashes[order]
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            ids = batch["id"].slice(row, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new]), ids.take(pa.array(text[new]))], names=["run", "id"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the sentences that repeated runs cover."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            n = len(offsets) - 1
            part = batch.slice(row, n)
            runs = Runs(data, offsets)
            repeated = np.ones(len(runs.a), dtype=bool)
            _, firsts = np.unique(np.stack([runs.text, runs.hashes]), axis=1, return_index=True)
            repeated[firsts] = False
            edges = np.searchsorted(runs.text, np.arange(n + 1))
            for text, known in enumerate(part["runs"]):
                if known.is_valid:
                    own = slice(edges[text], edges[text + 1])
                    repeated[own] |= np.isin(runs.hashes[own], known.values.to_numpy())
            gone = runs.covered(repeated)
            counts = np.diff(np.concatenate([[0], np.cumsum(gone)])[runs.first])
            texts = part["text"].to_pylist()
            starts = runs.words.start[runs.at]
            removed_words = np.zeros(n, dtype=np.int64)
            for text in np.flatnonzero(counts):
                a, b = runs.first[text], runs.first[text + 1]
                ends = np.append(starts[a + 1:b], offsets[text + 1])
                texts[text] = b"".join(data[x:y].tobytes() for x, y, out in zip(starts[a:b], ends, gone[a:b]) if not out).decode().strip()
                removed_words[text] = np.diff(np.append(runs.at[a:b], runs.words.first[text + 1]))[gone[a:b]].sum()
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(np.diff(runs.first), pa.int64()), pa.array(counts, pa.int64()), pa.array(removed_words), pa.array(texts, pa.string())],
                names=["row", "n_sentences", "n_removed", "words_removed", "text"],
            )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, their texts without repeated passages.

    Added are n_sentences, n_removed (sentences) and words_removed; a column with one of these
    names is replaced. Every document stays, if need be with an empty text. Rows that share an
    id count as one document; a NULL id comes after all others. A NULL text stays NULL, and a
    text shorter than a run keeps all its sentences.
    """
    added = ["n_sentences", "n_removed", "words_removed"]
    others = [c for c in docs.columns if c != text_col and c not in added]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    docs, place = with_places(docs)
    last = F.lit(1 << 62) + F.pmod(F.xxhash64(place), F.lit(1 << 61))
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).cast("string").alias("text"), row.alias("row")
    )
    runs = texts.select("id", "text").mapInArrow(_runs, "run long, id long")
    repeated = runs.groupBy("run").agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1")
    # Stored on their own, they leave Spark free to split the join at a very common passage.
    later = runs.join(materialized(repeated.select("run", "first")), "run").where("id != first").groupBy("id").agg(F.collect_set("run").alias("runs"))
    kind = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    cleaned = texts.join(later, "id", "left").mapInArrow(
        _without, f"row {kind}, n_sentences long, n_removed long, words_removed long, text string"
    )
    columns = [F.col("text").alias(text_col) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c not in added]
    return cleaned.select(*columns, *added)
