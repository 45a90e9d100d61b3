"""Finding and removing benchmark passages in training documents.

Every window of ``WINDOW`` consecutive words of a benchmark item is a test n-gram; an item
of fewer words, but not none, is one n-gram. The n-grams' hashes go to all executors, which
slide the same window over every document, look each window up, and compare the words
themselves on a hit. Case (A-Z) and punctuation don't count.

Benchmarks are small and fixed, but their size is not taken for granted: items are sent in
blocks of about ``BLOCK_CHARS`` characters, and a larger benchmark takes further passes over
the documents, whose hits add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import ALPHANUMERIC, Words, find_words, text_blocks, window_hash, windows
from shoplens.session import materialized

WINDOW = 10
BLOCK_CHARS = 400_000  # about 100 MB of n-grams in each Python process
HITS = "leak_items array<string>, leak_spans array<struct<start: long, end: long>>, n_words long, n_hit long"


class TestNgrams:
    """The n-grams of some benchmark items, by hash."""

    def __init__(self, items: pa.Table, size: int) -> None:
        self.found: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
        self.sizes: set[int] = set()
        for row, data, offsets in text_blocks(items["text"]):
            words = find_words(data, offsets, ALPHANUMERIC)
            names = items["item"].slice(row, len(offsets) - 1).to_pylist()
            for name, a, b in zip(names, words.first[:-1], words.first[1:]):
                n = min(size, b - a)
                for at in range(a, b - n + 1) if n else ():
                    key = int(window_hash(words.hashes[at:at + n]))
                    self.found.setdefault(key, {}).setdefault(words.text(at, at + n), set()).add(name or "")
                    self.sizes.add(int(n))
        self.hashes = np.array(sorted(self.found), dtype=np.uint64)
        self.coarse = np.zeros(1 << 20, dtype=bool)
        self.coarse[self.hashes >> np.uint64(44)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, set[str]]]:
        """(text, first word, word after the last, items) of every n-gram in the texts."""
        for size in self.sizes:
            text, at, hashes = windows(words, size, short=False)
            maybe = np.flatnonzero(self.coarse[hashes >> np.uint64(44)])
            maybe = maybe[np.isin(hashes[maybe], self.hashes)]
            for i in maybe:
                items = self.found[int(hashes[i])].get(words.text(at[i], at[i] + size))
                if items:
                    yield int(text[i]), int(at[i]), int(at[i]) + size, items


def _scan(shared, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = shared.value
        for batch in batches:
            for row, data, offsets in text_blocks(batch["_text"]):
                words = find_words(data, offsets, ALPHANUMERIC)
                n = len(offsets) - 1
                part = batch.slice(row, n)
                items = [set(x or ()) for x in part["_items"].to_pylist()]
                hit = np.zeros(len(words.start), dtype=bool)
                for text, a, b, names in ngrams.hits(words):
                    items[text] |= names
                    hit[a:b] = True
                for text, earlier in enumerate(part["_spans"].to_pylist()):
                    for span in earlier or ():
                        a, b = np.searchsorted(words.start, [offsets[text] + span["start"], offsets[text] + span["end"]])
                        hit[a:b] = True
                sums = np.concatenate([[0], np.cumsum(hit)])
                n_hit = sums[words.first[1:]] - sums[words.first[:-1]]
                spans = [[] for _ in range(n)]
                for text in np.flatnonzero(n_hit):
                    a, b = words.first[text], words.first[text + 1]
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
                    spans[text] = [
                        {"start": int(words.start[a + x] - offsets[text]), "end": int(words.end[a + y - 1] - offsets[text])}
                        for x, y in zip(edge[::2], edge[1::2])
                    ]
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in keep]
                    + [pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(spans, pa.list_(span)),
                       pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64())],
                    names=[*keep, "leak_items", "leak_spans", "n_words", "n_hit"],
                )

    return run


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """The columns ``keep`` of every document, and what it has of the benchmark.

    Added are leak_items (ids of the items found, sorted as strings), leak_spans (their
    places as byte ranges of the UTF-8 text), n_words and n_hit (words in such places). A
    column of ``keep`` with one of these names is replaced. NULL and empty texts have no
    words; a benchmark without words hits nothing; items that share an id count as one.
    """
    keep = [c for c in keep if c not in ("leak_items", "leak_spans", "n_words", "n_hit")]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text != ''").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    found = docs.select(*keep, F.col(text_col).cast("string").alias("_text"), F.lit(None).cast("array<string>").alias("_items"),
                        F.lit(None).cast("array<struct<start: long, end: long>>").alias("_spans"))
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(TestNgrams(block, window))
        last = i == blocks - 1
        carry = keep if last else [*keep, "_text"]
        schema = ", ".join(x for x in (columns, "" if last else "_text string", HITS) if x)
        found = found.mapInArrow(_scan(shared, carry), schema)
        if not last:
            found = materialized(found).select(*carry, F.col("leak_items").alias("_items"), F.col("leak_spans").alias("_spans"))
    return found


def _cut(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    data, kept, at = text.encode(), [], 0
    for span in spans:
        kept.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]]).decode()


def remove_leaks(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, text_col: str = "text") -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    Drops every document that holds such a passage or, without ``whole_documents``, cuts the
    passages out of the texts and keeps the documents.
    """
    found = find_leaks(docs.select(F.struct("*").alias("row")), benchmark, ["row"], text_col=f"row.{text_col}")
    if whole_documents:
        return found.where("n_hit = 0").select("row.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"]
            texts = [_cut(t, s) for t, s in zip(rows.field(text_col).to_pylist(), batch["leak_spans"].to_pylist())]
            columns = [pa.array(texts, pa.string()) if f.name == text_col else rows.field(f.name) for f in rows.type]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in rows.type])

    return found.select("row", "leak_spans").mapInArrow(cut, docs.schema)
