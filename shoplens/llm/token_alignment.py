"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizations cut the same bytes, so wherever a token of one and a token of the other end
at the same byte, the text splits into groups. The ends are two increasing lists. Each end of
the shorter list is looked up in the longer one by galloping: in steps that double, from the
last place on, then by bisection within the last step. Between two common ends, the differences
of the ranks say which tokens of both sides overlap.

``rate_links`` counts in how many documents two tokens are linked, that is, in one group. Pairs
that many documents share are good candidates for translating one vocabulary into the other.

Neither tokenizer joins a word to a space after it, so a block's texts are divided before the
spaces between words, and each distinct piece is tokenized and aligned once. ``byte_bpe`` is the
file of a byte-level BPE vocabulary, ``pieces`` one of a SentencePiece model that adds a space in
front and falls back to bytes. Executors open both by their paths.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.blocks import BLOCK_BYTES, key_rows, one_list, placed, stored, with_numbers
from shoplens.llm.words import text_blocks
from shoplens.session import materialized


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# How this kind of vocabulary divides a text before it joins bytes to tokens.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """The bytes of a vocabulary's tokens."""

    bytes_of: dict[int, bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(self.bytes_of.get(i, b"")) for i in range(max(self.bytes_of) + 1)], dtype=np.int64)

    def keeps(self, tokens: list[list[int]], raw: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which texts, given as their joined bytes and sizes, equal the bytes of their tokens."""
        ids = np.fromiter(chain.from_iterable(tokens), dtype=np.int64)
        first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)))])
        same = _sums(self.lengths[ids], first) == sizes
        if not same.all() or b"".join(map(self.bytes_of.__getitem__, ids.tolist())) != raw.tobytes():
            ends = np.concatenate([[0], np.cumsum(sizes)])
            for i in np.flatnonzero(same):
                same[i] = b"".join(map(self.bytes_of.__getitem__, tokens[i])) == raw[ends[i]:ends[i + 1]].tobytes()
        return same


class ByteTokens(Tokens):
    """A byte-level BPE vocabulary whose special tokens count as ordinary text.

    Its ids follow the order of its merges, so they serve as the ranks that tiktoken needs, which
    encodes short pieces several times as fast as the library that the file is made for.
    """

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        # Printable Latin-1 characters stand for their own byte, the others in order for 256 and up.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in own]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in model["added_tokens"]}
        vocabulary = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        ranks = {token: i for i, token in self.bytes_of.items()}
        self.encoder = Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(t) for t in texts]


class PieceTokens(Tokens):
    """A SentencePiece vocabulary. Texts begin with the space that the model adds itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.encoder = SentencePieceProcessor(model_file=path)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.bytes_of = {
            i: bytes([int(p[1:-1], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        }

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.encoder.encode([t[1:] for t in texts], num_threads=1)


_byte_tokens = lru_cache(maxsize=2)(ByteTokens)
_piece_tokens = lru_cache(maxsize=2)(PieceTokens)


def gallop(b: np.ndarray, ends: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Where in the increasing list ``b`` each of ``ends`` belongs, at ``low`` or after it.

    All are searched at once: in steps that double until an element isn't smaller, then by
    bisection within the last step.
    """
    last = np.append(b, np.iinfo(b.dtype).max)
    low, high, step = low.copy(), low.copy(), 1
    ahead = np.flatnonzero(last[high] < ends)
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, len(b))
        step *= 2
        ahead = ahead[last[high[ahead]] < ends[ahead]]
    between = np.flatnonzero(low < high)
    while len(between):
        middle = (low[between] + high[between]) >> 1
        smaller = last[middle] < ends[between]
        low[between[smaller]] = middle[smaller] + 1
        high[between[~smaller]] = middle[~smaller]
        between = between[low[between] < high[between]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places (in a, in b) of the elements that two increasing lists share.

    The shorter list's elements gallop through the longer one, each from where one before it
    was found: first every 2^k-th element, then those halfway between, and so on.
    """
    if len(a) > len(b):
        return common_ends(b, a)[:, ::-1]
    place = np.zeros(len(a) + 1, dtype=np.int64)  # of a's elements, after a 0
    stride = 1 << len(a).bit_length()
    while stride:
        turn = np.arange(stride, len(a) + 1, 2 * stride)
        place[turn] = gallop(b, a[turn - 1], place[turn - stride])
        stride >>= 1
    place = place[1:]
    same = np.flatnonzero(np.append(b, -1)[place] == a)
    return np.stack([same, place[same]], axis=1)


class Aligned:
    """The pieces of a block of texts, each distinct one tokenized both ways and aligned."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, byte_bpe: str, pieces: str) -> None:
        starts = np.zeros(len(data) + 1, dtype=bool)
        # A space between a visible ASCII character and anything but white space begins a piece.
        starts[1:-2] = (data[1:-1] == 32) & (data[:-2] > 32) & (data[:-2] < 127) & (data[2:] > 32)
        starts[offsets] = True
        cuts = np.flatnonzero(starts)
        self.first = np.searchsorted(cuts, offsets)  # first piece of each text
        texts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        coded = texts.dictionary_encode()
        self.piece = coded.indices.to_numpy()  # which distinct piece each one is
        distinct = coded.dictionary.to_pylist()
        tokenizers = _byte_tokens(byte_bpe), _piece_tokens(pieces)
        tokens = [t.encode(distinct) for t in tokenizers]
        sizes = np.diff(_offsets(coded.dictionary))
        raw = np.frombuffer("".join(distinct).encode(), dtype=np.uint8)
        self.whole = np.ones(len(distinct), dtype=bool)  # pieces whose tokens hold all their bytes
        for t, side in zip(tokenizers, tokens):
            self.whole &= t.keeps(side, raw, sizes)
        self.ids, ends = [], []
        for t, side in zip(tokenizers, tokens):
            ids = np.fromiter(chain.from_iterable(one for one, ok in zip(side, self.whole) if ok), dtype=np.int64)
            self.ids.append(ids)
            ends.append(np.cumsum(t.lengths[ids]))
        shared = common_ends(*ends)
        # Group g holds the tokens cuts[g] to cuts[g + 1] of each side.
        self.cuts = np.concatenate([[[0, 0]], shared + 1])
        piece_ends = np.concatenate([[0], np.cumsum(np.where(self.whole, sizes, 0))])
        self.groups = np.searchsorted(ends[0][shared[:, 0]], piece_ends, side="right")  # first group of each distinct piece

    def usable(self) -> np.ndarray:
        """Which texts have tokens: those with no piece that lost bytes."""
        return (_sums((~self.whole)[self.piece], self.first) == 0) & (np.diff(self.first) > 0)


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that begin at ``first``; the last element ends them."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])


def _padded(docs: DataFrame, text_col: str):
    text = F.col(text_col).cast("string")
    return F.when(text != "", F.concat(F.lit(" "), text)).alias("text")


def _joined(texts: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """The texts of each stretch between two ``ends``, joined."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), texts), mark)


def _listed(found: Aligned) -> list[pa.Array]:
    """For each text, the numbers of tokens of both sides and of groups, and the groups as text."""
    a, b = (_joined(pa.array(ids).cast(pa.string()), found.cuts[:, i], ",") for i, ids in enumerate(found.ids))
    pieces = _joined(pc.binary_join_element_wise(a, b, "|"), found.groups, ";")
    usable = found.usable()
    texts = _joined(pieces.take(pa.array(found.piece)), found.first, ";")
    texts = pc.if_else(pa.array(usable), texts, "")
    counts = [np.diff(found.cuts[found.groups][:, side]) for side in (0, 1)] + [np.diff(found.groups)]
    return [pa.array(_sums(c[found.piece], found.first) * usable) for c in counts] + [texts]


def _describe(byte_bpe: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                listed = _listed(Aligned(data, offsets, byte_bpe, pieces))
                rows = batch["row"].slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([rows, *listed], names=["row", "n_a", "n_b", "n_groups", "groups"])

    return run


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` with n_a, n_b, n_groups and groups added.

    ``groups`` lists the token ids of every group in order, those of ``byte_bpe`` first, as in
    ``11,12|7;13|8,9``. ``n_a`` and ``n_b`` count the tokens of both sides. A text that is NULL or
    empty, or of whose bytes a tokenizer loses some, has no tokens: an empty list and zeros.
    Special tokens' names in a text are ordinary text. A column with an added name is replaced.
    """
    added = ["n_a", "n_b", "n_groups", "groups"]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row")
    rows = docs.select(row, _padded(docs, text_col))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_describe(byte_bpe, pieces), f"row {kind}, n_a long, n_b long, n_groups long, groups string")
    return found.select("row.*", *added).drop("_")


def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id of a group once: (group, id, times)."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _links(found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked ids of all groups: (group, pair of ids, times)."""
    order = np.arange(len(found.cuts) - 1)
    (group, a, times_a), (group_b, b, times_b) = (
        _distinct(np.repeat(order, np.diff(found.cuts[:, side])), found.ids[side]) for side in (0, 1)
    )
    first = np.searchsorted(group_b, np.arange(len(order) + 1))
    partners = np.diff(first)[group]
    left = np.repeat(np.arange(len(group)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[group[left]]
    return group[left], a[left] << 32 | b[right], times_a[left] * times_b[right]


def _linked_blocks(byte_bpe: str, pieces: str):
    """Each block of texts as one row: its documents, their pieces, the pieces' links, and all pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                found = Aligned(data, offsets, byte_bpe, pieces)
                group, pair, times = _links(found)
                first = np.searchsorted(group, found.groups)  # first link of each distinct piece
                pairs, code = np.unique(pair, return_inverse=True)
                kept = np.repeat(found.usable(), np.diff(found.first))
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))[kept]
                own = np.unique(text << 32 | found.piece[kept].astype(np.int64))  # each text's distinct pieces
                text, piece = own >> 32, own & 0xFFFFFFFF
                n = np.diff(first)[piece]
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[piece], n)
                held = np.unique(np.repeat(text, n) << 32 | code[at]) & 0xFFFFFFFF
                *numbers, texts = _listed(found)
                digests = pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts.to_pylist()], pa.string())
                rows = pa.StructArray.from_arrays([batch["row"].slice(row, len(texts)), *numbers, digests], names=["row", *COUNTED])
                used = np.where(found.usable(), np.diff(found.first), 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["at"].slice(row, 1), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                        *[one_list(x, pa.int32()) for x in (used, found.piece[kept], np.diff(first), code, times)],
                        one_list(pairs, pa.int64()), one_list(np.bincount(held, minlength=len(pairs)), pa.int32()),
                    ],
                    names=BLOCK_COLUMNS,
                )

    return run


COUNTED = ["n_a", "n_b", "n_groups", "groups_sha256"]
BLOCK_COLUMNS = ["block", "rows", "used", "piece", "n_links", "link", "times", "pair", "docs"]


def _rate(block: pa.RecordBatch, found: pa.Table) -> pa.RecordBatch:
    """The documents of a block with the numbers of their links."""
    used, piece, n_links, link, times = (block[c][0].values.to_numpy() for c in ("used", "piece", "n_links", "link", "times"))
    first = np.concatenate([[0], np.cumsum(n_links)])
    texts = np.concatenate([[0], np.cumsum(used)])
    count, best = (placed(found, name, len(block["docs"][0].values)) for name in ("count", "best"))
    values = [times, times * best[link], times * count[link]]
    numbers = [pa.array(_sums(_sums(v, first)[piece], texts)) for v in values]
    return pa.RecordBatch.from_arrays([block["rows"][0].values, *numbers], names=["row", "n_links", "n_best", "count_sum"])


def rate_links(docs: DataFrame, byte_bpe: str, pieces: str, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with numbers of tokens, groups and links added.

    Of the result of ``align_tokens`` there are n_a, n_b, n_groups and groups_sha256, a digest of
    its ``groups`` ('' without tokens) that tells whether two alignments are the same.

    Two tokens are linked when they are in one group. The count of a pair of ids is the number of
    documents (rows) that hold it linked. ``n_links`` counts a text's links, each occurrence on
    its own; ``n_best`` those whose count is the highest that the first tokenizer's id has with
    any other, ties included; ``count_sum`` adds up the links' counts. Texts without tokens have
    zeros (see ``align_tokens``). A column with an added name is replaced.
    """
    added = ["n_links", "n_best", "count_sum"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *COUNTED, *added)]
    row = F.struct(F.lit(0).alias("_"), *others).alias("row")
    rows = docs.select(F.monotonically_increasing_id().alias("at"), row, _padded(docs, text_col))
    kind = f"struct<row: {rows.schema['row'].dataType.simpleString()}, n_a: long, n_b: long, n_groups: long, groups_sha256: string>"
    blocks = stored(rows.mapInArrow(
        _linked_blocks(byte_bpe, pieces),
        f"block long, rows array<{kind}>, used array<int>, piece array<int>, n_links array<int>, link array<int>, times array<int>, "
        "pair array<long>, docs array<int>",
    ))
    counts = materialized(key_rows(blocks, "pair", "docs").groupBy("pair").agg(F.sum("docs").alias("count")))
    top = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("top"))
    rated = counts.withColumn("a", F.shiftright("pair", 32)).join(top, "a")
    rated = materialized(rated.select("pair", "count", (F.col("count") == F.col("top")).cast("int").alias("best")))
    rated = with_numbers(blocks, "pair", rated, _rate, f"row {kind}, n_links long, n_best long, count_sum long")
    return rated.select("row.row.*", *[f"row.{c}" for c in COUNTED], *added).drop("_")
