"""Word boundaries and 64-bit word hashes of many texts at once.

Arrow hands a task its texts as one UTF-8 buffer plus offsets. The functions here find
all words of such a buffer and hash them with a handful of numpy passes, so operators on
word windows need no Python object per word. Two runs of words get the same hash when
their bytes are the same; callers that must rule out a collision compare the bytes.

Texts are handled in blocks of about ``BLOCK_BYTES``, which bounds a task's memory. A text
is never divided: one longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Bytes 0x20 and 0x09 to 0x0D separate words; everything else belongs to one.
SPACED = _byte_table(b" \t\n\x0b\x0c\r")
# Only ASCII letters, ASCII digits and all non-ASCII characters belong to a word.
ALPHANUMERIC = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand and kept per process."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = np.uint64(_BASE_INVERSE)
            down = np.cumprod(steps, dtype=np.uint64)
            if n > 4 * BLOCK_BYTES:
                return up, down
            self.up, self.down = up, down
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of a block of texts, in order."""

    data: np.ndarray  # the block's bytes, lower-cased
    offsets: np.ndarray  # where each text starts in data, and where the last one ends
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, a: int, b: int) -> tuple[bytes, ...]:
        """Words a to b (exclusive) as bytes."""
        return tuple(self.data[self.start[i]:self.end[i]].tobytes() for i in range(a, b))


def hash_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range values[start:end]; equal ranges have equal hashes."""
    up, down = _POWERS.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]; A-Z count as a-z."""
    data = _LOWER[data]
    inside = table[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[begins] = inside[begins]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = begins[1:] - 1
    closes[lasts] = inside[lasts]
    start = np.flatnonzero(opens)
    end = np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, offsets, start, end, first, hash_ranges(data, start, end))


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into blocks of ``size`` bytes: (row of the first text, bytes, offsets).

    A NULL is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, body = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, body[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def windows(words: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` consecutive words of each text: (text, first word, hash).

    With ``short``, a text of fewer words, but not none, has one window of all its words.
    """
    counts = words.counts
    n = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + words.first[text]
    hashes = np.zeros(len(text), dtype=np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(_BASE) + words.hashes[at + i]
    hashes = mix(hashes + np.uint64(size))
    if short and len(few := np.flatnonzero((counts > 0) & (counts < size))):
        whole = np.array([window_hash(words.hashes[words.first[t]:words.first[t + 1]]) for t in few], dtype=np.uint64)
        text, at = np.concatenate([text, few]), np.concatenate([at, words.first[few]])
        hashes = np.concatenate([hashes, whole])
        order = np.argsort(text, kind="stable")
        text, at, hashes = text[order], at[order], hashes[order]
    return text, at, hashes


def window_hash(hashes: np.ndarray) -> np.uint64:
    """The hash that ``windows`` gives to a run of words with these hashes."""
    total = np.zeros(1, dtype=np.uint64)
    for h in hashes:
        total = total * np.uint64(_BASE) + h
    return mix(total + np.uint64(len(hashes)))[0]
