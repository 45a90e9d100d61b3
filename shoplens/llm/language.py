"""Language of a text by the nearest of several centroids per language.

A text is a vector of its three-byte sequences, hashed to ``FEATURES`` dimensions, weighted by
TF-IDF and scaled to length 1; letters count in lower case, anything but letters as a space.
The labelled texts of each language are grouped into ``CENTROIDS`` clusters, as one language
can have several kinds of text. A text has the language of the centroid with the largest
cosine, and is rejected when even that is far away.

How far is learned as well: the labelled texts of each language are halved, and each half is
compared with centroids of the other. The more different features a text has, the larger is
the cosine of a text in a known language, so there is a limit for each range of that number.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import text_blocks

FEATURES = 4096
CENTROIDS = 3
SAMPLE = 500  # labelled texts per language from which the centroids are fitted
SAMPLE_TEXTS = 10_000  # labelled texts of all languages together, at most; each is a vector of 16 kB
LANGUAGES = 200  # languages that are learned, at most
REJECT_BELOW = 0.03  # for texts shorter than those from which limits are learned
LIMIT_TEXTS = 20  # labelled texts from which a limit is learned, at least
LIMIT_SHARE = 0.5  # of the cosine that 19 of 20 of them reach in every language
UNKNOWN = "und"

_RANGES = FEATURES.bit_length() + 1

_LETTERS = np.full(256, ord(" "), dtype=np.uint32)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def vectors(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Per block: the first row and a matrix with the feature counts of each text."""
    for row, data, offsets in text_blocks(column):
        x = _LETTERS[data]
        codes = np.zeros(len(x), dtype=np.uint32)
        if len(x) > 2:
            codes[:-2] = ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)
        n = len(offsets) - 1
        for a in range(0, n, 256):
            counts = np.zeros((min(256, n - a), FEATURES), dtype=np.float32)
            for i in range(len(counts)):
                start, end = offsets[a + i], offsets[a + i + 1] - 2
                if start < end:
                    counts[i] = np.bincount(codes[start:end], minlength=FEATURES)
            yield row + a, counts


@dataclass
class LanguageModel:
    """Centroids of unit length, the language of each, the weight of each feature, and limits.

    A text with 2^(i-1) to 2^i - 1 different features is of no known language if its cosine is
    below ``limits[i]``.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray = field(default_factory=lambda: np.full(_RANGES, REJECT_BELOW))

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the index of the nearest centroid and its cosine."""
        cosines = _unit(np.log1p(counts) * self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _clusters(rows: np.ndarray, k: int) -> np.ndarray:
    """Centroids by spherical k-means, begun from rows that are far apart."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def _range(counts: np.ndarray) -> np.ndarray:
    """For each text, the bits of its number of different features."""
    return np.frexp((counts > 0).sum(axis=1).astype(np.float64))[1]


def _limits(rows: np.ndarray, langs: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """The limit for each range, from the cosines of texts to centroids that were fitted without them."""
    half = np.zeros(len(rows), dtype=int)
    known = np.zeros(len(rows), dtype=bool)
    for lang in set(langs):
        own = np.flatnonzero(langs == lang)
        half[own] = np.arange(len(own)) % 2
        known[own] = len(own) > 1
    cosines = np.zeros(len(rows))
    for i in (0, 1):
        if (known & (half == i)).any():
            centres = np.vstack([_clusters(rows[(langs == lang) & (half != i)], CENTROIDS) for lang in sorted(set(langs[known]))])
            cosines[half == i] = (rows[half == i] @ centres.T).max(axis=1)
    limits = np.full(_RANGES, REJECT_BELOW)
    # From the longest texts on, each limit holds for as many ranges as it takes to have enough
    # texts; a shorter text never has a higher one.
    top, lowest = _RANGES, 1.0
    for i in range(_RANGES - 1, -1, -1):
        near = known & (ranges >= i) & (ranges < top)
        if near.sum() >= LIMIT_TEXTS:
            reached = [np.quantile(cosines[near & (langs == lang)], 0.05, method="lower") for lang in set(langs[near])]
            lowest = min(lowest, LIMIT_SHARE * float(min(reached)))
            limits[i:top] = max(lowest, REJECT_BELOW)
            top = i
    return limits


def _model(langs: np.ndarray, counts: np.ndarray, order: list[str]) -> LanguageModel:
    """Fit the model on the logarithms of feature counts; languages in the given order."""
    ranks = np.lexsort((counts @ np.arange(FEATURES, dtype=np.float32), langs.astype(str)))
    langs, counts = langs[ranks], counts[ranks]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _unit(counts * weights)
    names, centres = [], []
    for lang in order:
        if (langs == lang).any():
            found = _clusters(rows[langs == lang], CENTROIDS)
            names += [lang] * len(found)
            centres.append(found)
    return LanguageModel(names, np.vstack(centres).astype(np.float32), weights, _limits(rows, langs, _range(counts)))


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit the centroids on about ``sample`` texts of each language, chosen by their hash.

    Rows without text or language are left out, and copies of a text count once, however many
    there are. The ``LANGUAGES`` most frequent languages are learned, from ``SAMPLE_TEXTS`` texts in
    all at most, in one task; only the model reaches the driver. Languages are ordered by
    frequency, so that a text without any feature has the most common one. Without any labelled text,
    the model knows no language.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("text != '' AND lang IS NOT NULL")
    counted = rows.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts"))
    counted = counted.orderBy(F.desc("rows"), "lang").limit(LANGUAGES).collect()
    unknown = LanguageModel([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32))
    if not counted:
        return unknown
    order = [r["lang"] for r in counted]
    each = min(sample, SAMPLE_TEXTS // len(order))
    # The same share of the hashes is the same share of the distinct texts.
    share = F.create_map(*[F.lit(x) for r in counted for x in (r["lang"], min(1.0, each / r["texts"]))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in vectors(batch["text"]):
                packed = pa.array([c.tobytes() for c in np.log1p(counts).astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["lang"].slice(row, len(counts)), packed], names=["lang", "counts"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [(lang, counts) for batch in batches for lang, counts in zip(batch["lang"].to_pylist(), batch["counts"].to_pylist())]
        if texts:
            counts = np.frombuffer(b"".join(c for _, c in texts), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
            model = _model(np.array([lang for lang, _ in texts], dtype=object), counts, order)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    chosen = rows.where(place < F.try_element_at(share, F.col("lang"))).distinct().mapInArrow(count, "lang string, counts binary")
    found = chosen.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(found["model"]) if found else unknown


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", reject_below: float | None = None) -> DataFrame:
    """The columns of ``docs`` but the text, with lang_pred, score and rejected added.

    ``score`` is the cosine to the nearest centroid, 0 to 1. ``rejected`` marks texts of no known
    language: those below the model's limit, or ``reject_below`` if given, and those that are NULL or
    have no letter, whose language is ``und`` and whose score is 0. A column with an added name is replaced.
    """
    added = ["lang_pred", "score", "rejected"]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *added)]).alias("row")
    text = F.col(text_col).cast("string")
    rows = docs.select(row, text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at, counts in vectors(batch["text"]):
                part = batch.slice(at, len(counts))
                known = np.array(part["letters"].to_pylist(), dtype=bool) & bool(model.languages)
                best, score = model.nearest(counts) if model.languages else (np.zeros(len(counts), int), np.zeros(len(counts)))
                names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                score = np.where(known, score, 0.0)
                limit = model.limits[_range(counts)] if reject_below is None else reject_below
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(~known | (score < limit))],
                    names=["row", *added],
                )

    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(run, f"row {kind}, lang_pred string, score double, rejected boolean")
    return found.select("row.*", *added).drop("_")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents that are not rejected, with their own columns."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    return identify_languages(rows, model).where("NOT rejected").select("doc.*")
