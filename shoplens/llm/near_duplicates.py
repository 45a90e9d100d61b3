"""Near-duplicate documents by word shingles.

Two documents are linked when their sets of distinct word shingles have a Jaccard
similarity of at least ``similarity``; linked documents form groups.

1. One pass over the texts gives each document a SuperMinHash signature. Every shingle
   visits all signature slots in an order of its own; its value at the i-th slot it visits
   lies between i and i + 1. As a slot keeps its smallest value, a document is done as soon
   as no later step can lower a slot, which is after one or two steps for most texts. The
   slots of a document are filled from different ranks of the same shingles, so estimates
   vary less than with independent minima.
2. Documents with the same shingle set are one class from here on, so thousands of copies
   cost no more than one.
3. Classes that agree in a band of the signature fall into one bucket. A pair at a
   similarity of 0.8 shares no bucket with a probability of 3 in a million.
4. Every member of a bucket is compared with one member, the same for overlapping buckets.
   That joins most copies of a text without forming all pairs. What a bucket still holds
   apart is then compared in blocks of bounded size, after a check of the signatures. So no
   link between members of a bucket is lost.
5. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.graph import connected_components
from shoplens.llm.words import SPACED, find_words, mix, text_blocks, windows
from shoplens.session import materialized

SLOTS = 128
BANDS = 24
ROWS = 4
BLOCK = 256  # members of a bucket that are compared in one piece
PAIRS_PER_TASK = 4000
SHINGLES_PER_TASK = 16_000_000  # of 8 bytes each

# A signature's share of equal slots differs from the similarity by 0.035 at most, once in
# three cases. Pairs are dropped before the exact check only at five times that distance.
MARGIN = 0.175


def signatures(text: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """SuperMinHash signatures of ``texts`` shingle sets given as (text index, hash) pairs."""
    slots = np.full((texts, SLOTS), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = slots.reshape(-1)
    stride = mix(shingles ^ np.uint64(0xA5A5A5A5)) | np.uint64(1)
    offset = stride >> np.uint64(32)
    for step in range(SLOTS):
        if step:
            open_texts = slots.max(axis=1) >= np.uint64(step << 56)
            more = open_texts[text]
            if not more.any():
                break
            text, shingles, stride, offset = text[more], shingles[more], stride[more], offset[more]
        slot = (stride * np.uint64(step) + offset) & np.uint64(SLOTS - 1)
        value = (mix(shingles + np.uint64(step)) >> np.uint64(8)) | np.uint64(step << 56)
        np.minimum.at(flat, text * SLOTS + slot.astype(np.int64), value)
    return slots


def _bands(slots: np.ndarray) -> np.ndarray:
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(slots), axis=0)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + slots[:, row:BANDS * ROWS:ROWS])
    return keys


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, texts, and the distinct shingles as (text, hash)."""
    for row, data, offsets in text_blocks(column):
        text, _, hashes = windows(find_words(data, offsets, SPACED), size)
        edges = np.searchsorted(text, np.arange(len(offsets)))
        sets = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        sizes = np.array([len(s) for s in sets])
        yield row, len(sets), np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, text, hashes in shingle_sets(batch["text"], size):
                slots = signatures(text, hashes, n)
                count = np.bincount(text, minlength=n)
                keys = []
                for salt in (1, 2):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
                    ends = np.cumsum(count)
                    keys.append((sums[ends] - sums[ends - count]).view(np.int64))
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(_bands(slots).reshape(-1).view(np.int64))
                )
                low = pa.array([x.tobytes() for x in slots.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, n), pa.array(count, pa.int64()), pa.array(keys[0]), pa.array(keys[1]), bands, low],
                    names=["id", "n", "key1", "key2", "bands", "sketch"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, text, hashes in shingle_sets(batch["text"], size):
                cuts = np.searchsorted(text, np.arange(n + 1))
                packed = [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                sizes = pa.array(np.diff(cuts), pa.int64())
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, n), sizes, pa.array(packed, pa.binary())], names=["id", "n", "set"])

    return run


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _star_jobs(stars: DataFrame, shingles: int) -> DataFrame:
    """Deal the pairs (id, first) to jobs of about ``PAIRS_PER_TASK`` pairs and ``SHINGLES_PER_TASK`` shingles.

    Jobs are the cells of a grid over both ids, so that a set is needed by few jobs. ``shingles`` counts
    those of all sets; a cell needs the sets of one row and one column at most. A first
    member with so many partners that it would overfill its cells has them split further.
    """
    side = max(1, round((stars.count() / PAIRS_PER_TASK) ** 0.5), -(-2 * shingles // SHINGLES_PER_TASK))
    row, column = F.pmod(F.xxhash64("id"), F.lit(side)), F.pmod(F.xxhash64("first"), F.lit(side))
    full = side * PAIRS_PER_TASK
    # At most ``side`` first members are that common.
    common = stars.groupBy("first").count().where(F.col("count") > full)
    common = materialized(common.select("first", F.ceil(F.col("count") / full).alias("splits")))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.coalesce("splits", F.lit(1)))
    dealt = stars.join(common, "first", "left").select("id", "first", F.xxhash64(row, column, part).alias("job"))
    return dealt.groupBy("job").agg(F.collect_list("id").alias("left"), F.collect_list("first").alias("right"))


def _confirm(percent: int):
    """Keep the pairs of a job whose full sets are similar enough."""

    def run(jobs: pa.Table, sets: pa.Table) -> pa.Table:
        of: dict[int, list[np.ndarray]] = {}
        for i, packed in zip(sets["id"].to_pylist(), sets["set"].to_pylist()):
            of.setdefault(i, []).append(np.frombuffer(packed, dtype=np.uint64))
        found = set()
        for left, right in zip(jobs["left"].to_pylist(), jobs["right"].to_pylist()):
            for a, b in zip(left, right):
                if any(_linked(x, y, percent) for x in of[a] for y in of[b]):
                    found.add((a, b))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def confirmed(jobs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the pairs in ``jobs`` (job, left ids, right ids); each set goes once to a job."""
    ids = F.explode(F.array_distinct(F.concat("left", "right"))).alias("id")
    needed = jobs.select(F.col("job").alias("for_job"), ids).distinct()
    return (
        jobs.groupBy("job")
        .cogroup(needed.join(sets, "id").select("for_job", "id", "set").groupBy("for_job"))
        .applyInArrow(_confirm(percent), "a long, b long")
    )


def _compare_blocks(percent: int):
    """Pairs of two blocks that the exact check has to see.

    They are in different groups so far, their signatures don't rule out a link, and no
    earlier band brought them together.
    """
    least = int((percent / 100 - MARGIN) * SLOTS)

    def table(rows: list[dict]) -> tuple[np.ndarray, ...]:
        return (
            np.array([r["id"] for r in rows]),
            np.array([r["component"] for r in rows]),
            np.frombuffer(b"".join(r["sketch"] for r in rows), dtype=np.uint8).reshape(len(rows), -1),
            np.array([r["bands"] for r in rows]),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for i in range(batch.num_rows):
                one = table(batch["block"][i].as_py())
                two = table(batch["other"][i].as_py())
                band = batch["band"][i].as_py()
                same = batch["same"][i].as_py()
                a, b = [], []
                for k in range(len(one[0])):
                    fit = two[1] != one[1][k]
                    if same:
                        fit &= two[0] > one[0][k]
                    at = np.flatnonzero(fit)
                    at = at[(two[2][at] == one[2][k]).sum(axis=1) >= least]
                    at = at[~(two[3][at, :band] == one[3][k, :band]).any(axis=1)]
                    a += [int(one[0][k])] * len(at)
                    b += two[0][at].tolist()
                left.append(a)
                right.append(b)
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["job"], pa.array(left, kind), pa.array(right, kind)], names=["job", "left", "right"])

    return run


def _apart(members: DataFrame, components: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Jobs for the pairs of a bucket that are still in different groups."""
    placed = members.join(components, "id", "left").select(
        "bucket", "band", "id", F.coalesce("component", "id").alias("component")
    )
    # Most members of a bucket of copies are in one group by now. Blocks that hold only that
    # group are not compared with each other.
    main = (
        placed.groupBy("bucket", "component").count().groupBy("bucket")
        .agg(F.max(F.struct("count", "component")).alias("top"), F.sum("count").alias("size"))
        .where("top.count < size")
    )
    rows = placed.join(main, "bucket").join(classes, "id")
    rows = rows.withColumn("in_main", F.col("component") == F.col("top.component"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK))
    blocks = rows.groupBy("bucket", "band", "in_main", part.alias("part")).agg(
        F.collect_list(F.struct("id", "component", "sketch", "bands")).alias("block")
    )
    others = blocks.select("bucket", F.col("in_main").alias("main2"), F.col("part").alias("part2"), F.col("block").alias("other"))
    pairs = blocks.where("NOT in_main").join(others, "bucket").where("main2 OR part <= part2")
    same = ~F.col("main2") & (F.col("part") == F.col("part2"))
    pairs = pairs.select(
        F.xxhash64("bucket", "part", "main2", "part2").alias("job"), "band", same.alias("same"), "block", "other"
    )
    return pairs.mapInArrow(_compare_blocks(percent), "job long, left array<long>, right array<long>").where("size(left) > 0")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links of at least ``percent`` percent
    similarity, and ``kept`` marks the document of that id. Words are runs of anything but
    ASCII white space, with A-Z lower-cased; a text of fewer words than a shingle is one
    shingle, and a text without words (or NULL) has none and is linked with nothing.

    Rows that share an id count as one document, linked by any of their texts. A row with a
    NULL id is not compared; it is kept, without a component.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = materialized(
        texts.mapInArrow(_sketch(shingle_words), "id long, n long, key1 long, key2 long, bands array<long>, sketch binary")
    )
    same_set = (
        sketches.where("n > 0 AND id IS NOT NULL").groupBy("key1", "key2", "n").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
        .where("copies > 1").select("key1", "key2", "n", "class")
    )
    # Stored on their own, the classes leave Spark free to split the join at a very common one.
    same_set = materialized(same_set)
    documents = materialized(
        sketches.join(same_set, ["key1", "key2", "n"], "left").select(
            "id", "n", F.coalesce("class", "id").alias("class"),
            F.when((F.col("n") > 0) & F.coalesce(F.col("class") == F.col("id"), F.col("id").isNotNull()), F.struct("bands", "sketch")).alias("own"),
        )
    )
    classes = documents.where("own IS NOT NULL").select("id", "own.*")

    banded = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    first = F.min(F.struct(F.xxhash64("id").alias("order"), "id")).alias("first")
    shared = banded.groupBy("bucket").agg(first, F.count("*").alias("size")).where("size > 1")
    members = materialized(banded.join(materialized(shared), "bucket").select("bucket", "band", "id", F.col("first.id").alias("first")))

    candidates = members.select("id").distinct()
    sets = materialized(
        texts.join(candidates, "id", "left_semi").mapInArrow(_sets(shingle_words), "id long, n long, set binary")
    )
    stars = materialized(members.where("id != first").select("id", "first").distinct())
    links = materialized(confirmed(_star_jobs(stars, sets.agg(F.sum("n")).first()[0] or 0), sets, percent))
    components = materialized(connected_components(links))

    jobs = materialized(_apart(members, components, classes, percent))
    more = materialized(confirmed(jobs, sets, percent))
    if not more.isEmpty():
        components = materialized(connected_components(components.toDF("a", "b").union(more)))
    found = components.select(F.col("id").alias("class"), "component")
    component = F.coalesce("component", "class")
    return documents.join(found, "class", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with its own columns."""
    dropped = near_duplicates(docs, id_col, text_col).where("NOT kept").select(F.col(id_col).alias("dropped"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"))
    return rows.join(dropped, F.col("id") == F.col("dropped"), "left_anti").select("doc.*")
