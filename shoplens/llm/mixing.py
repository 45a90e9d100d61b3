"""Mixing sources to target weights.

Each source's documents are put into a shuffled order and cut into blocks of equally many
words. A schedule then says which source fills each slot of the mix: slot i takes the point
frac(i * golden ratio), and the points are spread so evenly that every stretch of the mix
holds each source close to its weight. The k-th slot of a source takes its k-th block, until the
source has reached its target, where its last block is cut. A source whose target exceeds its size
begins anew after its last block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialized

BLOCK_WORDS = 1024
SHUFFLE_ROWS = 20_000  # documents that one task puts into order
CELLS = 1024
GOLDEN = 0.6180339887498949


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in code point order, NULL last, have ``weights`` in turn. They share ``share``
    times all words by weight, but none gives more than ``most`` times its size; what that
    leaves is shared among the others by weight. ``sizes`` has a row for each source.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    # In the order in which sources reach their limit, a source is at its limit when an equal
    # share of what the earlier ones leave would exceed it.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    rows = rows.withColumn("limited", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("limited"), F.col("level"))).over(everything)
    return rows.select(
        "source", "source_size", F.when(F.col("limited"), F.col("most")).otherwise(level * F.col("weight")).alias("target")
    )


def running_total(rows: DataFrame, group: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before this one, in the order of part and ``order``.

    Only a part is sorted in one task; the parts' own sums give where each begins.
    """
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy(group, part).agg(F.sum(value).alias("sum"))
    begins = begins.select(group, part, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("part_begin"))
    total = F.col("part_begin") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return rows.join(begins, [group, part]).withColumn(name, total).drop("part_begin")


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """Which source fills which slot of the mix: (number, turn, slot), turns counted from 0.

    ``targets`` has the number and the target of each source. The point of a slot is looked
    up in cells of the unit interval, each of which knows the sources that overlap it. There are
    slots for three times the targets: by then, even a source with a single block has had its turn.
    """
    ordered = Window.orderBy("number")
    everything = Window.partitionBy()
    bounds = targets.where("target > 0").select(
        "number",
        (F.sum("target").over(ordered) / F.sum("target").over(everything)).alias("upper"),
        (F.row_number().over(Window.orderBy(F.desc("number"))) == 1).alias("last"),
    )
    bounds = bounds.select(
        "number", F.coalesce(F.lag("upper").over(ordered), F.lit(0.0)).alias("lower"),
        F.when(F.col("last"), F.lit(1.0)).otherwise(F.col("upper")).alias("upper"),
    )
    cell = F.sequence(F.floor(F.col("lower") * CELLS), F.floor(F.col("upper") * CELLS))
    cells = bounds.select("number", "lower", "upper", F.explode(cell).alias("cell"))
    n = 3 * (targets.count() + int((targets.agg(F.sum("target")).first()[0] or 0) / block_words))
    slots = targets.sparkSession.range(n).select(F.col("id").alias("slot"), F.expr(f"(id * {GOLDEN}D) % 1").alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell").where("point >= lower AND point < upper")
    slots = slots.select("number", "slot", F.expr(f"slot DIV {4 * SHUFFLE_ROWS}").alias("part"), F.lit(1).alias("one"))
    return running_total(slots, "number", "part", ["slot"], "one", "turn").select("number", "turn", "slot")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2, block_words: int = BLOCK_WORDS, seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of every document, and the mix itself.

    The first table has a row for each document: row, id, source, size (words), source_size,
    target, taken (words, repeats counted) and slot (the first one in which the mix takes from it,
    NULL if none does; sorted by slot, the documents are in the order of the mix). ``row`` is the row's
    ``monotonically_increasing_id`` in ``docs``, a stored table. The second is the order of
    the mix, a row for each stretch of a document: slot, number (of the source), start (in the
    source's words), row, words. Taken words of a source add up to its target, to the word.
    Reruns with the same seed give the same mix. NULL is a source of its own; a NULL or empty
    text has no words. Other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    sized = materialized(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        count_words(text).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col), text).alias("order"),
    ))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    targets = materialized(source_targets(sizes, weights, share, most).withColumn("number", number))
    parts = 1 + sized.count() // SHUFFLE_ROWS
    rows = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = materialized(rows.withColumn("part", F.pmod(F.xxhash64("order"), F.lit(parts))))
    placed = running_total(rows, "number", "part", ["order", "row"], "size", "begin")

    # A document's words in the first, second, ... pass over its source, as far as the target goes.
    passes = F.explode(F.sequence(F.lit(0), F.lit(-int(-most // 1) - 1)))
    begin = F.col("begin") + F.col("pass") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.round("target").cast("long"))
    taken = placed.where("size > 0").withColumn("pass", passes).select("number", "row", begin.alias("begin"), end.alias("end")).where("begin < end")
    turns = F.explode(F.sequence(F.expr(f"begin DIV {block_words}"), F.expr(f"(end - 1) DIV {block_words}"))).alias("turn")
    pieces = taken.select("*", turns).select(
        "number", "turn", "row", F.greatest("begin", F.col("turn") * block_words).alias("start"),
        (F.least("end", (F.col("turn") + 1) * block_words) - F.greatest("begin", F.col("turn") * block_words)).alias("words"),
    )
    mix = pieces.join(schedule(targets, block_words), ["number", "turn"]).select("slot", "number", "start", "row", "words")
    mix = materialized(mix)
    sums = mix.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))
    report = rows.join(sums, "row", "left").select(
        "row", F.col("id").alias(id_col), "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "slot"
    )
    return report, mix
