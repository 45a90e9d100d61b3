"""Numbers over all documents for the words, or other keys, of blocks of documents.

An operator that needs, say, the frequency of every word of a document would join as many rows
as the documents have words. Blocks of a megabyte of text hold each distinct key once, with
its number in the block. So the blocks' keys are summed, and the sums go back to the blocks, with
one row for each block and distinct key. No table of all keys is sent anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialized

BLOCK_BYTES = 1 << 20


def key_rows(blocks: DataFrame, *arrays: str) -> DataFrame:
    """A row for each key of each block: block, at (its place), and the elements of ``arrays``."""
    parts = blocks.select("block", F.posexplode(F.arrays_zip(*arrays)).alias("at", "key"))
    return parts.select("block", "at", "key.*")


def stored(blocks: DataFrame) -> DataFrame:
    """The blocks written once, in small row groups and packed tightly, as they are the largest thing stored.

    A task holds a whole row group while it writes, and up to 4,096 rows of one while it reads.
    """
    return materialized(blocks, {"compression": "zstd", "parquet.block.size": str(4 * BLOCK_BYTES), "parquet.page.size.row.check.min": "4"})


def with_numbers(
    blocks: DataFrame, keys: str, numbers: DataFrame, finish: Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """What ``finish`` makes of each block, without its keys, and the place (``at``) and numbers of its keys.

    ``numbers`` is a stored table with a row for each key, in a column named like ``keys``; keys that
    it lacks have no row. A task holds one block and its numbers at a time.
    """
    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        return pa.Table.from_batches([finish(block.combine_chunks().to_batches()[0], found)])

    found = key_rows(blocks, keys).join(numbers, keys).drop(keys).withColumnRenamed("block", "of")
    return blocks.drop(keys).groupBy("block").cogroup(found.groupBy("of")).applyInArrow(run, schema)


def placed(found: pa.Table, name: str, size: int) -> np.ndarray:
    """One of the numbers for all ``size`` keys of a block, 0 where there is none."""
    numbers = np.zeros(size, dtype=np.int64)
    numbers[found["at"].to_numpy()] = found[name].to_numpy()
    return numbers


def one_list(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow column with one row, the list of all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
