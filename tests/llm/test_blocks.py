import pyarrow.parquet as pq

from shoplens.llm.blocks import BLOCK_BYTES, stored


def test_large_blocks_are_stored_in_small_row_groups(spark):
    blocks = spark.range(0, 40, 1, 1).selectExpr("id AS block", "transform(sequence(1, 100000), x -> xxhash64(x, id)) AS pair")
    sizes = []
    for file in stored(blocks).inputFiles():
        found = pq.ParquetFile(file.removeprefix("file://")).metadata
        sizes += [found.row_group(i).total_byte_size for i in range(found.num_row_groups)]
    assert sum(sizes) > 30_000_000 and max(sizes) < 8 * BLOCK_BYTES


def test_blocks_are_packed_tightly(spark):
    blocks = spark.range(0, 4, 1, 1).selectExpr("id AS block", "transform(sequence(1, 100000), x -> cast(x % 100 AS int)) AS piece")
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in stored(blocks).inputFiles()]
    assert {f.row_group(0).column(0).compression for f in files if f.num_row_groups} == {"ZSTD"}
