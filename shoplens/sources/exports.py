"""CSV exports: a lossless dialect, monthly export folders and their publication.

The dialect doubles quote characters (RFC 4180), never trims spaces, writes an empty
string as ``""`` and a NULL as an empty field, so text with commas, quotes, newlines,
outer spaces or non-ASCII letters reads back exactly, and empty text stays distinct
from NULL. As text may hold newlines, a part file can't be split between readers, so its
rows are limited. Exports are folders of part files written by all tasks in parallel;
ordered exports are written from a range-partitioned sort, so part files follow the
order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty field is NULL and a quoted empty field is empty text. The
# reader compares each field with ``nullValue``, so it is set to a character that text
# fields never hold (NUL), which only the unquoted empty field is mapped to.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}

ROWS_PER_FILE = 100_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header into the folder ``path``; failures raise."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", str(ROWS_PER_FILE))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_csv` with its declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def publish(spark: SparkSession, rows: DataFrame, out_dir: str) -> list[str]:
    """Write rows as one CSV export per ``export_name`` under ``out_dir``; return their paths.

    Everything is written to a staging folder beside ``out_dir`` first. Only when that has
    succeeded does each export take its place, by a rename; the one it replaces moves to
    ``<out_dir>.replaced``. A failed write thus leaves all earlier exports as they were.
    """
    base, run = out_dir.rstrip("/"), uuid.uuid4().hex[:12]
    staging, replaced = f"{base}.staging-{run}", f"{base}.replaced/{run}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    published = []
    try:
        write_csv(rows, staging, partition_by=["export_name"])
        files.mkdirs(path(base))
        for status in files.listStatus(path(staging)):
            written = status.getPath()
            if not written.getName().startswith("export_name="):
                continue
            name = written.getName().partition("=")[2]
            _put(files, path, written, f"{base}/{name}", replaced)
            published.append(f"{base}/{name}")
    finally:
        files.delete(path(staging), True)
    return published


def replace_csv(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Write rows, or just the header if there are none, as the CSV folder ``target``.

    As in :func:`publish`, the new folder takes its place only when complete, and the one it replaces
    moves to ``<parent>.replaced``.
    """
    target, run = target.rstrip("/"), uuid.uuid4().hex[:12]
    parent, staging = target.rpartition("/")[0], f"{target}.staging-{run}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        write_csv(rows, staging)
        _put(files, path, path(staging), target, f"{parent}.replaced/{run}")
    finally:
        files.delete(path(staging), True)


def _put(files, path, written, target: str, replaced: str) -> None:
    if files.exists(path(target)):
        files.mkdirs(path(replaced))
        _rename(files, path(target), path(f"{replaced}/{target.rpartition('/')[2]}"))
    _rename(files, written, path(target))


def _rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")
