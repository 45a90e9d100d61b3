"""Exact group percentiles that never hold a whole group in one task.

Percentiles use linear interpolation at position (n - 1) * p of the n sorted values, the
definition of pandas ``quantile`` and of SQL ``percentile_cont``. Groups of every size take
the same path:

1. Values are counted in bins that follow their order, some hundred per group at most. The
   counts tell which bins hold a wanted rank, two per percentile at most.
2. Each row is joined with those bins of its group. Of the values in them, equal ones collapse
   to one row with a count, so ties cost nothing.
3. These rows are sorted by group and value over all partitions and stored. A group may span
   many partitions; the counts before each partition give every row its rank.
4. Only the rows that hold a wanted rank are kept.

Interpolation is done in decimal arithmetic: inputs with two places give results with at most
three, returned as decimal(30,3) without rounding.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialized

DEFAULT_PROBS = (0.1, 0.5, 0.9)
VALUE_TYPE = "decimal(30,2)"
RESULT_TYPE = "decimal(30,3)"


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def ranked_values(values: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Distinct values (_v) per group with the number of smaller ones (_before), their own number
    (_count) and the group's (members). A group without values has one row with NULL."""
    counts = values.groupBy(*keys, F.col(value_col).cast(VALUE_TYPE).alias("_v")).agg(F.count(value_col).alias("_count"))
    rows = materialized(counts.sort(*keys, "_v").withColumn("_part", F.spark_partition_id()))
    # One row per group and partition it reaches.
    parts = rows.groupBy(*keys, "_part").agg(F.sum("_count").alias("_sum"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *[F.col(k).alias(f"_g_{k}") for k in keys], F.col("_part").alias("_p"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_begin"), F.sum("_sum").over(group).alias("members"),
    )
    same = F.col("_part") == F.col("_p")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_g_{k}"))
    inside = Window.partitionBy("_part", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_begin") + F.coalesce(F.sum("_count").over(inside), F.lit(0))
    return rows.join(parts, same).select(*keys, "_v", "_count", "members", before.alias("_before"))


def value_bin(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises, and is the same for values within a few percent.

    Square roots are rounded correctly everywhere, so they keep the order of doubles; logarithms need not.
    """
    size = F.floor(F.sqrt(F.sqrt(F.abs(value.cast("double")))) * 32)
    return F.when(value < 0, -size).otherwise(size).cast("long")


def _positions(probs: tuple[float, ...]) -> list[Column]:
    """Where each percentile lies among the group's ``members`` sorted values, counted from 0."""
    return [(F.col("members") - 1).cast("decimal(20,0)") * F.lit(Decimal(str(p))) for p in probs]


def _wanted_bins(values: DataFrame, keys: list[str], probs: tuple[float, ...]) -> DataFrame:
    """The bins (_bin) of each group's values that hold a wanted rank, with the number of smaller values
    (_smaller) and the group's (_all). A group without values keeps the bin of its NULLs."""
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = values.groupBy(*keys, value_bin(F.col("_value")).alias("_bin")).agg(F.count("_value").alias("_n")).select(
        *keys, "_bin", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_smaller"), F.sum("_n").over(group).alias("members")
    )
    wanted = F.col("members") == 0
    for position in _positions(probs):
        for rank in (F.floor(position), F.ceil(position)):
            wanted |= (F.col("_smaller") <= rank) & (rank < F.col("_smaller") + F.col("_n"))
    return bins.where(wanted).select(*keys, "_bin", "_smaller", F.col("members").alias("_all"))


def _near_percentiles(rows: DataFrame, keys: list[str], bins: DataFrame, values_of: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """The values (_value) in the wanted bins, with the _smaller and _all of their bin.

    A row is joined once with the bins of its group, and only then turned into its values.
    """
    row_keys = [k for k in keys if k in rows.columns]
    place = F.struct(*[k for k in keys if k not in row_keys], "_bin")
    # Two bins per percentile and kind of value at most.
    entries = F.collect_list(F.struct(place.alias("place"), F.struct("_smaller", "_all").alias("counts")))
    # Maps shrink so much in a file that Spark would take them for small and broadcast too many.
    plain = {"compression": "none", "parquet.enable.dictionary": "false"}
    groups = materialized(bins.groupBy(*row_keys).agg(F.map_from_entries(entries).alias("_bins")), plain)
    members = rows.join(groups, null_safe_on(rows, groups, row_keys)).select(*[rows[c] for c in rows.columns], "_bins")
    values = values_of(members, [*row_keys, "_bins"]).withColumn("_bin", value_bin(F.col("_value")))
    near = values.withColumn("_counts", F.try_element_at("_bins", place)).where("_counts IS NOT NULL")
    return near.select(*keys, "_counts._smaller", "_counts._all", "_value")


def exact_percentiles(
    values: DataFrame,
    keys: list[str],
    value_col: str = "value",
    probs: tuple[float, ...] = DEFAULT_PROBS,
    long: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Exact interpolated percentiles of ``value_col`` per ``keys`` group.

    Returns one row per group and probability: ``keys..., p (double), value
    (decimal(30,3)), members (bigint)``. NULL values are ignored; a group of only NULLs has
    NULL percentiles. Key columns may be NULL and a NULL key is one group. ``values`` are read
    twice, so they should be stored. If a row holds several values, ``long`` makes a row of each: it gets
    the rows and the columns to keep, and adds ``value_col`` and the keys that the rows lack.
    """
    def values_of(rows: DataFrame, kept: list[str]) -> DataFrame:
        made = long(rows, kept) if long else rows
        return made.select(*dict.fromkeys([*kept, *keys]), F.col(value_col).cast(VALUE_TYPE).alias("_value"))

    bins = _wanted_bins(values_of(values, [k for k in keys if k in values.columns]), keys, probs)
    near = _near_percentiles(values, keys, bins, values_of)
    ranked = ranked_values(near, [*keys, "_smaller", "_all"], "_value")
    rows = ranked.select(*keys, "_v", "_count", (F.col("_smaller") + F.col("_before")).alias("_before"), F.col("_all").alias("members"))
    found = []
    for i, position in enumerate(_positions(probs)):
        rank = F.floor(position)
        for name, wanted in (("low", rank), ("high", F.ceil(position))):
            holds = (F.col("_before") <= wanted) & (wanted < F.col("_before") + F.col("_count"))
            found.append(F.max(F.when(holds, F.col("_v"))).alias(f"_{name}{i}"))
        found.append(F.max(position - rank).alias(f"_share{i}"))
    groups = rows.groupBy(*keys).agg(F.max("members").alias("members"), *found)
    each = [
        F.struct(
            F.lit(float(p)).alias("p"),
            (F.col(f"_low{i}") + F.col(f"_share{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}"))).cast(RESULT_TYPE).alias("value"),
        )
        for i, p in enumerate(probs)
    ]
    return groups.select(*keys, F.col("members").cast("long").alias("members"), F.explode(F.array(*each)).alias("_r")).select(
        *keys, "_r.p", "_r.value", "members"
    )
