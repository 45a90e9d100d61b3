"""Category benchmarks, leaders and shop profiles.

Every statistic is computed per group with a grouped aggregation that Spark combines
partially before the shuffle (counts, extremes, sums, leaders), plus the exact
percentile operator in :mod:`shoplens.operators.quantiles`. The per-group results are
one row per group and are joined back to the member rows null-safely, so the NULL
(uncategorised) group gets its statistics too. The per-group side is written once, so that
Spark knows its size and broadcasts it only if it is small; no window over a whole category is used, so a category holding a large share
of all shops never lands in a single task.

Groups are given as a list of columns: ``["category"]`` for one month,
``["period", "category"]`` for a history, ``["country", "category"]`` for a
per-country split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.bands import band_aov, band_conversion_rate
from shoplens.functions.display import format_decimal, format_whole
from shoplens.operators.quantiles import DEFAULT_PROBS, VALUE_TYPE, exact_percentiles, null_safe_on
from shoplens.session import materialized
from shoplens.sources.schemas import METRIC_NAMES

PROB_NAMES = {0.1: "p10", 0.5: "median", 0.9: "p90"}
PROFILE_PREFIX = {"high": "cat_high", "low": "cat_low", "median": "cat_median",
                  "p10": "cat_percentile_10", "p90": "cat_percentile_90"}
STAT_ORDER = ("high", "low", "median", "p10", "p90")


def leader(metric: str, domain: str = "domain", revenue: str = "revenue") -> Column:
    """Domain of the row with the highest ``metric``; ties go to the higher revenue,
    then to the smaller domain (code-point order, NULL first)."""
    order = F.struct(
        (-F.col(metric)).alias("m"), (-F.col(revenue)).alias("r"), F.col(domain).alias("d")
    )
    return F.min_by(F.col(domain), order)


def metric_values(rows: DataFrame, group_cols: list[str], metrics=METRIC_NAMES) -> DataFrame:
    """Long form ``group..., metric, value`` of the metric columns."""
    return rows.select(
        *group_cols,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast(VALUE_TYPE).alias("value"))
                    for m in metrics
                ]
            )
        ).alias("_mv"),
    ).select(*group_cols, "_mv.metric", "_mv.value")


def group_percentiles(
    rows: DataFrame, group_cols: list[str], metrics=METRIC_NAMES, probs=DEFAULT_PROBS
) -> DataFrame:
    """One row per group with ``<stat>_<metric>`` for each probability's stat name."""
    long = exact_percentiles(rows, group_cols + ["metric"], probs=probs, long=lambda some, kept: metric_values(some, kept, metrics))
    cols = []
    for m in metrics:
        for p in probs:
            hit = (F.col("metric") == m) & (F.col("p") == float(p))
            cols.append(F.max(F.when(hit, F.col("value"))).alias(f"{PROB_NAMES[p]}_{m}"))
    return long.groupBy(*group_cols).agg(*cols)


def group_benchmarks(
    rows: DataFrame, group_cols: list[str], metrics=METRIC_NAMES, with_leaders: bool = True
) -> DataFrame:
    """Per group: members, and for each metric high, low, median, p10, p90 and leader.

    Column names: ``members``, ``high_<m>``, ``low_<m>``, ``median_<m>``, ``p10_<m>``,
    ``p90_<m>``, ``top_cat_<m>_domain``.
    """
    aggs = [F.count(F.lit(1)).alias("members")]
    for m in metrics:
        aggs += [F.max(m).alias(f"high_{m}"), F.min(m).alias(f"low_{m}")]
    if with_leaders:
        aggs += [leader(m).alias(f"top_cat_{m}_domain") for m in metrics]
    basic = rows.groupBy(*group_cols).agg(*aggs)
    pct = group_percentiles(rows, group_cols, metrics)
    joined = basic.join(pct, null_safe_on(basic, pct, group_cols), "left")
    return joined.select(
        *[basic[c] for c in group_cols],
        "members",
        *[
            F.col(f"{s}_{m}") if s in ("median", "p10", "p90") else basic[f"{s}_{m}"]
            for m in metrics
            for s in STAT_ORDER
        ],
        *([basic[f"top_cat_{m}_domain"] for m in metrics] if with_leaders else []),
    )


def benchmark_columns(metrics=METRIC_NAMES) -> list[str]:
    """Profile names of the 25 statistic columns, in the tested order."""
    return [f"{PROFILE_PREFIX[s]}_{m}" for m in metrics for s in STAT_ORDER]


def typed_profiles(metrics_rows: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Each metrics row with its group's statistics, leaders and the two value bands.

    Output: ``group extras..., domain, category, <8 metric columns>, 25 statistics,
    5 leaders, binned_aov, binned_conv_rate``. Statistics keep numeric types.
    """
    return _profiles(metrics_rows, group_cols or ["category"], lambda statistics: statistics)


def shown_profiles(metrics_rows: DataFrame, group_cols: list[str] | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """The same rows as ``display_profiles`` makes of the typed profiles, at less cost.

    Statistics become text once per group, before they are repeated for its members. With ``wanted``,
    some of the metrics rows, only these get a profile; its statistics are still those of all rows.
    """
    return _shown(_profiles(metrics_rows, group_cols or ["category"], display_profiles, True, wanted), OWN_COLUMNS, [])


def _profiles(
    metrics_rows: DataFrame, group_cols: list[str], form: Callable[[DataFrame], DataFrame], by_month: bool = False,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Member rows with their group's statistics in the given form.

    With ``by_month``, the members of a history are joined in order of their month, so that they can be
    stored by month without sorting the wide rows again, and a task holds few months.
    """
    bench = group_benchmarks(metrics_rows, group_cols)
    renamed = materialized(form(bench.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        *[F.col(f"{s}_{m}").alias(f"{PROFILE_PREFIX[s]}_{m}") for m in METRIC_NAMES for s in STAT_ORDER],
        *[F.col(f"top_cat_{m}_domain") for m in METRIC_NAMES],
    )))
    if by_month and "period" in group_cols:
        renamed = renamed.hint("merge")
    metrics_rows = metrics_rows if wanted is None else wanted
    cond = None
    for c in group_cols:
        # A month is never NULL.
        e = metrics_rows[c] == renamed[f"_g_{c}"] if c == "period" else metrics_rows[c].eqNullSafe(renamed[f"_g_{c}"])
        cond = e if cond is None else cond & e
    joined = metrics_rows.join(renamed, cond, "left")
    extras = [c for c in group_cols if c != "category"]
    base = ["domain", "category", "revenue", "transactions", "sessions", "conv_rate", "aov", "_merge"]
    return joined.select(
        *[metrics_rows[c] for c in extras],
        *[metrics_rows[c] for c in base],
        *benchmark_columns(),
        *[f"top_cat_{m}_domain" for m in METRIC_NAMES],
        band_aov(F.col("aov")).alias("binned_aov"),
        band_conversion_rate(F.col("conv_rate")).alias("binned_conv_rate"),
    )


OWN_COLUMNS = ["revenue", "transactions", "sessions", "aov"]
WHOLE_COLUMNS = OWN_COLUMNS + [f"{PROFILE_PREFIX[s]}_{m}" for m in OWN_COLUMNS for s in STAT_ORDER]
DECIMAL_COLUMNS = [f"{PROFILE_PREFIX[s]}_conv_rate" for s in STAT_ORDER]


def display_profiles(typed: DataFrame) -> DataFrame:
    """Turn the numeric profile into display strings; ``conv_rate`` stays numeric."""
    return _shown(typed, WHOLE_COLUMNS, DECIMAL_COLUMNS)


def _shown(rows: DataFrame, whole: list[str], decimal: list[str]) -> DataFrame:
    out = []
    for c in rows.columns:
        if c in whole:
            out.append(format_whole(F.col(c)).alias(c))
        elif c in decimal:
            out.append(format_decimal(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)
