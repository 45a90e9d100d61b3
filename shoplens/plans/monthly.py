"""Jobs over one reporting month: extract, benchmarks, profiles and their reports.

Each job reads the tables it needs from a folder of Parquet tables
(``<base_dir>/<table>.parquet``) and returns a lazy DataFrame; nothing is collected.
``period`` is the reporting month's first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import bands as BD
from shoplens.functions import display as DS
from shoplens.operators import benchmarks as B
from shoplens.operators import metrics as M
from shoplens.operators import peers
from shoplens.operators.quality import check_table as run_checks
from shoplens.operators.quantiles import exact_percentiles, null_safe_on
from shoplens.operators.ranking import global_positions
from shoplens.session import materialized
from shoplens.sources.schemas import METRIC_NAMES
from shoplens.sources.tables import read_categories, read_facts

# Reporting month used when a job is run without one.
DEFAULT_PERIOD = "2023-09-01"


def metrics_of(spark: SparkSession, base_dir: str, period: str) -> DataFrame:
    return M.domain_metrics(read_facts(spark, base_dir), read_categories(spark, base_dir), period)


def stored_metrics_of(spark: SparkSession, base_dir: str, period: str) -> DataFrame:
    """The month's metrics written once, for jobs that read them from several branches."""
    return materialized(metrics_of(spark, base_dir, period))


def domain_metrics(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Extract stage: per-shop totals, ratios and categories of one month (8 columns)."""
    return metrics_of(spark, base_dir, period)


def typed_profiles(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Profiles with numeric statistics, for storage and further analysis (40 columns)."""
    return B.typed_profiles(stored_metrics_of(spark, base_dir, period))


def domain_profiles(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Transform stage: profiles with display strings, 40 columns in the tested order."""
    return B.shown_profiles(stored_metrics_of(spark, base_dir, period))


def filter_period(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Raw fact rows of the month; only the first-day date matches."""
    return M.filter_period(read_facts(spark, base_dir), period)


def domain_totals(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per-domain sums of one month with the number of fact rows, before any join."""
    return M.domain_totals(read_facts(spark, base_dir), period, with_rows=True)


def distinct_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (domain, category) pairs with a stored category, text kept as is."""
    return M.distinct_categories(read_categories(spark, base_dir))


def attach_categories(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Month totals with ratios, right-joined to the raw category pairs, no fill."""
    measured = M.with_ratios(M.domain_totals(read_facts(spark, base_dir), period))
    pairs = M.distinct_categories(read_categories(spark, base_dir))
    return M.attach_categories(pairs, measured)


def conversion_rate(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Conversion rate in percent per domain, exact and rounded half away from zero."""
    t = M.with_ratios(M.domain_totals(read_facts(spark, base_dir), period))
    return t.select("domain", "transactions", "sessions", "conv_rate")


def average_order_value(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Average order value per domain, exact and rounded half away from zero."""
    t = M.with_ratios(M.domain_totals(read_facts(spark, base_dir), period))
    return t.select("domain", "revenue", "transactions", "aov")


def band_aov(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Order-value band label of each shop row of the month."""
    m = metrics_of(spark, base_dir, period)
    return m.select("domain", "category", "aov", BD.band_aov(F.col("aov")).alias("binned_aov"))


def band_conversion_rate(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Conversion-rate band label of each shop row of the month."""
    m = metrics_of(spark, base_dir, period)
    return m.select(
        "domain", "category", "conv_rate", BD.band_conversion_rate(F.col("conv_rate")).alias("binned_conv_rate")
    )


def format_whole(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Whole-number display strings of each shop row's money and count values."""
    m = metrics_of(spark, base_dir, period)
    return m.select(
        "domain", "category", *[DS.format_whole(F.col(c)).alias(c) for c in ("revenue", "transactions", "sessions", "aov")]
    )


def category_benchmarks(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One row per category: members and high, low, median, p10, p90 of each metric."""
    return B.group_benchmarks(stored_metrics_of(spark, base_dir, period), ["category"], with_leaders=False)


def format_decimal(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Two-place display strings of each category's conversion-rate statistics."""
    bench = B.group_benchmarks(stored_metrics_of(spark, base_dir, period), ["category"], metrics=("conv_rate",),
                               with_leaders=False)
    return bench.select(
        "category",
        *[DS.format_decimal(F.col(f"{s}_conv_rate")).alias(f"{B.PROFILE_PREFIX[s]}_conv_rate") for s in B.STAT_ORDER],
    )


def category_leaders_all(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One row per category naming the leading shop for each of the five metrics."""
    m = metrics_of(spark, base_dir, period)
    return m.groupBy("category").agg(*[B.leader(x).alias(f"top_cat_{x}_domain") for x in METRIC_NAMES])


def category_leader(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD, metric: str = "revenue"
) -> DataFrame:
    """The top shop of each category for one metric, with its value."""
    if metric not in METRIC_NAMES:
        raise ValueError(f"unknown metric {metric!r}")
    m = metrics_of(spark, base_dir, period)
    agg = m.groupBy("category").agg(
        B.leader(metric).alias("leader"), F.max(F.col(metric)).cast("decimal(28,2)").alias("value")
    )
    return agg.select("category", F.lit(metric).alias("metric"), "leader", "value")


def category_quantiles(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Exact p10, median and p90 of each metric per category, one row per statistic."""
    m = stored_metrics_of(spark, base_dir, period)
    q = exact_percentiles(B.metric_values(m, ["category"]), ["category", "metric"])
    return q.select("category", "metric", "p", "value", "members")


def attach_leader(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Each shop row with its category's revenue and traffic leaders."""
    m = stored_metrics_of(spark, base_dir, period)
    lead = materialized(
        m.groupBy("category").agg(
            B.leader("revenue").alias("top_cat_revenue_domain"), B.leader("sessions").alias("top_cat_sessions_domain")
        ).withColumnRenamed("category", "_g")
    )
    joined = m.join(lead, m["category"].eqNullSafe(lead["_g"]), "left")
    return joined.select("domain", "category", "revenue", "sessions", "top_cat_revenue_domain",
                         "top_cat_sessions_domain")


def revenue_share(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Each shop's share of its category's revenue in the month."""
    m = stored_metrics_of(spark, base_dir, period)
    tot = m.groupBy("category").agg(F.sum("revenue").cast("decimal(28,2)").alias("category_revenue"))
    tot = materialized(tot.withColumnRenamed("category", "_g"))
    joined = m.join(tot, m["category"].eqNullSafe(tot["_g"]), "left")
    share = F.when(
        F.col("category_revenue") != 0,
        F.col("revenue").cast("double") / F.col("category_revenue").cast("double"),
    )
    return joined.select("domain", "category", "revenue", "category_revenue", share.alias("share"))


def revenue_vs_median(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Each shop's revenue next to its category's exact median revenue and leader."""
    m = stored_metrics_of(spark, base_dir, period)
    med = exact_percentiles(m.select("category", F.col("revenue").alias("value")), ["category"], probs=(0.5,))
    lead = m.groupBy("category").agg(B.leader("revenue").alias("top_cat_revenue_domain"))
    stats = materialized(med.join(lead, null_safe_on(med, lead, ["category"]), "inner").select(
        med["category"].alias("_g"), F.col("value").alias("cat_median_revenue"), "top_cat_revenue_domain"
    ))
    joined = m.join(stats, m["category"].eqNullSafe(stats["_g"]), "left")
    return joined.select("domain", "category", "revenue", "cat_median_revenue", "top_cat_revenue_domain")


def uncategorised_domains(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Measured shops of the month without a usable category, and why."""
    m = metrics_of(spark, base_dir, period)
    reason = F.when(F.col("_merge") == M.UNMATCHED, "no_category_row").otherwise("empty_text")
    return m.where(F.col("category").isNull()).select(
        "domain", "revenue", "transactions", "sessions", reason.alias("reason")
    )


def band_distribution(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Shops per category and value band, for order value and conversion rate."""
    m = metrics_of(spark, base_dir, period)
    bands = m.select(
        "category",
        F.explode(
            F.array(
                F.struct(F.lit("aov").alias("band_kind"), BD.band_aov(F.col("aov")).alias("band")),
                F.struct(F.lit("conv_rate").alias("band_kind"),
                         BD.band_conversion_rate(F.col("conv_rate")).alias("band")),
            )
        ).alias("b"),
    )
    return bands.groupBy("category", "b.band_kind", "b.band").agg(F.count(F.lit(1)).alias("rows"))


def country_benchmarks(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Category benchmarks split by the country in which each shop is listed."""
    m = stored_metrics_of(spark, base_dir, period).where(F.col("category").isNotNull())
    listed = (
        read_categories(spark, base_dir)
        .where(F.col("country").isNotNull() & F.col("category").isNotNull() & F.col("domain").isNotNull())
        .select(F.col("domain").alias("_d"), F.col("category").alias("_c"), "country")
        .distinct()
    )
    members = materialized(m.join(listed, (m["domain"] == listed["_d"]) & (m["category"] == listed["_c"]), "inner").select(
        "country", "category", "domain", "revenue", "conv_rate", "aov"
    ))
    keys = ["country", "category"]
    basic = members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("members"), B.leader("revenue").alias("top_revenue_domain")
    )
    pct = B.group_percentiles(members, keys, metrics=("revenue", "conv_rate", "aov"))
    joined = basic.join(pct, null_safe_on(basic, pct, keys), "inner")
    return joined.select(
        basic["country"], basic["category"], "members", "median_revenue", "p10_conv_rate", "p90_conv_rate",
        "p10_aov", "p90_aov", "top_revenue_domain",
    )


def metric_extent(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Largest order value and conversion rate of the month: the span of the bands."""
    m = metrics_of(spark, base_dir, period)
    return m.agg(F.max("aov").alias("max_aov"), F.max("conv_rate").alias("max_conv_rate"))


def order_by_revenue(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Export order of the month's rows: revenue descending, then domain, then category.

    The position is a global rank, computed with a range-partitioned sort rather than
    a single-partition window: rows are sorted across partitions, each partition
    numbers its rows locally, and a tiny per-partition count table supplies offsets.
    """
    m = metrics_of(spark, base_dir, period)
    order = [F.col("revenue").desc(), F.col("domain").asc_nulls_first(), F.col("category").asc_nulls_first()]
    ranked = global_positions(m, order, "position")
    return ranked.select(
        "position", "domain", "category", "revenue", "transactions", "sessions", "conv_rate", "aov", "_merge"
    )


def route_prompt(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Peer or standalone prompt for each shop row, from its category."""
    m = metrics_of(spark, base_dir, period)
    return m.select("domain", "category", route_of(F.col("category")).alias("route"))


def route_of(category):
    return F.when(category.isNull(), F.lit("standalone")).otherwise(F.lit("peer"))


def approx_category_percentiles(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Sketch-based category percentiles of revenue, conversion rate and order value.

    Uses ``percentile_approx``, whose memory per group is bounded by its accuracy
    setting, for categories too large for exact percentiles to be worth their cost.
    """
    m = metrics_of(spark, base_dir, period)
    aggs = [F.count(F.lit(1)).alias("members")]
    for x in ("revenue", "conv_rate", "aov"):
        q = F.percentile_approx(F.col(x).cast("double"), [0.1, 0.5, 0.9], 10000)
        aggs += [q[0].alias(f"p10_{x}"), q[1].alias(f"median_{x}"), q[2].alias(f"p90_{x}")]
    return m.groupBy("category").agg(*aggs)


def check_table(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD, min_rows: int = 30000
) -> DataFrame:
    """Quality report on the month's metrics table (four checks)."""
    return run_checks(metrics_of(spark, base_dir, period), min_rows=min_rows)



def _category_statistic(spark: SparkSession, base_dir: str, period: str, stat: str) -> DataFrame:
    if stat in ("high", "low"):
        pick = F.max if stat == "high" else F.min
        return metrics_of(spark, base_dir, period).groupBy("category").agg(
            *[pick(m).alias(f"{B.PROFILE_PREFIX[stat]}_{m}") for m in METRIC_NAMES]
        )
    bench = B.group_benchmarks(stored_metrics_of(spark, base_dir, period), ["category"], with_leaders=False)
    return bench.select("category", *[F.col(f"{stat}_{m}").alias(f"{B.PROFILE_PREFIX[stat]}_{m}")
                                      for m in METRIC_NAMES])


def category_high(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per category of the month: the highest value of each metric."""
    return _category_statistic(spark, base_dir, period, "high")


def category_low(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per category of the month: the lowest value of each metric."""
    return _category_statistic(spark, base_dir, period, "low")


def category_median(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per category of the month: the exact median of each metric."""
    return _category_statistic(spark, base_dir, period, "median")


def category_p10(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per category of the month: the exact 10th percentile of each metric."""
    return _category_statistic(spark, base_dir, period, "p10")


def category_p90(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per category of the month: the exact 90th percentile of each metric."""
    return _category_statistic(spark, base_dir, period, "p90")


def filter_categorised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category rows that carry a category (SQL NULL dropped; the text 'null' kept)."""
    return read_categories(spark, base_dir).where(F.col("category").isNotNull())


def join_indicator(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """How many of the month's rows matched a category pair and how many did not."""
    return metrics_of(spark, base_dir, period).groupBy("_merge").agg(F.count(F.lit(1)).alias("rows"))


def fill_missing(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The month's shop rows that had a missing metric before the zero fill, as filled.

    Missing sums (all-NULL inputs) and ratios without a divisor become 0, so they
    count in every category statistic.
    """
    measured = M.with_ratios(M.domain_totals(read_facts(spark, base_dir), period))
    joined = M.attach_categories(M.usable_pairs(read_categories(spark, base_dir)), measured)
    missing = None
    for m in METRIC_NAMES:
        c = F.col(m).isNull()
        missing = c if missing is None else missing | c
    return M.fill_metrics(joined.where(missing)).select(
        "domain", "category", "revenue", "transactions", "sessions", "conv_rate", "aov", "_merge"
    )


def similar_shops(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD, count: int = 5) -> DataFrame:
    """The most comparable shops of the same category for each shop of the month."""
    return peers.similar_shops(metrics_of(spark, base_dir, period), count)
