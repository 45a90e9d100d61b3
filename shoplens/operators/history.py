"""Month-by-month history: metrics of every month, profiles, leaders and growth.

All months are computed in one job by adding ``period`` to every grouping key, so a
history costs one scan of the facts and one set of shuffles instead of one job per
month, and months never mix because every statistic groups by (period, category).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.dates import is_month_start
from shoplens.functions.ratios import round_half_away_quotient
from shoplens.operators import metrics as M


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Per (domain, period) sums over facts dated on a month's first day."""
    return (
        facts.where(is_month_start(F.col("date")))
        .groupBy("domain", F.col("date").alias("period"))
        .agg(
            F.sum("transactionrevenue").alias("revenue"),
            F.sum("transactions").alias("transactions"),
            F.sum("sessions").alias("sessions"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def metrics_history(facts: DataFrame, categories: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """``period`` plus the 8 metric columns for every month with first-day facts.

    ``periods`` (a one-column DataFrame of dates) optionally restricts the months,
    applied as a semi-join so it stays distributed.
    """
    if periods is not None:
        facts = facts.join(periods.select(F.col(periods.columns[0]).alias("date")).distinct(), "date", "left_semi")
    measured = M.with_ratios(monthly_totals(facts).drop("rows"))
    joined = M.attach_categories(M.usable_pairs(categories), measured)
    return M.fill_metrics(joined).select(
        "period", "domain", "category", "revenue", "transactions", "sessions", "conv_rate", "aov", "_merge"
    )


def metrics_as_of(facts: DataFrame, categories: DataFrame, moments: DataFrame) -> DataFrame:
    """The metrics of months as the facts stood at several moments, all in one job.

    ``moments`` has a row (period, as_of) for each month and moment; a NULL ``as_of`` means all
    facts. Added to the columns of ``metrics_history`` is ``as_of``. Rows of one file share the time
    they were loaded, so they are summed before the sums are repeated for each moment.
    """
    files = (
        facts.join(moments.select(F.col("period").alias("date")).distinct(), "date", "left_semi").where(is_month_start(F.col("date")))
        .groupBy("domain", F.col("date").alias("period"), "loaded_at")
        .agg(*[F.sum(c).alias(c) for c in ("transactionrevenue", "transactions", "sessions")])
    )
    seen = files.join(moments, "period").where("as_of IS NULL OR loaded_at <= as_of")
    totals = seen.groupBy("domain", "period", "as_of").agg(
        F.sum("transactionrevenue").cast("decimal(28,2)").alias("revenue"), F.sum("transactions").alias("transactions"),
        F.sum("sessions").alias("sessions"),
    )
    joined = M.attach_categories(M.usable_pairs(categories), M.with_ratios(totals))
    return M.fill_metrics(joined).select(
        "period", "as_of", "domain", "category", "revenue", "transactions", "sessions", "conv_rate", "aov", "_merge"
    )


def category_leader_history(history: DataFrame) -> DataFrame:
    """Per (period, category): members, revenue total and the revenue leader."""
    best = F.min_by(
        F.struct(F.col("domain").alias("d"), F.col("revenue").alias("r")),
        F.struct((-F.col("revenue")).alias("m"), F.col("domain").alias("d")),
    )
    agg = history.groupBy("period", "category").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("revenue").cast("decimal(28,2)").alias("category_revenue"),
        best.alias("b"),
    )
    return agg.select(
        "period", "category", "members", "category_revenue",
        F.col("b.d").alias("top_domain"), F.col("b.r").alias("top_revenue"),
    )


def _month_before(keys: list[str], column: str) -> Column:
    """``column`` of the same keys in the calendar month before; NULL without such a row.

    The window holds one row per month, so it grows with calendar time, not with the data.
    """
    w = Window.partitionBy(*keys).orderBy("period")
    return F.when(F.lag("period").over(w) == F.add_months("period", -1), F.lag(column).over(w))


def monthly_growth(history: DataFrame) -> DataFrame:
    """Revenue change of each (domain, category) against the calendar month before.

    A NULL domain or category is a value like any other. ``change_pct`` is NULL when the
    revenue before is 0, or so small that the percentage has more than ten digits.
    """
    rows = history.select(
        "period", "domain", "category", "revenue",
        _month_before(["domain", "category"], "period").alias("before"),
        _month_before(["domain", "category"], "revenue").alias("prev_revenue"),
    ).where("before IS NOT NULL")
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(29,2)")
    hundredths = round_half_away_quotient((change * 100).cast("decimal(38,0)") * 10000,
                                          (F.col("prev_revenue") * 100).cast("decimal(38,0)"))
    pct = (hundredths / F.lit(100)).try_cast("decimal(12,2)")
    return rows.select("period", "domain", "category", "revenue", "prev_revenue", change.alias("change"),
                       pct.alias("change_pct"))


def approx_distinct_domains(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct shop count per (period, category)."""
    return history.groupBy("period", "category").agg(
        F.approx_count_distinct("domain", rsd).cast("double").alias("domains")
    )


def leader_changes(leader_history: DataFrame) -> DataFrame:
    """Months in which a category's revenue leader differs from the month before.

    Compares each (period, category) of a leader history with the same category in
    the calendar month before (NULL category equal to NULL); a month without a
    previous month is not a change.
    """
    rows = leader_history.select(
        "period", "category",
        _month_before(["category"], "period").alias("before"),
        _month_before(["category"], "top_domain").alias("old_leader"),
        _month_before(["category"], "top_revenue").alias("old_revenue"),
        F.col("top_domain").alias("new_leader"), F.col("top_revenue").alias("new_revenue"),
    )
    return rows.where(F.col("before").isNotNull() & ~F.col("new_leader").eqNullSafe(F.col("old_leader"))).drop("before")


def category_share_shift(history: DataFrame) -> DataFrame:
    """Each category's share of the month's total revenue, and its change in points
    from the calendar month before (NULL when the category had no rows then)."""
    per_cat = history.groupBy("period", "category").agg(F.sum("revenue").alias("category_revenue"))
    # Both windows run over one row per month and category.
    total = F.sum("category_revenue").over(Window.partitionBy("period"))
    shares = per_cat.select(
        "period", "category", F.col("category_revenue").cast("decimal(28,2)").alias("category_revenue"),
        F.when(total != 0, F.col("category_revenue").cast("double") / total.cast("double")).alias("share"),
    )
    shares = shares.withColumn("prev_share", _month_before(["category"], "share"))
    return shares.withColumn("change_points", (F.col("share") - F.col("prev_share")) * 100)


def leader_tenure(leader_history: DataFrame) -> DataFrame:
    """Runs of consecutive calendar months in which one shop led a category.

    Months of the same (category, leader) are numbered in order; consecutive months
    share ``month_index - row_number``, which keys each run. A window per (category,
    leader) holds at most one row per month, so its size grows with calendar time,
    not with the data.
    """
    led = leader_history.select(
        "period", "category", F.col("top_domain").alias("leader"),
        (F.year("period") * 12 + F.month("period")).alias("_m"),
    )
    w = Window.partitionBy("category", "leader").orderBy("period")
    keyed = led.withColumn("_run", F.col("_m") - F.row_number().over(w))
    return keyed.groupBy("category", "leader", "_run").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("months"),
    ).drop("_run")


def category_churn(history: DataFrame) -> DataFrame:
    """Per month with facts and category: shops that joined, left or stayed compared
    with the calendar month before (domain and category compared null-safely).

    A shop's months in a category are gathered as the bits of one number per year, so a task keeps a row
    for each year and none for each month. Bits 1 to 12 are the year's months; bits 0 and 13 are the months
    beside it.
    """
    own, month = F.year("period"), F.month("period")
    years = F.array(*[F.struct((own + n).alias("year"), (month - 12 * n).alias("bit")) for n in (-1, 0, 1)])
    rows = history.select("domain", "category", F.explode(F.filter(years, lambda y: y["bit"].between(0, 13))).alias("y"))
    shops = rows.groupBy("domain", "category", "y.year").agg(F.bit_or(F.expr("shiftleft(1, y.bit)")).alias("months"))

    def event(number: int) -> Column:
        def has(bit: int) -> Column:
            return F.col("months").bitwiseAND(F.lit(1 << bit)) != 0

        begin = F.make_date("year", F.lit(number), F.lit(1))
        now = F.when(has(number), F.struct(begin.alias("period"), F.when(has(number - 1), "stayed").otherwise("joined").alias("event")))
        later = F.when(has(number) & ~has(number + 1), F.struct(F.add_months(begin, 1).alias("period"), F.lit("left").alias("event")))
        return F.array(now, later)

    events = shops.select("category", F.explode(F.concat(*[event(n) for n in range(1, 13)])).alias("e"))
    events = events.where("e IS NOT NULL").select("e.*", "category")
    counts = events.groupBy("period", "category").agg(
        *[F.count_if(F.col("event") == e).cast("long").alias(e) for e in ("joined", "left", "stayed")]
    )
    # Nobody leaves in a month without facts, such as the one after the last.
    present = F.sum(F.col("joined") + F.col("stayed")).over(Window.partitionBy("period"))
    return counts.withColumn("present", present).where("present > 0").drop("present")
