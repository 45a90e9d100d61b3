"""Expected revenue of the next month, from each shop's past year and the usual season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialized


def _usual_seasons(rows: DataFrame) -> DataFrame:
    """(period, season): by how many hundredths (natural log) earlier years' same months usually left the year before them.

    Only months before ``period`` count. Each month's typical step is the median over all shops. The
    steps are rounded and counted first, so a month's group holds some thousand different steps at most.
    """
    full_year = rows.where("months = 12 AND usual > 0 AND actual > 0")
    step = F.round(F.ln(F.col("actual").cast("double") / F.col("usual")) * 100).cast("int")
    counts = full_year.groupBy("period", step.alias("step")).agg(F.count("*").alias("shops"))
    typical = materialized(counts.groupBy("period").agg(F.percentile("step", 0.5, F.col("shops")).alias("typical")))
    earlier = typical.withColumnRenamed("period", "then")
    same_month = (F.month("period") == F.month("then")) & (F.col("then") < F.col("period"))
    return rows.select("period").distinct().join(earlier, same_month).groupBy("period").agg(F.avg("typical").alias("season"))


def revenue_forecast(totals: DataFrame, tried: int = 12) -> DataFrame:
    """Each shop's expected revenue for the month after the last one, and for the ``tried`` months before that.

    The forecast for a month is the shop's median revenue of the twelve months before, moved by what
    that calendar month usually differs from the year before it. It uses no figure of the month itself
    or later. A median at or below 0 gives 0. Shops without revenue in the month before have no
    row; ``actual`` is NULL if the month has none. ``totals`` has a row per (domain, period); the NULL
    domain is left out, but its months count when the last one is determined.
    """
    totals = materialized(totals.select("domain", "period", "revenue"))
    last = F.lit(totals.agg(F.max("period")).first()[0]).cast("date")
    month = F.year("period") * 12 + F.month("period")
    shops = totals.where("domain IS NOT NULL AND revenue IS NOT NULL").withColumn("month", month)
    # A shop's window holds one row per month, and the year twelve values at most.
    series = Window.partitionBy("domain").orderBy("month")
    year = F.sort_array(F.collect_list("revenue").over(series.rangeBetween(-11, 0)))
    following = F.when(F.lead("month").over(series) == F.col("month") + 1, F.lead("revenue").over(series))
    rows = shops.select(
        F.add_months("period", 1).alias("period"), "domain", F.col("revenue").alias("last_revenue"), following.alias("actual"), year.alias("year")
    ).withColumn("months", F.size("year"))
    middle = F.get("year", F.expr("(months - 1) div 2").cast("int")) + F.get("year", F.expr("months div 2").cast("int"))
    rows = materialized(rows.withColumn("usual", middle.cast("double") / 2).drop("year"))

    wanted = rows.where(F.col("period") > F.add_months(last, -tried))
    expected = F.greatest("usual", F.lit(0.0)) * F.exp(F.coalesce("season", F.lit(0.0)) / 100)
    return wanted.join(materialized(_usual_seasons(rows)), "period", "left").select(
        "period", "domain", expected.alias("expected"), F.col("last_revenue").cast("decimal(28,2)").alias("last_revenue"),
        F.col("actual").cast("decimal(28,2)").alias("actual"),
    )
