"""Market figures by country and category, and lasting changes of a shop's revenue."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.metrics import usable_category

SPANS = ("month", "quarter", "year")
TOTALS = ("revenue", "transactions", "sessions")


def _part(by_country: bool, by_category: bool) -> Callable[[Column], Column]:
    none = F.lit(None).cast("string")
    return lambda listing: F.struct(
        F.lit(by_country).alias("by_country"), F.lit(by_category).alias("by_category"),
        (listing["country"] if by_country else none).alias("country"),
        (listing["category"] if by_category else none).alias("category"),
    )


def _parts(listings: Column) -> Column:
    """Each group that a shop with these (country, category) listings belongs to, once."""
    levels = [F.transform(listings, _part(*by)) for by in product((True, False), repeat=2)]
    return F.array_distinct(F.concat(*levels))


def shop_listings(categories: DataFrame) -> DataFrame:
    """(domain, listings): each shop's distinct (country, category) pairs, those without a category only if it has no others.

    The placeholders 'null' and '' read as missing categories afterwards.
    """
    pair = F.struct("country", usable_category(F.col("category")).alias("category"))
    return categories.groupBy("domain").agg(
        F.collect_set(F.when(F.col("category").isNotNull(), pair)).alias("named"),
        F.collect_set(F.when(F.col("category").isNull(), pair)).alias("unnamed"),
    ).select("domain", F.when(F.size("named") > 0, F.col("named")).otherwise(F.col("unnamed")).alias("listings"))


def market_report(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Shops and their totals per month, quarter and year by country and category, with all subtotals.

    ``by_country`` and ``by_category`` say how a row is split; a column by which it isn't is NULL, as is
    a missing country or category. A shop counts once in each group, however many of its listings
    belong there, so a total can be below the sum of its parts. Missing figures count as 0; shops
    without a listing, and the NULL domain, have neither country nor category.

    ``totals`` has a row per (domain, period). A shop counts for a quarter or year in its first month
    there, which the month before it tells. So neither sums nor distinct counts per shop are needed, and
    the shops are shuffled once, while they have one row a month.
    """
    before = F.lag("period").over(Window.partitionBy("domain").orderBy("period"))
    new = [F.coalesce(F.trunc(before, s) != F.trunc("period", s), F.lit(True)).alias(f"new_{s}") for s in SPANS]
    shops = totals.select("domain", "period", *[F.coalesce(c, F.lit(0)).alias(c) for c in TOTALS], *new)
    listed = shops.join(shop_listings(categories), "domain", "left")
    nowhere = F.array(F.struct(F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("category")))
    groups = listed.withColumn("g", F.explode(_parts(F.coalesce("listings", nowhere))))
    sums = [F.sum(c).cast("decimal(38,2)" if c == "revenue" else "long").alias(c) for c in TOTALS]
    months = groups.groupBy("period", "g").agg(*[F.count_if(f"new_{s}").alias(f"new_{s}") for s in SPANS], *sums)
    spans = F.array(*[F.struct(F.lit(s).alias("span"), F.trunc("period", s).alias("first"), F.col(f"new_{s}").alias("shops")) for s in SPANS])
    parts = months.select("g", *TOTALS, F.explode(spans).alias("s"))
    return parts.groupBy("s.span", F.col("s.first").alias("period"), "g.by_country", "g.by_category", "g.country", "g.category").agg(
        F.sum("s.shops").alias("shops"), *sums
    )


def _median(values: Column) -> Column:
    """The mean of the middle pair of six values."""
    ordered = F.array_sort(values)
    return ((F.get(ordered, 2) + F.get(ordered, 3)) * F.lit(0.5).cast("decimal(1,1)")).cast("decimal(30,3)")


def revenue_shifts(totals: DataFrame, factor: float = 2) -> DataFrame:
    """Months from which on a shop's revenue was at another level: domain, period, before, after.

    A month qualifies when the median revenue of the six months from it on is at least ``factor``
    times that of the six months before, or the other way round, both are above 0 and none of the
    twelve months is missing. A single extreme month moves no median. Qualifying months in a row
    that go in one direction are one shift, reported at the month with the largest ratio, the
    earliest of equals. ``totals`` has a row per (domain, period); the NULL domain is left out.
    """
    month = F.year("period") * 12 + F.month("period")
    rows = totals.where("domain IS NOT NULL AND revenue IS NOT NULL").select("domain", "period", "revenue", month.alias("month"))
    series = Window.partitionBy("domain").orderBy("month")
    rows = rows.select(
        "*", F.collect_list("revenue").over(series.rangeBetween(-6, -1)).alias("earlier"),
        F.collect_list("revenue").over(series.rangeBetween(0, 5)).alias("later"),
    ).where("size(earlier) = 6 AND size(later) = 6")
    rows = rows.select("domain", "period", "month", _median(F.col("earlier")).alias("before"), _median(F.col("later")).alias("after"))
    larger, smaller = F.greatest("before", "after"), F.least("before", "after")
    exact = F.lit(str(factor)).cast("decimal(8,4)")
    rows = rows.where((smaller > 0) & (larger >= exact * smaller))
    rising = F.col("after") > F.col("before")
    run = F.col("month") - F.row_number().over(Window.partitionBy("domain", rising).orderBy("month"))
    order = F.struct(-(larger.cast("double") / smaller.cast("double")), "period")
    best = F.min_by(F.struct("period", "before", "after"), order)
    shifts = rows.select("*", rising.alias("rising"), run.alias("run")).groupBy("domain", "rising", "run").agg(best.alias("b"))
    return shifts.select("domain", "b.*")
