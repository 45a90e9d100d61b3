"""The minute in which each text request is sent, within the rate limits of the model service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import global_positions
from shoplens.session import materialized


def with_minutes(requests: DataFrame, order: list[Column], most_requests: int = 3500, most_tokens: int = 90_000, chunk: int = 100_000) -> DataFrame:
    """``requests`` with the ``minute`` of each, counted from 0 without gaps, never falling in the given total order.

    No minute has more than ``most_requests``, nor more than ``most_tokens`` in its ``tokens`` unless it
    holds a single request. A request above a 22nd of the tokens has a minute of its own. The others
    are laid end to end, and a minute takes those that begin within its stretch; stretches are short
    enough for the last one to fit. This needs running totals only, which are summed per
    ``chunk`` of rows first, so no task holds all requests. It leaves about a 20th of the tokens unused.
    """
    large = most_tokens // 22
    room = most_tokens - large
    alone = F.col("tokens") > large
    length = F.when(alone, F.lit(0)).otherwise(F.greatest(F.col("tokens") * most_requests, F.lit(room)))
    rows = global_positions(requests.withColumns({"_alone": alone.cast("long"), "_length": length.cast("long")}), order, "_place")
    rows = materialized(rows.withColumn("_chunk", F.floor(F.col("_place") / chunk)))

    def before(column: str, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sums = rows.groupBy("_chunk").agg(F.sum("_alone").alias("a"), F.sum("_length").alias("l"))
    by_chunk, inside = Window.orderBy("_chunk"), Window.partitionBy("_chunk").orderBy("_place")
    begins = materialized(sums.select("_chunk", before("a", by_chunk).alias("_a"), before("l", by_chunk).alias("_l")))
    stretch = F.floor((F.col("_l") + before("_length", inside)) / F.lit(room * most_requests))
    rows = rows.join(begins, "_chunk").select(
        "*", (F.col("_a") + before("_alone", inside)).alias("_after"), F.when(F.col("_alone") == 1, F.lit(0)).otherwise(stretch).alias("_stretch")
    )
    keys = ["_after", "_alone", "_stretch"]
    rows = materialized(rows)
    minutes = materialized(global_positions(rows.select(*keys).distinct(), [F.col(k) for k in keys], "minute"))
    return rows.join(minutes, keys).select(*requests.columns, (F.col("minute") - 1).cast("long").alias("minute"))
