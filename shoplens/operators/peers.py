"""The most comparable shops of a category: exact nearest neighbours by the proportions of their figures."""

from __future__ import annotations

import sys
from functools import reduce
from operator import add
from typing import TYPE_CHECKING

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import global_positions
from shoplens.session import materialized

if TYPE_CHECKING:
    import pandas as pd

# The comparison is shipped by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIGURES = ["revenue", "transactions", "sessions"]
LOGS = ["x", "y", "z"]
# Distances that differ only by the rounding of logarithms count as equal.
PLACES = 12
SLACK = 1e-9


def _curve_place(bits: int = 10) -> Column:
    """A place on a curve that keeps points close that are close in all three logarithms (cells of 1/16)."""
    cells = [F.greatest(F.lit(0), F.least(F.lit(2**bits - 1), F.floor((F.col(c) + 5) * 16).cast("int"))) for c in LOGS]
    return reduce(add, [
        F.shiftleft(F.shiftright(cell, i).bitwiseAND(F.lit(1)).cast("long"), 3 * i + axis) for axis, cell in enumerate(cells) for i in range(bits)
    ])


def _gap(low: str, high: str, other_low: str, other_high: str) -> Column:
    """The least distance between two boxes, whose columns end in x, y and z; a point is a box without extent."""
    sides = [F.greatest(F.col(other_low + c) - F.col(high + c), F.col(low + c) - F.col(other_high + c), F.lit(0.0)) for c in LOGS]
    return F.sqrt(reduce(add, [s * s for s in sides]))


def _closest(points: pd.DataFrame, others: pd.DataFrame, count: int) -> pd.DataFrame:
    """For each point, the ``count`` closest shops among ``others`` by distance, then name."""
    import pandas as pd

    where, there = points[LOGS].to_numpy(), others[LOGS].to_numpy()
    distances = np.sqrt(sum((where[:, None, i] - there[None, :, i]) ** 2 for i in range(3))).round(PLACES)
    names = others["shops"].tolist()
    found = []
    for place, row in zip(points["place"], distances):
        limit = np.partition(row, count - 1)[count - 1] if len(row) > count else np.inf
        near = sorted((row[i], name) for i in np.flatnonzero(row <= limit) for name in names[i])
        found += [(place, *n) for n in near[:count]]
    return pd.DataFrame(found, columns=["place", "distance", "similar_domain"])


def similar_shops(metrics: DataFrame, count: int = 5, block: int = 1000) -> DataFrame:
    """The ``count`` most comparable shops of the same category for each shop: domain, category, rank, similar_domain, distance.

    The distance is the length of the vector of log ratios of revenue, orders and visits, so twice the
    size is as far as half the size. Equal distances are ranked by name. Shops without a category or
    with a figure at or below 0 are left out; a category's only shop has no rows.

    Shops with the same figures are one point, of which only the first names can be in a list. Points are
    cut into blocks of ``block`` neighbours along a curve. A block compared with itself gives each point a
    distance within which its neighbours must lie; only blocks whose box is that close are compared
    too. No task holds more than two blocks. Boxes are compared in pairs within a category.
    """
    listed = count + 1  # a shop can be in its own list, from which it is removed at the end
    members = materialized(metrics.where("category IS NOT NULL AND revenue > 0 AND transactions > 0 AND sessions > 0").select("domain", "category", *FIGURES))
    point = ["category", *FIGURES]
    first = F.row_number().over(Window.partitionBy(*point).orderBy("domain"))
    points = members.withColumn("n", first).where(F.col("n") <= listed).groupBy(*point).agg(F.sort_array(F.collect_list("domain")).alias("shops"))
    points = points.select("*", *[F.ln(F.col(f).cast("double")).alias(c) for f, c in zip(FIGURES, LOGS)]).withColumn("curve", _curve_place())
    points = global_positions(points, [F.col(c) for c in ("category", "curve", *FIGURES)], "place")
    points = materialized(points.drop("curve").withColumn("block", F.floor(F.col("place") / block)))

    schema = "place long, distance double, similar_domain string"
    inside = materialized(points.groupBy("category", "block").applyInPandas(lambda rows: _closest(rows, rows, listed), schema))
    reach = inside.groupBy("place").agg(F.when(F.count("*") == listed, F.max("distance")).otherwise(F.lit(float("inf"))).alias("reach"))
    points = materialized(points.join(reach, "place"))

    boxes = materialized(points.groupBy("category", "block").agg(
        F.max("reach").alias("reach"), *[F.min(c).alias(f"low_{c}") for c in LOGS], *[F.max(c).alias(f"high_{c}") for c in LOGS]
    ))
    others = boxes.drop("reach").withColumnsRenamed({"block": "other", **{f"{s}_{c}": f"other_{s}_{c}" for s in ("low", "high") for c in LOGS}})
    box = ("other_low_", "other_high_")
    pairs = boxes.join(others, "category").where((F.col("block") != F.col("other")) & (_gap("low_", "high_", *box) <= F.col("reach") + SLACK))
    pairs = materialized(pairs.select("category", "block", "other", *[f"other_{s}_{c}" for s in ("low", "high") for c in LOGS]))
    keys = ["category", "block", "other"]
    asking = points.join(pairs, ["category", "block"])
    asking = materialized(asking.where(_gap("", "", *box) <= F.col("reach") + SLACK).select(*keys, "place", *LOGS))
    asked = materialized(asking.select(*keys).distinct())
    there = points.withColumnRenamed("block", "other").join(asked, ["category", "other"]).select(*keys, "shops", *LOGS)
    outside = asking.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(
        lambda rows, near: _closest(rows, near, listed) if len(rows) and len(near) else _closest(rows[:0], near[:0], listed), schema
    )

    order = Window.partitionBy("place").orderBy("distance", "similar_domain")
    nearest = materialized(inside.union(outside).withColumn("n", F.row_number().over(order)).where(F.col("n") <= listed).drop("n"))
    lists = members.join(points.select("place", *point), point).join(nearest, "place").where("domain != similar_domain")
    rank = F.row_number().over(Window.partitionBy("category", "domain").orderBy("distance", "similar_domain"))
    return lists.select("domain", "category", rank.alias("rank"), "similar_domain", "distance").where(F.col("rank") <= count)
