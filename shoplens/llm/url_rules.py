"""Allowing and blocking web addresses by rules on hosts and paths.

A rule names a host and the beginning of a path. It fits that host and all its subdomains,
and the longest rule that fits an address decides.

Written backwards (``com.example.www.``), the hosts that a rule fits are exactly those that
begin with the rule's own host, and so form an interval of the sorted hosts. Two such
intervals are nested or apart. One sweep over the sorted hosts therefore suffices: the rules
in force at a host are those among the last host with rules and the hosts above it that still
cover the host. The sweep runs over distinct hosts in parallel ranges; a range takes over the
last host with rules from the ranges before it. Each address then looks at the rules of its
own host only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialized


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return lower_ascii(host), path


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_key(host: Column) -> Column:
    """The labels of a host backwards, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _rules_in_force(rules: DataFrame) -> DataFrame:
    """Per host with rules: its own rules and those of the hosts above it."""
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.col("rule"), "verdict", "key", "path")
    own = rules.groupBy("key").agg(F.collect_set(rule).alias("rules"))
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    above = own.select(
        "key", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("above")
    )
    return above.join(own.select(F.col("key").alias("above"), "rules"), "above").groupBy("key").agg(
        F.flatten(F.collect_list("rules")).alias("stack")
    )


def judge_addresses(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The rows of ``pages`` with host, path, rule and verdict added.

    ``rules`` has the columns verdict, host and path. ``rule`` is the host and path of the
    rule that decides; without one it is NULL and the verdict is ``default``. Rules of equal
    length and text decide for ``block``. A column of ``pages`` with an added name is
    replaced. An address that is NULL or has no ``://`` has neither host nor path.
    """
    added = ["host", "path", "rule", "verdict"]
    host, path = address_parts(F.col(url_col).cast("string"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in added]).alias("page"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("key", host_key(F.col("host")))

    rules = rules.select("verdict", lower_ascii(F.col("host")).alias("host"), "path").dropna()
    rules = rules.select("*", host_key(F.col("host")).alias("key"), F.concat("host", "path").alias("rule"))
    stacks = _rules_in_force(rules)
    hosts = rows.where("host != ''").select("key").distinct()
    both = hosts.join(stacks, "key", "full_outer")
    ranges = both.repartitionByRange("key").select(F.spark_partition_id().alias("range"), "key", "stack")
    ranges = materialized(ranges)

    last = F.max_by("stack", "key")
    ends = ranges.where("stack IS NOT NULL").groupBy("range").agg(last.alias("end"))
    ends = ranges.select("range").distinct().join(ends, "range", "left")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("range", F.last("end", ignorenulls=True).over(before).alias("entry"))
    sweep = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ranges.join(ends, "range").select("key", F.coalesce(F.last("stack", ignorenulls=True).over(sweep), "entry").alias("stack"))
    active = swept.select("key", F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"])).alias("active")).where("size(active) > 0")

    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(r["length"], r["rule"], r["verdict"])))
    judged = rows.join(active, "key", "left").withColumn("best", longest)
    return judged.select("page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
