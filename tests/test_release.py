"""What is checked before texts are published, against plain Python and on made-up texts."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from shoplens.functions.display import format_decimal, format_whole
from shoplens.operators import release as RL
from shoplens.sources import schemas

MONTH = dt.date(2023, 9, 1)


def plain_shop(domain):
    name = domain.strip(" ")
    return re.sub(r"\Awww\.", "", "".join(c.lower() if c.isascii() else c for c in name))


def test_relations_of_named_shops(spark):
    text = "WWW.Own.example, top.example. other.example! listed.example? new.example-- end.Then 3.5 www.example own.example"
    keys = "period date, domain string, category string"
    texts = spark.createDataFrame([(MONTH, "own.example", "x", text), (MONTH, " own.example", None, text), (MONTH, "b.example", "x", "")], f"{keys}, description string")
    leaders = spark.createDataFrame(
        [(MONTH, "own.example", "x", "Top.example", "own.example"), (MONTH, " own.example", None, "top.example", None)],
        f"{keys}, top_cat_revenue_domain string, top_cat_sessions_domain string",
    )
    facts = spark.createDataFrame([("own.example",), ("top.example",), ("other.example ",), (None,), ("then",)], "domain string")
    listed = spark.createDataFrame([("listed.example",), ("x.then",), (None,)], "domain string")
    found = defaultdict(dict)
    for r in RL.named_shops(texts, leaders, RL.known_shops(facts, listed)).collect():
        found[r.category][r.name] = r.relation
    expected = {"own.example": "self", "top.example": "leader", "other.example": "other", "listed.example": "other", "new.example": "unknown"}
    assert found == {"x": expected, None: {**expected, "top.example": "other"}}


def made_up_month(spark, base, replies):
    """Tables of one month with these model replies, all made up for the test."""
    facts = [(d, MONTH, Decimal(1000 * (n + 1)), 10, 1000, "f", dt.datetime(2023, 10, 5)) for n, (d, *_) in enumerate(replies)]
    log = [(1, MONTH, d, c, "peer" if c else "standalone", "h", r, "ok", 1, dt.datetime(2023, 10, 6), None) for d, c, r in replies]
    listed = [(d, c, "US") for d, c, _ in replies]
    spark.createDataFrame(facts, schemas.FACTS).write.mode("overwrite").parquet(f"{base}/domain_facts.parquet")
    spark.createDataFrame(listed, schemas.CATEGORIES).write.mode("overwrite").parquet(f"{base}/domain_categories.parquet")
    spark.createDataFrame(log, schemas.BY_NAME["generation_log"]).write.mode("overwrite").parquet(f"{base}/generation_log.parquet")


def reply(text, finish="stop"):
    return '{"choices": [{"message": {"content": "%s"}, "finish_reason": "%s"}]}' % (text, finish)
