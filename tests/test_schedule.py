import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.operators.schedule import with_minutes
from shoplens.plans import narratives, results
from tests.support import data_dir


def check_limits(rows, most_requests, most_tokens):
    """Rows are (minute, tokens) in the order of the schedule."""
    minutes = [m for m, _ in rows]
    assert minutes == sorted(minutes) and set(minutes) == set(range(len(set(minutes))))
    sent = defaultdict(list)
    for m, tokens in rows:
        sent[m].append(tokens)
    assert all(len(t) <= most_requests and (sum(t) <= most_tokens or len(t) == 1) for t in sent.values())
    return len(sent)


@pytest.mark.parametrize(("sizes", "limits"), [((251, 4000), (3500, 90_000)), ((1, 30), (7, 100)), ((1, 3), (5, 1000)), ((50, 250), (9, 200))])
def test_minutes_keep_both_limits(spark, sizes, limits):
    tokens = [random.Random(n).randint(*sizes) for n in range(900)]
    requests = spark.createDataFrame(list(enumerate(tokens)), "n long, tokens long")
    rows = with_minutes(requests, [F.col("n")], *limits, chunk=100).orderBy("n").collect()
    assert [r.tokens for r in rows] == tokens
    used = check_limits([(r.minute, r.tokens) for r in rows], *limits)
    if limits == (3500, 90_000):
        assert used <= 1 + 1.05 * max(len(rows) / limits[0], sum(tokens) / limits[1])
    assert with_minutes(requests.limit(0), [F.col("n")]).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_open_requests_are_all_scheduled(spark, scale):
    base = data_dir(scale)
    rows = narratives.request_schedule(spark, base).collect()
    still_open = results.resume_generation(spark, base).select("domain", "category").collect()
    assert sorted(map(repr, ((r.domain, r.category) for r in rows))) == sorted(map(repr, map(tuple, still_open)))
    check_limits(sorted((r.minute, r.tokens) for r in rows), 3500, 90_000)
