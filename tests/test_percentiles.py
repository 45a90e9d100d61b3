import random
from decimal import Decimal

from shoplens.operators import quantiles
from shoplens.operators.benchmarks import group_percentiles
from shoplens.operators.quantiles import exact_percentiles

PROBS = (0.1, 0.5, 0.9)


def brute(values, p):
    xs = sorted(values)
    n = len(xs)
    pos = Decimal(n - 1) * Decimal(str(p))
    k = int(pos)
    frac = pos - k
    if frac == 0:
        return xs[k]
    return xs[k] + frac * (xs[k + 1] - xs[k])


def make_groups(seed=7):
    rnd = random.Random(seed)
    rows = []
    sizes = {"big": 3000, "mid": 120, "one": 1, "two": 2, None: 40}
    for g, n in sizes.items():
        for _ in range(n):
            # Many repeated values and exact ties, as in two-place money figures.
            rows.append((g, Decimal(rnd.choice([0, rnd.randint(0, 500), rnd.randint(0, 10**6)])) / 100))
    return rows


def check(spark, rows):
    df = spark.createDataFrame(rows, "g string, value decimal(30,2)").repartition(5)
    got = exact_percentiles(df, ["g"], probs=PROBS).collect()
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    assert len(got) == len(by_group) * len(PROBS)
    for r in got:
        want = brute(by_group[r.g], r.p)
        assert r.value == want, (r.g, r.p, r.value, want)
        assert r.members == len(by_group[r.g])


def test_groups_of_all_sizes(spark):
    check(spark, make_groups())


def test_a_group_of_mostly_zeros(spark):
    rows = [("zeros", Decimal(0))] * 900 + [("zeros", Decimal(i)) for i in range(1, 301)]
    check(spark, rows + [("negative", Decimal(-i)) for i in range(7)])


def test_a_group_that_spans_partitions(spark):
    # Distinct values of one group, sorted over all four shuffle partitions.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, [("one", Decimal(i * 7 % 4001) / 100) for i in range(4000)] + [("two", Decimal(3))])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_a_group_without_values(spark):
    df = spark.createDataFrame([("x", None), ("x", None)], "g string, value decimal(30,2)")
    assert [tuple(r) for r in exact_percentiles(df, ["g"], probs=(0.5,)).collect()] == [("x", 0.5, None, 0)]


def test_median_of_four(spark):
    df = spark.createDataFrame([("x", Decimal(v)) for v in (100, 200, 400, 1000)], "g string, value decimal(30,2)")
    r = exact_percentiles(df, ["g"], probs=(0.5,)).first()
    assert r.value == Decimal("300")


def test_only_values_near_a_percentile_are_sorted(spark, monkeypatch):
    near = []
    ranked = quantiles.ranked_values
    monkeypatch.setattr(quantiles, "ranked_values", lambda rows, *args: near.append(rows.count()) or ranked(rows, *args))
    check(spark, [("x", Decimal(i * i % 99991 - 500) / 100) for i in range(20000)] + [("y", Decimal(10) ** 25), ("y", Decimal(10) ** 25 + 1)])
    assert near[0] < 2000


def test_rows_are_joined_before_their_metrics_are_listed(spark, monkeypatch, tmp_path):
    plans = []
    ranked = quantiles.ranked_values
    monkeypatch.setattr(quantiles, "ranked_values", lambda near, *args: plans.append(
        near._jdf.queryExecution().optimizedPlan().toString()) or ranked(near, *args))
    spark.range(100).selectExpr("id % 3 AS g", "id AS revenue", "id * 2 AS sessions").write.parquet(str(tmp_path / "rows"))
    group_percentiles(spark.read.parquet(str(tmp_path / "rows")), ["g"], ("revenue", "sessions"))
    # The plan starts with its last step.
    assert 0 < plans[0].index("Generate") < plans[0].index("Join")


def test_percentiles_of_several_metrics_with_missing_and_repeated_rows(spark):
    rows = [("a", i % 40, None if i % 5 else -i) for i in range(300)] * 2 + [(None, 7, 3), (None, None, 4), ("b", None, 0)]
    df = spark.createDataFrame(rows, "g string, revenue long, sessions long")
    found = {r.g: r for r in group_percentiles(df, ["g"], ("revenue", "sessions")).collect()}
    assert set(found) == {"a", "b", None}
    for g, r in found.items():
        for i, metric in ((1, "revenue"), (2, "sessions")):
            values = [Decimal(x[i]) for x in rows if x[0] == g and x[i] is not None]
            for p, name in zip(PROBS, ("p10", "median", "p90")):
                assert r[f"{name}_{metric}"] == (brute(values, p) if values else None), (g, metric, p)
