"""Prompts, generation runs, trial runs and the whole monthly job."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import export_name as export_name_of
from shoplens.functions.dates import reporting_period as reporting_period_of
from shoplens.functions.prompts import PROMPT_FIELDS, peer_prompt, prompt_for_route, standalone_prompt
from shoplens.functions.replies import reply_text
from shoplens.operators import benchmarks as B
from shoplens.operators import descriptions as D
from shoplens.operators import generation as G
from shoplens.operators import history as H
from shoplens.operators import metrics as M
from shoplens.operators.schedule import with_minutes
from shoplens.plans.monthly import DEFAULT_PERIOD, route_of, stored_metrics_of
from shoplens.plans.storage import EXPORT_SCHEMA, export_order
from shoplens.session import checkpoint_dir, materialized, work_dir
from shoplens.sources.exports import publish, read_csv
from shoplens.sources.tables import read_categories, read_facts, read_generation_log, read_run_requests

# Parts of a run that are stored one after the other; a crash loses the replies of one part.
BATCHES = 8

# What a run's folder holds: each outcome with the run that made it.
STORED_RESULTS = T.StructType([*G.RESULT_SCHEMA.fields, T.StructField("run_id", T.LongType())])


def features_of(profiles: DataFrame, period) -> DataFrame:
    p = F.lit(M.as_date(period)) if not isinstance(period, F.Column) else period
    return profiles.select(p.alias("period"), route_of(F.col("category")).alias("route"), *PROMPT_FIELDS)


def prompt_features(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The sixteen display fields a prompt uses, with the route of each row."""
    profiles = B.shown_profiles(stored_metrics_of(spark, base_dir, period))
    return features_of(profiles, period)


def prompt_peer(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Peer-comparison prompts of the month's categorised shops."""
    f = prompt_features(spark, base_dir, period).where(F.col("route") == "peer")
    return f.select("period", "domain", "category", peer_prompt(F.col("period")).alias("prompt"))


def prompt_standalone(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Own-figures prompts of the month's uncategorised shops."""
    f = prompt_features(spark, base_dir, period).where(F.col("route") == "standalone")
    return f.select("period", "domain", "category", standalone_prompt(F.col("period")).alias("prompt"))


def prompts_of(features: DataFrame) -> DataFrame:
    return features.select("period", "domain", "category", "route", prompt_for_route(F.col("period")).alias("prompt"))


def pending_prompts(prompts: DataFrame, stored: DataFrame) -> DataFrame:
    """Prompts without a usable stored description (a resumed run sends only these)."""
    return D.without_description(prompts, D.latest_descriptions(stored))


def request_schedule(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD, most_requests: int = 3500, most_tokens: int = 90_000
) -> DataFrame:
    """When to send each of the month's open text requests, the largest shops first.

    ``minute`` counts from the start of the run; no minute exceeds the service's limits of requests and
    tokens. A request's tokens are a quarter of its prompt's characters plus the longest reply.
    """
    metrics = stored_metrics_of(spark, base_dir, period)
    prompts = prompts_of(features_of(B.shown_profiles(metrics), period))
    waiting = pending_prompts(prompts, read_generation_log(spark, base_dir)).select(
        "period", F.col("domain").alias("shop"), F.col("category").alias("kind"),
        (F.ceil(F.char_length("prompt") / 4) + G.DEFAULT_SETTINGS["max_tokens"]).alias("tokens"),
    )
    waiting = materialized(waiting)
    rows = waiting.join(metrics, F.col("shop").eqNullSafe(F.col("domain")) & F.col("kind").eqNullSafe(F.col("category")))
    order = [F.col("revenue").desc(), F.col("domain").asc_nulls_first(), F.col("category").asc_nulls_first()]
    timed = with_minutes(rows.select("period", "domain", "category", "revenue", "tokens"), order, most_requests, most_tokens)
    return timed.select("period", "domain", "category", "minute", "tokens")


def stored_results(spark: SparkSession, base_dir: str, results_dir: str) -> DataFrame:
    """The results table plus any results an earlier run wrote to ``results_dir``."""
    stored = read_generation_log(spark, base_dir).select(*D.LOG_COLUMNS)
    path = spark._jvm.org.apache.hadoop.fs.Path(results_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return stored
    return stored.unionByName(spark.read.schema(STORED_RESULTS).parquet(results_dir).select(*D.LOG_COLUMNS))


def run_generation(
    spark: SparkSession,
    prompts: DataFrame,
    client_factory: Callable[[], object],
    results_dir: str,
    partitions: int = 8,
    max_attempts: int = G.MAX_ATTEMPTS,
    delay: float = G.RETRY_DELAY_SECONDS,
    batches: int = BATCHES,
    run_id: int | None = None,
) -> DataFrame:
    """Generate for ``prompts``, append every outcome to ``results_dir`` under ``run_id``, read it back.

    The prompts are written once, then sent in ``batches`` slices (by a hash of the
    request key), each stored by its own committed write: a crash loses at most the
    slice in flight, and a rerun into the same folder skips what already succeeded.
    Each result is stored before anything reads it, so a prompt is sent once per run
    (task retries aside).
    """
    todo = materialized(prompts)
    bucket = F.pmod(F.xxhash64("period", "domain", "category"), F.lit(batches))
    for b in range(batches):
        part = todo if batches == 1 else todo.where(bucket == b)
        results = G.generate(part, client_factory, partitions=partitions, max_attempts=max_attempts, delay=delay)
        results.withColumn("run_id", F.lit(run_id).cast("long")).write.mode("append").parquet(results_dir)
    return spark.read.schema(G.RESULT_SCHEMA).parquet(results_dir)


def domain_narratives(
    spark: SparkSession,
    base_dir: str,
    client_factory: Callable[[], object],
    period: str = DEFAULT_PERIOD,
    out_dir: str | None = None,
    partitions: int = 8,
    max_attempts: int = G.MAX_ATTEMPTS,
    delay: float = G.RETRY_DELAY_SECONDS,
    batches: int = BATCHES,
) -> DataFrame:
    """Generate stage for one month: a summary per profile row not yet described.

    Rows that already have a usable stored description (in the results table or in
    ``out_dir`` from an interrupted earlier run) are skipped. Returns the outcomes
    stored in ``out_dir`` with the reply text as ``description``.
    """
    out = out_dir or work_dir(spark, "narratives")
    results_dir = f"{out}/results"
    features = prompt_features(spark, base_dir, period)
    todo = pending_prompts(prompts_of(features), stored_results(spark, base_dir, results_dir))
    stored = run_generation(spark, todo, client_factory, results_dir, partitions, max_attempts, delay, batches)
    return stored.select(
        "period", "domain", "category", "route", "request_hash", "status", "attempts",
        reply_text(F.col("response")).alias("description"),
    )


def monthly_run(
    spark: SparkSession,
    base_dir: str,
    client_factory: Callable[[], object],
    run_date: str | dt.date,
    out_dir: str | None = None,
    partitions: int = 8,
    max_attempts: int = G.MAX_ATTEMPTS,
    delay: float = G.RETRY_DELAY_SECONDS,
    batches: int = BATCHES,
    run_id: int | None = None,
) -> DataFrame:
    """The whole monthly job for one run date.

    Metrics and profiles of the reporting month, prompts for rows without a usable
    stored description, generation with every outcome stored, the month's export
    replaced only when it has rows, and the completion notice as the result. Outcomes are
    stored under ``run_id``; a run without a job request is numbered by its date, as in
    202407030000.
    """
    out = out_dir or work_dir(spark, "monthly")
    results_dir = f"{out}/results"
    period = (dt.date.fromisoformat(str(run_date)).replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    features = prompt_features(spark, base_dir, period.isoformat())
    todo = pending_prompts(prompts_of(features), stored_results(spark, base_dir, results_dir))
    run_id = run_id if run_id is not None else int(dt.date.fromisoformat(str(run_date)).strftime("%Y%m%d0000"))
    run_generation(spark, todo, client_factory, results_dir, partitions, max_attempts, delay, batches, run_id)
    stored = stored_results(spark, base_dir, results_dir)
    latest = D.latest_descriptions(stored).where(F.col("period") == F.lit(period))
    facts = read_facts(spark, base_dir)
    revenue = H.monthly_totals(M.filter_period(facts, period)).select(
        F.col("domain").alias("_d"), F.col("revenue").alias("_rev")
    )
    rows = latest.join(revenue, latest["domain"] == revenue["_d"], "left").withColumn(
        "_rev", F.coalesce(F.col("_rev"), F.lit(0))
    )
    ordered = rows.orderBy(*export_order()).select("domain", "description", export_name_of(F.lit(period)).alias("export_name"))
    paths = publish(spark, ordered, f"{out}/exports")
    if not paths:
        raise RuntimeError(f"no usable descriptions for {period}; the earlier export is kept")
    written = read_csv(spark, paths[0], EXPORT_SCHEMA)
    summary = D.run_summary(stored.where(F.col("period") == F.lit(period)))
    exported = written.agg(F.count(F.lit(1)).alias("exported_rows")).withColumn("period", F.lit(period))
    return summary.join(exported, "period", "left")


def request_run_date(spark: SparkSession, base_dir: str, run_id: int) -> dt.date:
    """Run date of one job request, as the date whose previous month is reported.

    A backfill request's month override wins: the run date is then the first day of
    the month after it.
    """
    r = read_run_requests(spark, base_dir).where(F.col("run_id") == F.lit(run_id))
    period = reporting_period_of(F.col("run_date"), F.col("period_override"))
    row = r.select(period.alias("period")).first()
    if row is None or row.period is None:
        raise ValueError(f"job request {run_id} has no reporting month")
    return (row.period.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def monthly_run_for_request(
    spark: SparkSession, base_dir: str, client_factory: Callable[[], object], run_id: int, **options
) -> DataFrame:
    """The whole monthly job for one row of the job-request table."""
    return monthly_run(spark, base_dir, client_factory, request_run_date(spark, base_dir, run_id), run_id=run_id, **options)


def finish_run(
    spark: SparkSession, base_dir: str, client_factory: Callable[[], object], run_id: int, out_dir: str | None = None, **options
) -> DataFrame:
    """Finish the monthly run of one job request, also after it stopped halfway.

    Only texts that no stored result has are requested. Each outcome is stored under the
    run's id in the run's own folder, so starting the run again sends only what is missing,
    without naming a folder. The completed month is published there as well. Returns the
    month's descriptions with the run each stems from; ``fresh`` marks those of this run.
    """
    tables = hashlib.sha256(base_dir.encode()).hexdigest()[:12]
    out = out_dir or f"{checkpoint_dir(spark)}/shoplens/run-{run_id}-{tables}"
    run_date = request_run_date(spark, base_dir, run_id)
    monthly_run(spark, base_dir, client_factory, run_date, out_dir=out, run_id=run_id, **options)
    period = (run_date - dt.timedelta(days=1)).replace(day=1)
    log = read_generation_log(spark, base_dir).select(*D.LOG_COLUMNS).withColumn("fresh", F.lit(False))
    new = spark.read.schema(STORED_RESULTS).parquet(f"{out}/results")
    stored = log.unionByName(new.select(*D.LOG_COLUMNS).withColumn("fresh", F.lit(True))).where(F.col("period") == F.lit(period))
    texts = D.with_description(stored).where(D.usable(stored))
    order = F.struct(D.newest_first().alias("t"), F.col("description").alias("d"), F.col("run_id").alias("r"))
    best = F.min_by(F.struct("run_id", "fresh", "description"), order)
    return texts.groupBy(*D.REQUEST_KEY).agg(best.alias("b")).select(*D.REQUEST_KEY, "b.run_id", "b.fresh", "b.description")


def outdated_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which published texts rest on figures that have changed since their run was requested.

    The figures of each text's prompt are computed twice, from all facts and from those that had
    arrived when the run was requested, for all months and runs in one job. ``state`` is 'same',
    'changed', 'new' (there were no figures yet), 'gone' (there are none any more) or 'unknown' (the
    run isn't in the request table). ``changed_fields`` counts the prompt's fields that differ.
    """
    requested = read_run_requests(spark, base_dir).groupBy("run_id").agg(F.min("requested_at").alias("requested_at"))
    texts = D.described_runs(read_generation_log(spark, base_dir)).join(requested, "run_id", "left")
    texts = materialized(texts.select(*D.REQUEST_KEY, "run_id", "requested_at"))
    moments = texts.select("period", F.col("requested_at").alias("as_of")).union(texts.select("period", F.lit(None).cast("timestamp"))).distinct()
    history = H.metrics_as_of(read_facts(spark, base_dir), read_categories(spark, base_dir), materialized(moments))
    history = materialized(history)
    # Every shop counts in the statistics, but only those with a text need a profile.
    keys = texts.select(*[F.col(c).alias(f"_{c}") for c in D.REQUEST_KEY], "requested_at")
    own = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in D.REQUEST_KEY]
    described = history.join(keys, reduce(and_, own, F.col("as_of").isNull() | (F.col("as_of") == F.col("requested_at"))), "left_semi")
    profiles = B.shown_profiles(history, ["period", "as_of", "category"], materialized(described))
    figures = materialized(profiles.select("period", "as_of", "domain", "category", F.struct(*PROMPT_FIELDS).alias("figures")))

    joined = texts
    for name, moment in (("now", F.col("_as_of").isNull()), ("then", F.col("_as_of") == F.col("requested_at"))):
        found = figures.select(*[F.col(c).alias(f"_{c}") for c in ("as_of", *D.REQUEST_KEY)], F.col("figures").alias(name))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in D.REQUEST_KEY], moment)
        joined = joined.join(found, same, "left").select(*joined.columns, name)
    differ = sum(((~F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}"))).cast("long") for c in PROMPT_FIELDS), F.lit(0).cast("long"))
    state = (
        F.when(F.col("requested_at").isNull(), "unknown").when(F.col("now").isNull(), "gone").when(F.col("then").isNull(), "new")
        .when(differ > 0, "changed").otherwise("same")
    )
    return joined.select(*D.REQUEST_KEY, "run_id", state.alias("state"), differ.alias("differ")).select(
        *D.REQUEST_KEY, "run_id", "state", F.when(F.col("state").isin("same", "changed"), F.col("differ")).alias("changed_fields")
    )


def valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Whether a domain pattern compiles in Spark's (Java) regular-expression dialect.

    The pattern is compiled on the driver, without a query; patterns that fail select nothing.
    """
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def request_patterns(spark: SparkSession, base_dir: str, trial_only: bool) -> list[tuple]:
    """(run_id, period, pattern) of the job requests that carry a domain pattern.

    The request table is a small control table; its patterns are read once on the
    driver and applied as literal expressions, so each
    regular expression is compiled once per task instead of once per row.
    """
    r = read_run_requests(spark, base_dir).where(F.col("domain_pattern").isNotNull())
    if trial_only:
        r = r.where(F.col("trigger") == "trial")
    r = r.select(
        "run_id", reporting_period_of(F.col("run_date"), F.col("period_override")).alias("period"), "domain_pattern"
    )
    rows = r.collect()
    valid = {p: valid_pattern(spark, p) for p in {x.domain_pattern for x in rows}}
    return [(x.run_id, x.period, x.domain_pattern) for x in rows if valid[x.domain_pattern]]


def matching_runs(patterns: list[tuple], with_period: bool) -> F.Column:
    """Array of run ids whose pattern (and period) matches the row's domain."""
    hits = []
    for run_id, period, pattern in patterns:
        cond = F.col("domain").rlike(pattern)
        if with_period:
            if period is None:
                continue
            cond = (F.col("period") == F.lit(period)) & cond
        hits.append(F.when(cond, F.lit(run_id)))
    if not hits:
        return F.array().cast("array<bigint>")
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job request with a pattern: the distinct measured domains it selects."""
    patterns = request_patterns(spark, base_dir, trial_only=False)
    domains = read_facts(spark, base_dir).where(F.col("domain").isNotNull()).select("domain").distinct()
    return domains.select(F.explode(matching_runs(patterns, False)).alias("run_id"), "domain").select(
        "run_id", "domain"
    )


def trial_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of each trial request's month, computed over all shops, for the
    domains its pattern selects."""
    patterns = request_patterns(spark, base_dir, trial_only=True)
    periods = sorted({p for _, p, _ in patterns if p is not None})
    facts = read_facts(spark, base_dir)
    if periods:
        facts = facts.where(F.col("date").isin(periods))
    else:
        facts = facts.where(F.lit(False))
    history = materialized(H.metrics_history(facts, read_categories(spark, base_dir)))
    profiles = B.shown_profiles(history, ["period", "category"])
    cols = [c for c in profiles.columns if c != "period"]
    return profiles.select(F.explode(matching_runs(patterns, True)).alias("run_id"), "period", *cols)
