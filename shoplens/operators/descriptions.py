"""Stored generation results: usable descriptions, merges and follow-up reports.

The results table (one row per finished series of attempts) is the system of record
for generated text. A request is keyed by (period, domain, category), with a NULL
category equal to NULL; every "latest" or "final" row is chosen by a grouped
``min_by`` over an explicit total order, so results never depend on input order and
no group is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import export_name, format_in_zone
from shoplens.functions.replies import reply_text, reply_tokens

REQUEST_KEY = ["period", "domain", "category"]
LOG_COLUMNS = [
    "run_id", "period", "domain", "category", "route", "request_hash", "response", "status",
    "attempts", "finished_at", "error",
]


def newest_first(ts: str = "finished_at") -> Column:
    """Sort key that puts the latest timestamp first under ``min``/``min_by``."""
    return -F.unix_micros(F.col(ts))


def with_description(log: DataFrame) -> DataFrame:
    return log.withColumn("description", reply_text(F.col("response")))


def extract_completion(log: DataFrame) -> DataFrame:
    """Every stored row with the reply text taken out of its raw response."""
    return with_description(log).select(
        "period", "domain", "category", "request_hash", "status", "description"
    )


def usable(log_with_description: DataFrame) -> Column:
    return (F.col("status") == "ok") & F.col("description").isNotNull()


def latest_descriptions(log: DataFrame) -> DataFrame:
    """The usable description per (period, domain, category): the latest successful,
    readable reply; equal times keep the smallest text."""
    cand = with_description(log).where(usable(log))
    order = F.struct(newest_first().alias("t"), F.col("description").alias("d"))
    best = F.min_by(F.struct("route", "description", "finished_at"), order)
    return cand.groupBy(*REQUEST_KEY).agg(best.alias("b")).select(
        *REQUEST_KEY, "b.route", "b.description", "b.finished_at"
    )


def described_runs(log: DataFrame) -> DataFrame:
    """The usable description per (period, domain, category) with the run it stems from; of
    several runs with the same text at the same time, the smallest one."""
    cand = with_description(log).where(usable(log))
    order = F.struct(newest_first().alias("t"), F.col("description").alias("d"), F.col("run_id").alias("r"))
    return cand.groupBy(*REQUEST_KEY).agg(F.min_by(F.struct("run_id", "description"), order).alias("b")).select(*REQUEST_KEY, "b.*")


def union_descriptions(log: DataFrame) -> DataFrame:
    """All successful readable descriptions, repeats kept."""
    return with_description(log).where(usable(log)).select("period", "domain", "category", "description")


def final_results(results: DataFrame) -> DataFrame:
    """One row per request (period, domain, category, request_hash): the latest 'ok'
    row if any, else the latest row; ties keep the smallest run_id."""
    key = REQUEST_KEY + ["request_hash"]
    order = F.struct(
        F.when(F.col("status") == "ok", 0).otherwise(1).alias("ok_first"),
        newest_first().alias("t"),
        F.col("run_id").alias("r"),
        F.col("attempts").alias("a"),
        F.col("response").alias("resp"),
        F.col("error").alias("e"),
        F.col("route").alias("rt"),
    )
    best = F.min_by(F.struct(*LOG_COLUMNS), order)
    return results.groupBy(*key).agg(best.alias("b")).select(*[F.col(f"b.{c}").alias(c) for c in LOG_COLUMNS])


def generation_failures(log: DataFrame) -> DataFrame:
    """Requests of each month still without a usable description, with their last try."""
    rows = with_description(log.distinct())
    last = F.min_by(
        F.struct("route", "status", "attempts", "error"),
        F.struct(newest_first().alias("t"), F.col("run_id").alias("r")),
    )
    agg = rows.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.max(usable(rows).cast("int")).alias("_done"),
        last.alias("l"),
    )
    return agg.where(F.col("_done") == 0).select(
        *REQUEST_KEY,
        F.col("l.route").alias("route"),
        "requests",
        F.col("l.status").alias("last_status"),
        F.col("l.attempts").alias("last_attempts"),
        F.col("l.error").alias("last_error"),
    )


def generation_usage(log: DataFrame) -> DataFrame:
    """Outcome counts and model token use per month and route (exact repeats once)."""
    rows = log.distinct()
    ok = F.col("status") == "ok"
    return rows.groupBy("period", "route").agg(
        F.count_if(ok).cast("long").alias("ok_rows"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed_rows"),
        F.count_if(F.col("status") == "rejected").cast("long").alias("rejected_rows"),
        F.coalesce(F.sum(F.when(ok, reply_tokens(F.col("response")))), F.lit(0)).cast("long").alias("total_tokens"),
    )


def run_outcomes(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per job request: generation rows finished, by outcome, and when it ended."""
    per_run = log.distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "ok").cast("long").alias("ok_rows"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed_rows"),
        F.count_if(F.col("status") == "rejected").cast("long").alias("rejected_rows"),
        F.max("finished_at").alias("last_finished_at"),
    )
    r = requests.select("run_id", "trigger", "requested_at")
    joined = r.join(per_run, "run_id", "left")
    return joined.select(
        "run_id", "trigger", "requested_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "ok_rows", "failed_rows",
                                                                       "rejected_rows")],
        "last_finished_at",
    )


def run_summary(log: DataFrame, notice_zone: str = "Europe/Berlin") -> DataFrame:
    """Per month, the completion notice: export name, rows written and failed, and
    the finishing time in Berlin local time."""
    rows = with_description(log)
    per_request = rows.groupBy(*REQUEST_KEY).agg(
        F.max(usable(rows).cast("int")).alias("done"), F.max("finished_at").alias("last")
    )
    per_month = per_request.groupBy("period").agg(
        F.count_if(F.col("done") == 1).cast("long").alias("written"),
        F.count_if(F.col("done") == 0).cast("long").alias("failed"),
        F.max("last").alias("last_finished_at"),
    )
    name = export_name(F.col("period"))
    session_zone = log.sparkSession.conf.get("spark.sql.session.timeZone")
    local = format_in_zone(F.col("last_finished_at"), notice_zone, "dd/MM/yyyy HH:mm", session_zone)
    return per_month.select(
        "period",
        name.alias("export_name"),
        "written",
        "failed",
        "last_finished_at",
        F.concat(local, F.lit(" - "), name, F.lit(" upload complete")).alias("notice"),
    )


def too_short(min_length: int = 50) -> Column:
    return F.char_length("description") <= min_length


def wrong_mention() -> Column:
    """Whether a text compares a shop without peers with a category, or leaves the comparison out."""
    mentions = F.col("description").contains("category")
    return ((F.col("route") == "peer") & ~mentions) | ((F.col("route") == "standalone") & mentions)


def check_descriptions(latest: DataFrame, min_length: int = 50) -> DataFrame:
    """Quality report per month and route over the usable descriptions."""
    agg = latest.groupBy("period", "route").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(too_short(min_length)).cast("long").alias("short"),
        F.count_if(wrong_mention()).cast("long").alias("mismatch"),
    )
    return agg.withColumn(
        "passed", (F.col("rows") > 0) & (F.col("short") == 0) & (F.col("mismatch") == 0)
    )


def stale_exports(latest: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Months whose data arrived after their descriptions were generated."""
    gen = latest.groupBy("period").agg(F.max("finished_at").alias("last_generation"))
    arr = deliveries.where(F.col("period").isNotNull()).groupBy("period").agg(
        F.max("event_time").alias("last_data_arrival")
    )
    j = gen.join(arr, "period", "left")
    return j.select(
        "period", "last_data_arrival", "last_generation",
        F.coalesce(F.col("last_data_arrival") > F.col("last_generation"), F.lit(False)).alias("stale"),
    )


def without_description(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of ``requests`` (period, domain, category, ...) with no usable description."""
    cond = (
        (requests["period"] == latest["period"])
        & requests["domain"].eqNullSafe(latest["domain"])
        & requests["category"].eqNullSafe(latest["category"])
    )
    return requests.join(latest, cond, "left_anti")
