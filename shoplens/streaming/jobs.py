"""Structured Streaming jobs over delivery notices and fact rows.

Every stream keeps its progress and state in a checkpoint folder, so a stopped job
restarts where it left off. Sinks are either Spark's file sink (exactly-once through
its commit log) or ``foreachBatch`` writers that are idempotent per batch id: a
replayed batch overwrites the same output partition instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start_utc
from shoplens.operators import history as H
from shoplens.plans.history import profiles_history, read_profiles, write_profiles
from shoplens.session import materialized, work_dir
from shoplens.sources import ingest, schemas
from shoplens.sources.tables import conform, read_categories, read_facts, table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream with the declared schema.

    The path is given as a pattern (``<name>.parquet*``) so that the table may be a
    single file or a folder that keeps receiving new files.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return conform(reader.parquet(table_path(base_dir, name) + "*"), schemas.BY_NAME[name])


def run_available(writer, path: str | None = None) -> None:
    """Process everything available now, then stop."""
    q = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def dedupe_deliveries(spark: SparkSession, base_dir: str, out_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Each storage notice once per sequencer, however often and late it repeats.

    The stream drops repeated sequencers with state kept in the checkpoint (notices
    stay few, so the key state stays small), and appends to a file sink. The job is
    run once more from the same checkpoint ``restarts`` times, which emits nothing a
    second time.
    """
    out = out_dir or work_dir(spark, "notices")
    for _ in range(1 + restarts):
        notices = stream_table(spark, base_dir, "fact_deliveries").dropDuplicates(["sequencer"])
        writer = (
            notices.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{out}/_checkpoint")
        )
        run_available(writer, f"{out}/notices")
    return spark.read.parquet(f"{out}/notices").select(*[f.name for f in schemas.DELIVERIES.fields])


DAY_MICROS = 86_400_000_000

TOTAL_KEYS = ["domain", "period"]


def streaming_domain_totals(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, restarts: int = 1
) -> DataFrame:
    """Running per-shop monthly totals kept up to date as fact rows stream in.

    A stateful aggregation (no watermark, so rows for any old month still count)
    emits the keys each batch changed; ``foreachBatch`` stores them as partition
    ``batch=<id>`` of a change table, overwritten if the batch is replayed. The
    current totals are the newest change of each key.
    """
    out = out_dir or work_dir(spark, "totals")
    changes = f"{out}/changes"

    def store(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(changes)
        )

    for _ in range(1 + restarts):
        facts = stream_table(spark, base_dir, "domain_facts").where(F.dayofmonth("date") == 1)
        totals = facts.groupBy("domain", F.col("date").alias("period")).agg(
            F.sum("transactionrevenue").alias("revenue"),
            F.sum("transactions").alias("transactions"),
            F.sum("sessions").alias("sessions"),
            F.count(F.lit(1)).alias("rows"),
        )
        writer = (
            totals.writeStream.outputMode("update")
            .foreachBatch(store)
            .option("checkpointLocation", f"{out}/_checkpoint")
        )
        run_available(writer)
    return current_totals(spark, changes)


def current_totals(spark: SparkSession, changes_dir: str) -> DataFrame:
    c = spark.read.parquet(changes_dir)
    newest = F.max_by(F.struct("revenue", "transactions", "sessions", "rows"), F.col("batch"))
    return c.groupBy(*TOTAL_KEYS).agg(newest.alias("t")).select(
        "domain", "period", "t.revenue", "t.transactions", "t.sessions", "t.rows"
    )


def refresh_on_arrival(spark: SparkSession, base_dir: str, out_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Recompute and replace the profiles of every month a data-file notice marks.

    Each batch of notices yields the set of marked months (manifests mark none); the
    facts of those months alone are read, profiled together, and
    written with dynamic partition overwrite, so exactly those months are replaced.
    Repeated or replayed notices rewrite the same months with the same rows.
    """
    out = out_dir or work_dir(spark, "refresh")
    table = f"{out}/profiles"
    facts = read_facts(spark, base_dir)
    categories = read_categories(spark, base_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # There are as many months as the calendar has; as literals they reach the scan.
        marked = [r["period"] for r in batch.where(F.col("period").isNotNull()).select("period").distinct().collect()]
        if not marked:
            return
        history = materialized(H.metrics_history(facts.where(F.col("date").isin(marked)), categories))
        write_profiles(profiles_history(history), table)

    for _ in range(1 + restarts):
        notices = stream_table(spark, base_dir, "fact_deliveries")
        writer = notices.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{out}/_checkpoint")
        run_available(writer)
    return read_profiles(spark, table)


def ingest_arrivals(spark: SparkSession, base_dir: str, out_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Store the facts of each file when a notice announces it; return the stored facts.

    A late file adds to its month. A file announced again replaces only its own rows, so
    neither repeated notices nor a restart change the stored table.
    """
    out = out_dir or work_dir(spark, "arrivals")
    facts = read_facts(spark, base_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        announced = batch.select(F.col("file_key").alias("source_file")).distinct()
        rows = facts.join(announced, "source_file", "left_semi").select(*facts.columns)
        ingest.store_facts(rows, f"{out}/facts", f"{out}/quarantine")

    for _ in range(1 + restarts):
        notices = stream_table(spark, base_dir, "fact_deliveries")
        run_available(notices.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/_checkpoint"))
    return ingest.read_stored_facts(spark, f"{out}/facts")


def overdue_deliveries(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, due_day: int = 15, restarts: int = 1, max_files: int | None = None
) -> DataFrame:
    """Months whose data hadn't arrived when they were due: period, due_at, arrived_at.

    A month's data are due at 00:00 UTC on ``due_day`` of the next month. The stream keeps each month's
    first notice and the latest time of any notice, in its checkpoint. After each batch the alerts
    are drawn up anew from the calendar's months, so a month without any notice has one too,
    ``arrived_at`` is filled in when late data come, and an alert goes when an earlier notice is
    read. What changed is stored by batch in ``<out>/news`` as 'raised', 'arrived' or
    'withdrawn'. A batch that is repeated after a stop replaces its own news.
    """
    out = out_dir or work_dir(spark, "overdue")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/arrivals/batch={batch_id}")
        alerts = _alerts(spark.read.parquet(f"{out}/arrivals").where(F.col("batch") <= batch_id), due_day)
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        stored = spark.read.parquet(f"{out}/alerts")
        _news(stored.where(F.col("batch") == batch_id - 1), stored.where(F.col("batch") == batch_id)).write.mode("overwrite").parquet(
            f"{out}/news/batch={batch_id}"
        )

    for _ in range(1 + restarts):
        notices = stream_table(spark, base_dir, "fact_deliveries", max_files)
        first = notices.groupBy(F.trunc("period", "month").alias("period")).agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("last")
        )
        run_available(first.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{out}/_checkpoint"))
    last = spark.read.parquet(f"{out}/alerts")
    return last.join(last.agg(F.max("batch").alias("batch")), "batch").select("period", "due_at", "arrived_at")


def _alerts(arrivals: DataFrame, due_day: int) -> DataFrame:
    """The months that were due by the latest notice and had none before; one row per calendar month is read."""
    months = arrivals.groupBy("period").agg(F.min("first").alias("arrived_at"))
    span = arrivals.agg(F.min("period").alias("begin"), F.max("last").alias("latest")).where("begin IS NOT NULL")
    day_after = F.date_add(F.to_date(F.timestamp_micros(F.unix_micros("latest"))), 1)
    calendar = span.select("latest", F.explode(F.sequence("begin", F.greatest("begin", day_after), F.expr("INTERVAL 1 MONTH"))).alias("period"))
    due = F.timestamp_micros(F.unix_micros(month_start_utc(F.col("period"), 1)) + (due_day - 1) * DAY_MICROS)
    return calendar.withColumn("due_at", due).where("due_at <= latest").join(months, "period", "left").where(
        "arrived_at IS NULL OR arrived_at >= due_at"
    ).select("period", "due_at", "arrived_at")


def _news(before: DataFrame, now: DataFrame) -> DataFrame:
    """What a batch changed in the alerts."""
    old = before.select("period", F.col("arrived_at").alias("old"), F.lit(True).alias("known"))
    new = now.select("period", "due_at", "arrived_at", F.lit(True).alias("alert"))
    change = (
        F.when(F.col("known").isNull(), "raised").when(F.col("alert").isNull(), "withdrawn")
        .when(F.col("old").isNull() & F.col("arrived_at").isNotNull(), "arrived")
    )
    return old.join(new, "period", "full").select("period", change.alias("change"), "arrived_at").where("change IS NOT NULL")
