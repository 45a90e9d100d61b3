"""Declared schemas of the input tables and of the stored outputs."""

from pyspark.sql import types as T

FACTS = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("transactionrevenue", T.DecimalType(18, 2)),
        T.StructField("transactions", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("sequencer", T.StringType()),
    ]
)

GENERATION_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("domain", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("request_hash", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("period_override", T.DateType()),
        T.StructField("domain_pattern", T.StringType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

BY_NAME = {
    "domain_facts": FACTS,
    "domain_categories": CATEGORIES,
    "fact_deliveries": DELIVERIES,
    "generation_log": GENERATION_LOG,
    "run_requests": RUN_REQUESTS,
}

# Types of the extract stage (domain metrics), in the tested column order.
METRICS = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("transactions", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("conv_rate", T.DecimalType(10, 2)),
        T.StructField("aov", T.DecimalType(20, 2)),
        T.StructField("_merge", T.StringType()),
    ]
)

# The five benchmarked metrics, in the order the profile columns use.
METRIC_NAMES = ("revenue", "transactions", "sessions", "conv_rate", "aov")
