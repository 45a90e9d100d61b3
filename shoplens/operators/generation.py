"""Distributed batch generation through a caller-supplied text-model client.

Prompt rows are spread over a fixed number of partitions, which caps how many
requests run at once (one client per partition, created on the executor). Each row
is sent with the fixed sampling settings and retried up to ``max_attempts`` times,
``delay`` seconds apart; an error the client marks as permanent stops at once. Every
outcome (``ok``, ``failed`` after the last attempt, or ``rejected``) is returned as a
row and must be written to storage before anything else reads it, because Spark may
evaluate an unstored plan more than once and would repeat the calls.

Client interface: ``client_factory()`` returns an object with
``complete(prompt: str, settings: dict) -> str`` that returns the raw JSON reply text.
Exceptions with a true ``permanent`` attribute are not retried.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sampling settings of every request: model, temperature, reply size and penalties.
DEFAULT_SETTINGS = {
    "model": "gpt-3.5-turbo",
    "temperature": 1.5,
    "max_tokens": 250,
    "top_p": 0.9,
    "frequency_penalty": 0,
    "presence_penalty": 0,
}
MAX_ATTEMPTS = 100
RETRY_DELAY_SECONDS = 5.0

# The per-partition function is shipped with its code, so executors need no installed
# copy of this package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = T.StructType(
    [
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


def with_request_hash(prompts: DataFrame, settings: dict | None = None) -> DataFrame:
    """Key each prompt by a SHA-256 of the prompt text and the sampling settings."""
    s = json.dumps(settings or DEFAULT_SETTINGS, sort_keys=True)
    return prompts.withColumn("request_hash", F.sha2(F.concat_ws("\u0001", F.col("prompt"), F.lit(s)), 256))


def call_with_retry(client, prompt: str, settings: dict, max_attempts: int, delay: float,
                    sleep: Callable[[float], None] = time.sleep) -> tuple[str | None, str, int, str | None]:
    """(response, status, attempts, error) of one request."""
    error = None
    for attempt in range(1, max_attempts + 1):
        try:
            return client.complete(prompt, settings), "ok", attempt, None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if getattr(exc, "permanent", False):
                return None, "rejected", attempt, error
            if attempt < max_attempts and delay > 0:
                sleep(delay)
    return None, "failed", max_attempts, error


def generate(
    prompts: DataFrame,
    client_factory: Callable[[], object],
    partitions: int = 8,
    settings: dict | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Send every prompt row and return one result row per request (lazy).

    ``prompts`` has period, domain, category, route and prompt. The caller must write
    the result before reading it more than once.
    """
    cfg = dict(settings or DEFAULT_SETTINGS)
    keyed = with_request_hash(prompts, cfg).select(
        "period", "domain", "category", "route", "request_hash", "prompt"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                response, status, attempts, error = call_with_retry(client, row.prompt, cfg, max_attempts, delay)
                out.append(
                    (row.period, row.domain, row.category, row.route, row.request_hash, response, status,
                     attempts, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), error)
                )
            yield pd.DataFrame(out, columns=RESULT_SCHEMA.fieldNames())

    return keyed.repartition(partitions, "request_hash").mapInPandas(run, RESULT_SCHEMA)
