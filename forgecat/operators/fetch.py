"""Calling remote services from the cluster.

``fetch_enrichment`` applies a caller-supplied lookup to every pending
name and emits the attempt log, the same table the enrichment passes read.
Names are hash-partitioned, and each task runs the client's retry policy
for its names: a 200 or 404 ends a name, rate limits wait for the service's
hint (else 30 s), other retryable failures back off 1, 2, 4 s, and no wait
follows the last attempt. An exception from the lookup is recorded as an
attempt without a response; one name's error never fails the job. The
number of partitions bounds how many requests are in flight at once.

A task can be re-run by Spark after a lost executor, so the lookup must be
safe to repeat, and the log should be written once (``land_attempts``)
before anything reads it twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat import schemas as S


class Response(NamedTuple):
    status: int | None
    body: str | None = None
    retry_after_s: int | None = None
    reset_epoch_s: int | None = None


def _wait(resp: Response, now: float, backoff: float, rate_default: float) -> tuple[float, float]:
    """(wait, next backoff) after a retryable response."""
    if resp.status in (403, 429):
        if resp.retry_after_s and resp.retry_after_s > 0:
            return resp.retry_after_s + 1.0, backoff
        if resp.reset_epoch_s is not None and resp.reset_epoch_s - now > 0:
            return resp.reset_epoch_s - now + 1.0, backoff
        return rate_default, backoff
    return backoff, backoff * 2


def _retryable(status: int | None) -> bool:
    return status is None or status in (403, 429) or 500 <= status <= 599


def fetch_enrichment(names: DataFrame, lookup: Callable[[str], Response], max_attempts: int = 4,
                     partitions: int | None = None, sleep: Callable[[float], None] = time.sleep,
                     clock: Callable[[], float] = time.time, interval_s: float = 0.0) -> DataFrame:
    """Attempt log (full_name, attempt, status, body, retry_after_s,
    reset_epoch_s, attempted_at) of looking up every name in ``names``.

    All tasks together send at most one request per ``interval_s`` seconds:
    each of the ``partitions`` tasks (default: the cluster's cores) leaves
    that many times the interval between its own."""
    partitions = partitions or names.sparkSession.sparkContext.defaultParallelism
    spacing = interval_s * partitions

    def run(batches):
        import datetime as dt

        import pandas as pd
        due = None
        for b in batches:
            out = []
            for name in b["full_name"]:
                backoff = 1.0
                for attempt in range(1, max_attempts + 1):
                    if due is not None and due > clock():
                        sleep(due - clock())
                    now = clock()
                    due = now + spacing
                    try:
                        resp = lookup(name)
                    except Exception:
                        resp = Response(None)
                    out.append((name, attempt, resp.status, resp.body, resp.retry_after_s,
                                resp.reset_epoch_s, dt.datetime.fromtimestamp(now, dt.timezone.utc)
                                .replace(tzinfo=None)))
                    if not _retryable(resp.status) or attempt == max_attempts:
                        break
                    wait, backoff = _wait(resp, now, backoff, 30.0)
                    sleep(wait)
            cols = [f.name for f in S.ECO_ATTEMPTS.fields]
            frame = pd.DataFrame(out, columns=cols)
            for c in ("status", "retry_after_s", "reset_epoch_s", "attempt"):
                frame[c] = frame[c].astype("Int64")
            yield frame
    parted = names.select("full_name").distinct().repartition(partitions, "full_name")
    return parted.mapInPandas(run, S.ECO_ATTEMPTS)


def land_attempts(log: DataFrame, path: str) -> DataFrame:
    """Write the attempt log once and return it read back, so that retried
    tasks or later readers never call the service again."""
    log.write.mode("append").parquet(path)
    return log.sparkSession.read.schema(S.ECO_ATTEMPTS).parquet(path)


def pending_for_fetch(repos: DataFrame) -> DataFrame:
    """Distinct names of rows without an enrichment stamp."""
    return repos.where(F.col("eco_synced_at").isNull()).select("full_name").distinct()
