"""Attempt logs of the two remote clients, read as tables.

The enrichment client tries a name up to four times. 403/429 (rate
limits), 5xx and no response are retryable; the first non-retryable answer
decides (200 with a decodable body: found; 404: not found; anything else:
failed), and an exhausted budget is failed. A rate limit waits Retry-After
+ 1 s, else the time to the reset + 1 s, else 30 s; other retryable errors
back off 1, 2, 4 s, doubling only when a backoff is used. No wait follows
the last attempt.

The search client tries a page up to five times, sleeps a flat 5 s after
5xx or no response and a rate-limit wait with a 60 s default, also after
its last attempt, and treats every other non-200 status as fatal.

Per name (or page) the log holds at most a budget of distinct attempts, so
the per-key windows below run over bounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgecat.functions import duck as D
from forgecat.functions.status import enrichment_class, retryable_status
from forgecat.functions.values import epoch_seconds
from forgecat.operators.ranking import one_row_join
from forgecat.sources.enrichment_docs import ECO_VALUE_NAMES, with_decoded_body
from forgecat.sources.search_pages import decoded_pages

ENRICH_BUDGET = 4
SEARCH_BUDGET = 5


def classified_attempts(attempts: DataFrame) -> DataFrame:
    """Distinct (full_name, attempt) rows (exact replays count once) with
    ok, the ten decoded eco values, class and retryable. Bodies are decoded
    where they are read and never shuffled; ``retryable`` needs no body."""
    decoded = with_decoded_body(attempts).drop("body")
    cls = enrichment_class(F.col("status"), F.col("ok"))
    return (decoded.withColumn("class", cls).withColumn("retryable", retryable_status(F.col("status")))
            .dropDuplicates(["full_name", "attempt"]))


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    return classified_attempts(attempts).select("full_name", "attempt", "status", "class", "retryable")


def _with_decision(c: DataFrame, key: list[str]) -> DataFrame:
    """Adds ``deciding``: the first non-retryable attempt of the key."""
    w = Window.partitionBy(*key)
    return c.withColumn("deciding", F.min(F.when(~F.col("retryable"), F.col("attempt"))).over(w))


def considered_attempts(attempts: DataFrame, budget: int = ENRICH_BUDGET) -> DataFrame:
    """Classified attempts within the budget, with the name's deciding
    attempt and ``considered`` (up to and including the decision, or all
    when nothing decides)."""
    c = _with_decision(classified_attempts(attempts).where(F.col("attempt") <= budget), ["full_name"])
    return c.withColumn("considered", F.col("deciding").isNull() | (F.col("attempt") <= F.col("deciding")))


def resolve_attempts(attempts: DataFrame, budget: int = ENRICH_BUDGET, with_values: bool = False) -> DataFrame:
    """Per requested name: outcome (found, not_found or failed),
    deciding_attempt and attempts_used. With ``with_values``, also the ten
    eco values of the deciding attempt (for found names)."""
    c = considered_attempts(attempts, budget)
    at_decision = F.col("attempt") == F.col("deciding")
    aggs = [F.min("deciding").alias("deciding_attempt"),
            F.max(F.when(at_decision, F.col("class"))).alias("deciding_class"),
            F.count_if(F.col("considered")).cast("int").alias("attempts_used")]
    if with_values:
        aggs.append(F.max_by(F.struct(*ECO_VALUE_NAMES), F.when(at_decision, F.col("attempt")))
                    .alias("values"))
    r = c.groupBy("full_name").agg(*aggs)
    outcome = (F.when(F.col("deciding_class") == "found", "found")
               .when(F.col("deciding_class") == "not_found", "not_found").otherwise("failed"))
    cols = ["full_name", outcome.alias("outcome"), "deciding_attempt", "attempts_used"]
    if with_values:
        cols.append("values")
    return r.select(*cols)


def rate_limit_wait(retry_after: Column, reset: Column, at: Column, default: float) -> Column:
    until = reset.cast("double") - epoch_seconds(at)
    return (F.when(retry_after > 0, retry_after.cast("double") + 1.0)
            .when(until > 0, until + 1.0).otherwise(F.lit(default)))


def retry_waits(attempts: DataFrame, budget: int = ENRICH_BUDGET) -> DataFrame:
    """The wait charged after each retryable attempt that is not the last
    of the budget and precedes the name's decision."""
    c = considered_attempts(attempts, budget)
    waited = c.where(F.col("retryable") & (F.col("attempt") < budget)
                     & (F.col("deciding").isNull() | (F.col("attempt") < F.col("deciding"))))
    kind = F.when(F.col("status").isin(403, 429), "rate_limit").otherwise("backoff")
    waited = waited.withColumn("kind", kind)
    before = Window.partitionBy("full_name").orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.count_if(F.col("kind") == "backoff").over(before), F.lit(0))
    wait = F.when(F.col("kind") == "rate_limit", rate_limit_wait(
        F.col("retry_after_s"), F.col("reset_epoch_s"), F.col("attempted_at"), 30.0)) \
        .otherwise(F.pow(F.lit(2.0), used))
    return waited.select("full_name", "attempt", "kind", wait.alias("wait_s"))


def retry_stats(attempts: DataFrame, budget: int = ENRICH_BUDGET) -> DataFrame:
    """server_errors and rate_limited over considered attempts; retries and
    total_wait_s over retry_waits."""
    c = considered_attempts(attempts, budget).where("considered")
    counts = c.agg(F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
                   F.count_if(F.col("status").isin(403, 429)).alias("rate_limited"))
    waits = retry_waits(attempts, budget).agg(
        F.count(F.lit(1)).alias("retries"),
        F.coalesce(F.sum("wait_s"), F.lit(0.0)).alias("total_wait_s"))
    return one_row_join(counts, waits).select("server_errors", "rate_limited", "retries", "total_wait_s")


def pending_names(repos: DataFrame) -> DataFrame:
    return repos.where(F.col("eco_synced_at").isNull()).select("full_name").distinct()


def enrichment_run_counts(repos: DataFrame, attempts: DataFrame, budget: int = ENRICH_BUDGET) -> DataFrame:
    """Pending names stamped (found or not found), failed, and absent from
    the log."""
    out = pending_names(repos).join(resolve_attempts(attempts, budget), "full_name", "left")
    return out.agg(
        F.count_if(F.col("outcome").isin("found", "not_found")).alias("stamped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome").isNull()).alias("not_attempted"))


# Search pages -------------------------------------------------------------

def considered_search_attempts(pages: DataFrame, budget: int = SEARCH_BUDGET) -> DataFrame:
    """One row per (query, page, attempt) within the budget (the lowest
    page_id of a repeat), with reason, retryable, deciding and considered."""
    first = Window.partitionBy("query", "page", "attempt").orderBy("page_id")
    c = decoded_pages(pages.where(F.col("attempt") <= budget)).drop("_body", "body")
    c = c.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
    c = c.withColumn("retryable", retryable_status(F.col("status")))
    c = _with_decision(c, ["query", "page"])
    return c.withColumn("considered", F.col("deciding").isNull() | (F.col("attempt") <= F.col("deciding")))


def resolve_search_attempts(pages: DataFrame, budget: int = SEARCH_BUDGET) -> DataFrame:
    """Per (query, page): outcome ok / undecodable / fatal / exhausted, the
    deciding page_id and attempts used."""
    c = considered_search_attempts(pages, budget)
    at_decision = F.col("attempt") == F.col("deciding")
    r = c.groupBy("query", "page").agg(
        F.max(F.when(at_decision, F.col("reason"))).alias("reason"),
        F.max(F.when(at_decision, F.col("page_id"))).alias("deciding_page_id"),
        F.count_if(F.col("considered")).cast("int").alias("attempts_used"))
    outcome = (F.when(F.col("reason").isNull(), "exhausted")
               .when(F.col("reason").isin("ok", "undecodable"), F.col("reason")).otherwise("fatal"))
    return r.select("query", "page", outcome.alias("outcome"), "deciding_page_id", "attempts_used")


def search_retry_waits(pages: DataFrame, budget: int = SEARCH_BUDGET) -> DataFrame:
    """The sleep after each retryable attempt before the page's decision,
    the last attempt included."""
    c = considered_search_attempts(pages, budget)
    waited = c.where(F.col("retryable") & (F.col("deciding").isNull() | (F.col("attempt") < F.col("deciding"))))
    wait = F.when(F.col("status").isin(403, 429), rate_limit_wait(
        F.col("retry_after_s"), F.col("reset_epoch_s"), F.col("fetched_at"), 60.0)).otherwise(F.lit(5.0))
    return waited.select("page_id", "query", "page", "attempt", wait.alias("wait_s"))




# Reference SQL (DuckDB, over the stored tables) --------------------------

_CLASSIFIED = f"""
SELECT DISTINCT ON (full_name, attempt) full_name, attempt, status, retry_after_s, reset_epoch_s,
       attempted_at,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status = 200 THEN CASE WHEN {D.enrichment_decodes('body')} THEN 'found'
                                        ELSE 'undecodable' END
            WHEN status = 404 THEN 'not_found' WHEN status IN (403, 429) THEN 'rate_limited'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'fatal' END AS class
FROM eco_attempts
"""

ATTEMPT_OUTCOMES_SQL = f"""
SELECT full_name, attempt, status, class, class IN ('rate_limited', 'server_error', 'no_response') AS retryable
FROM ({_CLASSIFIED}) c
"""

_CONSIDERED = f"""
SELECT *, min(CASE WHEN NOT retryable THEN attempt END) OVER (PARTITION BY full_name) AS deciding
FROM ({ATTEMPT_OUTCOMES_SQL.replace('SELECT full_name, attempt, status, class,',
      'SELECT full_name, attempt, status, class, retry_after_s, reset_epoch_s, attempted_at,')}) o
WHERE attempt <= 4
"""

RESOLVE_ATTEMPTS_SQL = f"""
SELECT full_name,
       CASE max(CASE WHEN attempt = deciding THEN class END)
            WHEN 'found' THEN 'found' WHEN 'not_found' THEN 'not_found' ELSE 'failed' END AS outcome,
       CAST(min(deciding) AS INTEGER) AS deciding_attempt,
       CAST(count(*) FILTER (WHERE deciding IS NULL OR attempt <= deciding) AS INTEGER) AS attempts_used
FROM ({_CONSIDERED}) c GROUP BY full_name
"""

RETRY_WAITS_SQL = f"""
WITH w AS (
  SELECT *, CASE WHEN class = 'rate_limited' THEN 'rate_limit' ELSE 'backoff' END AS kind
  FROM ({_CONSIDERED}) c
  WHERE retryable AND attempt < 4 AND (deciding IS NULL OR attempt < deciding))
SELECT full_name, attempt, kind,
       CASE WHEN kind = 'rate_limit' THEN
              CASE WHEN retry_after_s > 0 THEN retry_after_s + 1.0
                   WHEN reset_epoch_s - epoch(attempted_at) > 0 THEN reset_epoch_s - epoch(attempted_at) + 1.0
                   ELSE 30.0 END
            ELSE pow(2.0, coalesce(count(*) FILTER (WHERE kind = 'backoff') OVER (
                   PARTITION BY full_name ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
       END AS wait_s
FROM w
"""

RETRY_STATS_SQL = f"""
SELECT (SELECT count(*) FILTER (WHERE status BETWEEN 500 AND 599) FROM ({_CONSIDERED}) c
        WHERE deciding IS NULL OR attempt <= deciding) AS server_errors,
       (SELECT count(*) FILTER (WHERE status IN (403, 429)) FROM ({_CONSIDERED}) c
        WHERE deciding IS NULL OR attempt <= deciding) AS rate_limited,
       count(*) AS retries, coalesce(sum(wait_s), 0.0) AS total_wait_s
FROM ({RETRY_WAITS_SQL}) w
"""

ENRICHMENT_RUN_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT full_name FROM repos WHERE eco_synced_at IS NULL),
r AS ({RESOLVE_ATTEMPTS_SQL})
SELECT count(*) FILTER (WHERE r.outcome IN ('found', 'not_found')) AS stamped,
       count(*) FILTER (WHERE r.outcome = 'failed') AS failed,
       count(*) FILTER (WHERE r.outcome IS NULL) AS not_attempted
FROM p LEFT JOIN r ON r.full_name = p.full_name
"""

_SEARCH_CONSIDERED = f"""
WITH d AS (SELECT DISTINCT ON (query, page, attempt) * FROM search_pages WHERE attempt <= 5
           ORDER BY query, page, attempt, page_id),
c AS (SELECT *, status IS NULL OR status IN (403, 429) OR status BETWEEN 500 AND 599 AS retryable,
             CASE WHEN status = 200 THEN CASE WHEN {D.search_body_decodes('body')} THEN 'ok'
                                              ELSE 'undecodable' END
                  ELSE 'fatal' END AS verdict
      FROM d)
SELECT *, min(CASE WHEN NOT retryable THEN attempt END) OVER (PARTITION BY query, page) AS deciding FROM c
"""

RESOLVE_SEARCH_ATTEMPTS_SQL = f"""
SELECT query, page, coalesce(max(CASE WHEN attempt = deciding THEN verdict END), 'exhausted') AS outcome,
       max(CASE WHEN attempt = deciding THEN page_id END) AS deciding_page_id,
       CAST(count(*) FILTER (WHERE deciding IS NULL OR attempt <= deciding) AS INTEGER) AS attempts_used
FROM ({_SEARCH_CONSIDERED}) c GROUP BY query, page
"""

SEARCH_RETRY_WAITS_SQL = f"""
SELECT page_id, query, page, attempt,
       CASE WHEN status IN (403, 429) THEN
              CASE WHEN retry_after_s > 0 THEN retry_after_s + 1.0
                   WHEN reset_epoch_s - epoch(fetched_at) > 0 THEN reset_epoch_s - epoch(fetched_at) + 1.0
                   ELSE 60.0 END
            ELSE 5.0 END AS wait_s
FROM ({_SEARCH_CONSIDERED}) c
WHERE retryable AND (deciding IS NULL OR attempt < deciding)
"""
