"""Enrichment passes: resolve pending names against the landed attempt
log and stamp the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.operators.attempts import ENRICH_BUDGET, RESOLVE_ATTEMPTS_SQL, resolve_attempts
from forgecat.operators.merge import apply_enrichment
from forgecat.operators.ranking import global_position, top_k
from forgecat.session import run_folder, written
from forgecat.sources import snapshots
from forgecat.sources.enrichment_docs import FLATTEN_ENRICHMENT_SQL
from forgecat.plans.ingest import INGEST_SEARCH_PAGES_SQL
from forgecat.sources.tables import CONFORM_CATALOG_SQL


def pending_name_priority(repos: DataFrame) -> DataFrame:
    """Pending names with their priority: the most stars among the name's
    pending rows (NULL last), then the name."""
    return (repos.where(F.col("eco_synced_at").isNull())
            .groupBy("full_name").agg(F.max("stars").alias("stars")))


def resolve_pending(repos: DataFrame, attempts: DataFrame, budget: int = ENRICH_BUDGET) -> DataFrame:
    """Outcome and values for every pending name; names absent from the log
    are failed."""
    names = pending_name_priority(repos)
    res = resolve_attempts(attempts, budget, with_values=True)
    out = names.join(res, "full_name", "left")
    return out.select("full_name", "stars", F.coalesce("outcome", F.lit("failed")).alias("outcome"),
                      "deciding_attempt", "values", F.col("outcome").isNotNull().alias("requested"))


def pass_results(repos: DataFrame, attempts: DataFrame, limit: int = 0, budget: int = ENRICH_BUDGET) -> DataFrame:
    """``resolve_pending``, written once for all that read it; with ``limit``
    only the names with the most stars."""
    res = resolve_pending(repos, attempts, budget)
    if limit:
        res = res.orderBy(F.col("stars").desc_nulls_last(), F.col("full_name")).limit(limit)
    return written(res, run_folder(repos.sparkSession, "resolved"))


def enrich_pass(repos: DataFrame, attempts: DataFrame, synced_at, limit: int = 0,
                budget: int = ENRICH_BUDGET) -> tuple[DataFrame, DataFrame]:
    """One pass over pending names, highest stars first. ``limit`` counts
    names attempted (0: all). Returns the new catalog (not yet written) and
    a one-row DataFrame of stamped and failed name counts."""
    res = pass_results(repos, attempts, limit, budget)
    counts = res.agg(F.count_if(F.col("outcome").isin("found", "not_found")).alias("stamped"),
                     F.count_if(F.col("outcome") == "failed").alias("failed"))
    return apply_enrichment(repos, res, synced_at), counts


def enrich_catalog(repos: DataFrame, attempts: DataFrame, out_dir: str, synced_at,
                   version: int = 1, budget: int = ENRICH_BUDGET) -> DataFrame:
    """One enrichment pass, committed as a new catalog snapshot. The
    stamped and failed counts are recorded in the snapshot's manifest
    note."""
    spark = repos.sparkSession
    merged, counts = enrich_pass(repos, attempts, synced_at, 0, budget)
    c = counts.first()
    path = snapshots.commit(merged, f"{out_dir}/repos", version,
                            note=f"enrich stamped={c['stamped']} failed={c['failed']}")
    return snapshots.read_snapshot(spark, path)


def next_enrichment_batch(repos: DataFrame, attempts: DataFrame, synced_at, limit: int = 500,
                          budget: int = ENRICH_BUDGET) -> DataFrame:
    """After a pass over ``repos``: the next ``limit`` pending rows, skipping
    names that failed in it, highest stars first."""
    res = pass_results(repos, attempts, 0, budget)
    failed = res.where(F.col("requested") & (F.col("outcome") == "failed")).select("full_name")
    pending = (apply_enrichment(repos, res, synced_at).where(F.col("eco_synced_at").isNull())
               .join(failed, "full_name", "left_anti"))
    order = [F.col("stars").desc_nulls_last(), F.col("full_name").asc(), F.col("repo_id").asc()]
    return top_k(pending.select("repo_id", "full_name", "stars"), order, limit).select("rank", "repo_id", "full_name", "stars")


def enrich_until_drained(repos: DataFrame, attempts: DataFrame, out_dir: str, synced_at,
                         batch: int = 500, budget: int = ENRICH_BUDGET) -> DataFrame:
    """Enrichment in batches of ``batch`` pending names, highest stars
    first, never retrying a name tried earlier in the run, until no untried
    pending name remains or a batch stamps nothing. Names of later batches
    stay unchanged.

    Stamping one name never changes whether another name is pending, and
    the log is already landed, so the batches are consecutive slices of one
    fixed priority order. The log is read once for all pending names, the
    per-batch stamped counts find the stopping batch, and one job writes the
    catalog with the ``batch`` that stamped each row. That one table holds the
    catalog as every batch left it: see ``catalog_after_batch``."""
    spark = repos.sparkSession
    res = resolve_pending(repos, attempts, budget)
    ranked = global_position(res, [F.col("stars").desc_nulls_last(), F.col("full_name").asc()], "pos")
    planned = ranked.withColumn("batch", ((F.col("pos") - 1) / F.lit(batch)).cast("int"))
    stamps = F.col("outcome").isin("found", "not_found")
    per_batch = planned.groupBy("batch").agg(F.count_if(stamps).alias("stamped"))
    s = per_batch.agg(F.max("batch").alias("last"),
                      F.min(F.when(F.col("stamped") == 0, F.col("batch"))).alias("stop")).first()
    last = -1 if s["last"] is None else s["last"] if s["stop"] is None else s["stop"]
    applied = planned.where((F.col("batch") <= last) & stamps)
    rows = repos.join(applied.select("full_name", "batch"), "full_name", "left").select(*repos.columns, "batch")
    final = apply_enrichment(rows, applied.drop("batch"), synced_at)
    path = snapshots.commit(final, f"{out_dir}/repos", 1, note=f"enriched in {last + 1} batches")
    return snapshots.read_snapshot(spark, path).drop("batch")


def catalog_after_batch(repos: DataFrame, out_dir: str, batch: int) -> DataFrame:
    """The catalog as batch number ``batch`` (from 0) of the run in ``out_dir``
    left it; ``repos`` is what the run started from."""
    final = snapshots.read_snapshot(repos.sparkSession, snapshots.latest(repos.sparkSession, f"{out_dir}/repos")[1])
    later = final.where(F.col("batch") > batch).select("repo_id")
    return (final.where(F.col("batch").isNull() | (F.col("batch") <= batch)).drop("batch")
            .unionByName(repos.join(later, "repo_id", "left_semi").select(*S.REPOS_COLUMNS)))


def enrichment_schedule(repos: DataFrame, interval_ms: int = 260, run_ms: int = 120 * 60_000) -> DataFrame:
    """When each pending name is requested if all workers together send one
    request per ``interval_ms``, in runs of ``run_ms``: full_name, run (from 1)
    and start_ms within the run. Names with the most stars come first."""
    order = [F.col("stars").desc_nulls_last(), F.col("full_name").asc()]
    place = F.col("place").cast("long") - 1
    per_run = -(-run_ms // interval_ms)
    return global_position(pending_name_priority(repos), order, "place").select(
        "full_name", (F.floor(place / per_run) + 1).cast("int").alias("run"), (place % per_run * interval_ms).alias("start_ms"))


# Reference SQL (DuckDB, over the stored tables) --------------------------

def _apply_sql(names_filter: str = "", base: str = CONFORM_CATALOG_SQL) -> str:
    """Catalog after applying the resolved outcome of pending names
    (optionally restricted by ``names_filter`` over p.full_name)."""
    cols = ["r.repo_id"] + [f"r.{c}" for c in S.INGEST_COLUMNS]
    for c in S.ECO_COLUMNS:
        if c == "eco_synced_at":
            cols.append("CASE WHEN x.full_name IS NOT NULL THEN TIMESTAMP '2026-07-06 00:00:00' "
                        "ELSE r.eco_synced_at END AS eco_synced_at")
        elif c in S.ECO_VALUE_COLUMNS:
            nf = "[]::VARCHAR[]" if c in ("eco_topics", "eco_files") else "NULL"
            cols.append(f"CASE WHEN x.outcome = 'found' THEN x.{c} WHEN x.outcome = 'not_found' THEN {nf} "
                        f"ELSE r.{c} END AS {c}")
        else:
            cols.append(f"r.{c}")
    return f"""
WITH r AS ({base}),
p AS (SELECT full_name, max(stars) AS stars FROM r WHERE eco_synced_at IS NULL GROUP BY full_name),
res AS ({RESOLVE_ATTEMPTS_SQL}), f AS ({FLATTEN_ENRICHMENT_SQL}),
pr AS (SELECT p.full_name, p.stars, coalesce(res.outcome, 'failed') AS outcome, res.deciding_attempt
       FROM p LEFT JOIN res ON res.full_name = p.full_name),
ranked AS (SELECT *, (row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name) - 1) // 500 AS batch
           FROM pr),
x AS (SELECT ranked.full_name, ranked.outcome, f.* EXCLUDE (full_name, attempt, ok)
      FROM ranked LEFT JOIN f ON f.full_name = ranked.full_name AND f.attempt = ranked.deciding_attempt
      WHERE ranked.outcome IN ('found', 'not_found') {names_filter})
SELECT {', '.join(cols)} FROM r LEFT JOIN x ON x.full_name = r.full_name
"""


ENRICH_CATALOG_SQL = _apply_sql()

ENRICH_UNTIL_DRAINED_SQL = _apply_sql("""AND ranked.batch <= coalesce(
    (SELECT min(batch) FROM (SELECT batch, count(*) FILTER (WHERE outcome IN ('found', 'not_found')) AS s
                             FROM ranked GROUP BY batch) b WHERE s = 0), 1000000000)""")

CRAWL_CATALOG_SQL = _apply_sql(base=INGEST_SEARCH_PAGES_SQL)

NEXT_ENRICHMENT_BATCH_SQL = f"""
WITH e AS ({ENRICH_CATALOG_SQL}), failed AS (SELECT full_name FROM ({RESOLVE_ATTEMPTS_SQL}) q
                                            WHERE outcome = 'failed')
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, repo_id) AS INTEGER) AS rank,
       repo_id, full_name, stars
FROM e WHERE eco_synced_at IS NULL AND full_name NOT IN (SELECT full_name FROM failed)
ORDER BY stars DESC NULLS LAST, full_name, repo_id LIMIT 500
"""


def enrich_live(repos: DataFrame, lookup, out_dir: str, synced_at, limit: int = 0,
                partitions: int | None = None, sleep=None, budget: int = ENRICH_BUDGET) -> DataFrame:
    """One pass against a live enrichment source: the pending names
    (highest stars first, the first ``limit`` when given; 0 means all) are
    looked up across the cluster, the attempt log is landed once below
    ``out_dir``, and the catalog is stamped from it and committed. Names
    that fail stay pending for the next pass; names not attempted are
    unchanged. ``limit`` counts names attempted, not successes."""
    import time

    from forgecat.operators.fetch import fetch_enrichment, land_attempts
    names = pending_name_priority(repos)
    if limit:
        names = names.orderBy(F.col("stars").desc_nulls_last(), F.col("full_name")).limit(limit)
    log = fetch_enrichment(names, lookup, budget, partitions, sleep or time.sleep)
    landed = land_attempts(log, f"{out_dir}/attempts")
    return enrich_catalog(repos, landed, out_dir, synced_at, 1, budget)


ENRICHMENT_SCHEDULE_SQL = """
WITH p AS (SELECT full_name, row_number() OVER (ORDER BY max(stars) DESC NULLS LAST, full_name) - 1 AS i
           FROM repos WHERE eco_synced_at IS NULL GROUP BY full_name)
SELECT full_name, CAST(i // 27693 + 1 AS INTEGER) AS run, i % 27693 * 260 AS start_ms FROM p
"""
