"""The report of a catalog that keeps changing, from counts kept beside it.

A refresh reads the parts of the catalog that were replaced since the last
one, corrects the counts by them and publishes the same outputs as a full
rebuild. Only the ranking extract, which is sorted as a whole, is written anew."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgecat import schemas as S
from forgecat.operators import coverage as CO
from forgecat.operators import running_counts as RC
from forgecat.operators import summaries as SU
from forgecat.operators.ranking import least_stars_of_top
from forgecat.plans.ingest import INGEST_SEARCH_PAGES_SQL
from forgecat.plans.report import publish
from forgecat.sources import snapshots
from forgecat.sources.parted import PartedTable


def refresh_counts(table: PartedTable, counts_dir: str) -> DataFrame:
    """Bring the counts in ``counts_dir`` up to the newest version of
    ``table`` and return them. The first call counts the whole table; later
    ones read only parts that changed. Repeating a call changes nothing."""
    spark, last = table.spark, snapshots.latest(table.spark, counts_dir)
    if last is None:
        fresh = RC.catalog_counts(table.read())
    elif last[0] < table.version:
        fresh = RC.updated_counts(snapshots.read_snapshot(spark, last[1]), *table.changes(last[0]))
    else:
        return snapshots.read_snapshot(spark, last[1])
    return snapshots.read_snapshot(spark, snapshots.commit(fresh, counts_dir, table.version, note="report counts"))


def top_of(repos: DataFrame, counts: DataFrame, k: int = 1000) -> DataFrame:
    """``top_repos`` that skips files and row groups whose stars are too few."""
    least = least_stars_of_top(RC.star_counts(counts), k)
    return SU.top_repos(repos if least is None else repos.where(repos.stars >= least), k)


def refresh_report(table: PartedTable, windows: DataFrame, counts_dir: str, out_dir: str, as_of) -> DataFrame:
    """Publish the report of the newest version of ``table`` to ``out_dir``,
    equal to what ``build_report`` publishes, and return its entry counts."""
    counts = refresh_counts(table, counts_dir)
    repos, newest = table.read().select(*S.REPOS_COLUMNS), RC.newest_month(counts)
    summaries = {
        "meta": RC.meta(counts, as_of), "top_repos": top_of(repos, counts), "trends": RC.years(counts),
        "topics": RC.topics(counts), "languages": RC.languages(counts),
        "coverage": CO.dense_matrix(RC.density(counts), CO.coverage_ratio(windows, newest, as_of)),
        "health": RC.health(counts)}
    return publish(repos, summaries, CO.coverage_months(newest, as_of), out_dir)


# Reference SQL (DuckDB, over the stored tables) --------------------------

REPORT_COUNTS_SQL = RC.counts_sql(INGEST_SEARCH_PAGES_SQL)
