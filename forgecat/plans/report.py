"""The published report: eight outputs from one pinned catalog snapshot.

The catalog is conformed once and pinned (written as Parquet and read back),
so every output reads the same rows even if the source changes while the
report runs, reads only the columns it needs, and does not decode the JSON
lists again. Outputs are written in a fixed order and the
job stops at the first failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.functions import duck as D
from forgecat.operators import coverage as CO
from forgecat.operators import health as HE
from forgecat.operators import summaries as SU
from forgecat.functions.bands import BANDS, band_table
from forgecat.operators.ranking import one_row_join
from forgecat.session import run_folder, written
from forgecat.sources import sinks

_RESULT = "output string, entries long"


def coverage_document(matrix: DataFrame, months: DataFrame) -> DataFrame:
    """{bands: [{lo, hi, label}], months: [...], cells: [[{repos, cov}]]},
    cells indexed by band then month, as one JSON text."""
    rows = (matrix.groupBy("band_index")
            .agg(F.sort_array(F.collect_list(F.struct("month", "repos", "cov"))).alias("cells")))
    grid = rows.agg(F.sort_array(F.collect_list(F.struct("band_index", "cells"))).alias("g"))
    axis = months.agg(F.sort_array(F.collect_list(F.struct("month_index", "month"))).alias("m"))
    bands = band_table(matrix.sparkSession).agg(
        F.sort_array(F.collect_list(F.struct("band_index", "lo", "hi", "label"))).alias("b"))
    doc = one_row_join(one_row_join(grid, axis), bands)
    return doc.select(F.to_json(F.struct(
        F.transform("b", lambda x: F.struct(x["lo"].alias("lo"), x["hi"].alias("hi"),
                                            x["label"].alias("label"))).alias("bands"),
        F.transform("m", lambda x: x["month"]).alias("months"),
        F.transform("g", lambda r: F.transform(r["cells"], lambda c: F.struct(
            c["repos"].alias("repos"), c["cov"].alias("cov")))).alias("cells"))).alias("value"))


def publish(repos: DataFrame, summaries: dict[str, DataFrame], months: DataFrame, out_dir: str) -> DataFrame:
    """Write the ranking extract of ``repos`` and the ``summaries`` below
    ``out_dir`` in a fixed order, and return one row per output with its entry
    count. ``summaries`` holds meta, top_repos, trends, topics, languages,
    coverage (one row per cell) and health."""
    results = []

    def document(name, order=None, single=False):
        rows = summaries[name].persist()
        count = 1 if single else rows.count()
        sinks.write_summary(sinks.summary_document(rows, order, single), f"{out_dir}/{name}.json")
        rows.unpersist()
        results.append((name, count))

    document("meta", single=True)
    document("top_repos", order=["rank"])
    sinks.write_ranking(repos, f"{out_dir}/extract")
    results.append(("extract", repos.sparkSession.read.parquet(f"{out_dir}/extract").count()))
    document("trends", order=["year"])
    document("topics", order=["rank"])
    document("languages", order=["rank"])
    sinks.write_summary(coverage_document(summaries["coverage"], months), f"{out_dir}/coverage.json")
    results.append(("coverage", len(BANDS) * months.count()))
    document("health", single=True)
    return repos.sparkSession.createDataFrame(results, _RESULT)


def build_report(repos: DataFrame, windows: DataFrame, out_dir: str, as_of) -> DataFrame:
    """Write meta, top_repos, the ranking extract, trends, topics,
    languages, coverage and health below ``out_dir`` (replacing earlier
    outputs) and return one row per output with its entry count."""
    pin = run_folder(repos.sparkSession, "report-pin")
    pinned, wins = written(repos, f"{pin}/repos"), written(windows, f"{pin}/crawl_windows")
    summaries = {
        "meta": SU.meta_summary(pinned, as_of), "top_repos": SU.top_repos(pinned), "trends": SU.yearly_trends(pinned),
        "topics": SU.topic_counts(pinned), "languages": SU.language_counts(pinned),
        "coverage": CO.coverage_matrix(pinned, wins, as_of), "health": HE.health_summary(pinned)}
    return publish(pinned, summaries, CO.coverage_months(pinned, as_of), out_dir)


def export_ranking_extract(repos: DataFrame, path: str) -> DataFrame:
    """Write the extract and return the written rows as stored."""
    sinks.write_ranking(repos, path)
    return repos.sparkSession.read.schema(S.RANKING).parquet(path)



# Reference SQL (DuckDB, over the stored tables) --------------------------

EXPORT_RANKING_EXTRACT_SQL = f"""
SELECT full_name, stars, forks, coalesce(language, '') AS language, coalesce(description, '') AS description,
       coalesce(html_url, '') AS html_url, {D.string_list('topics')} AS topics
FROM repos
"""

AGGREGATE_REPORT_SQL = f"""
SELECT 'meta' AS output, 1 AS entries
UNION ALL SELECT 'top_repos', least(1000, count(*)) FROM repos
UNION ALL SELECT 'extract', count(*) FROM repos
UNION ALL SELECT 'trends', count(DISTINCT year(created_at)) FROM repos
UNION ALL SELECT 'topics', least(100, count(DISTINCT topic)) FROM
  (SELECT unnest({D.string_list('topics')}) AS topic FROM repos) t WHERE topic <> ''
UNION ALL SELECT 'languages', least(40, count(DISTINCT language)) FROM repos WHERE language <> ''
UNION ALL SELECT 'coverage', 8 * count(*) FROM ({CO.COVERAGE_MONTHS_SQL}) m
UNION ALL SELECT 'health', 1
"""
