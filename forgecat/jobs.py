"""Runnable jobs over one catalog folder.

Each function takes a session and the folder that holds the stored tables
(``repos``, ``repos_legacy``, ``search_pages``, ``eco_attempts`` and
``crawl_windows``, one ``<name>.parquet`` each) and returns the job's result
as a DataFrame. Jobs that publish or merge also write below the session's
``spark.checkpoint.dir``.

``AS_OF`` and ``SYNCED_AT`` are the clock values the jobs use by default:
the moment the stored snapshot was taken. Pass the current time in a live
deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgecat.operators import approx as AP
from forgecat.operators import attempts as AT
from forgecat.operators import audit as AU
from forgecat.operators import coverage as CO
from forgecat.operators import health as HE
from forgecat.operators import keyspace as KS
from forgecat.operators import landed_windows as LW
from forgecat.operators import related as RE
from forgecat.operators import search as SE
from forgecat.operators import star_history as SH
from forgecat.operators import summaries as SU
from forgecat.operators import text_index as TI
from forgecat.operators import items as IT
from forgecat.operators import topics as TO
from forgecat.plans import copies as PC
from forgecat.plans import enrich as PE
from forgecat.plans import enumerate as PN
from forgecat.plans import ingest as PI
from forgecat.plans import progress as PP
from forgecat.plans import refresh as PF
from forgecat.plans import report as PR
from forgecat.plans import running_report as PU
from forgecat.plans import setup as PS
from forgecat.session import run_folder, written
from forgecat.streaming import crawl as ST_C
from forgecat.streaming import enrichment as ST_E
from forgecat.streaming import ingest as ST_I
from forgecat.streaming import quota as ST_Q
from forgecat.streaming import retry_stats as ST_R
from forgecat.sources import enrichment_docs as ED
from forgecat.sources import search_pages as SP
from forgecat.sources import sinks as SK
from forgecat.sources import snapshots as SN
from forgecat.sources.tables import TableSet, conform_repos

AS_OF = "2026-07-06 00:00:00"
SYNCED_AT = "2026-07-06 00:00:00"
#: The days on which the stored feeds landed.
FEED_DAYS = ("2026-06-23", "2026-07-05")


def _t(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


# Summaries -----------------------------------------------------------------

def language_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.language_counts(_t(spark, root).repos())


def yearly_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.yearly_trends(_t(spark, root).repos())


def topic_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.topic_counts(_t(spark, root).repos())


def topic_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return TO.topic_cooccurrence(_t(spark, root).repos())


def top_repos_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.top_repos(_t(spark, root).repos())


def meta_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.meta_summary(_t(spark, root).repos(), AS_OF)


def catalog_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return SU.catalog_stats(t.repos(), t.windows())


def enrichment_state_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.enrichment_state_counts(_t(spark, root).repos())


def band_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.band_counts(_t(spark, root).repos())


def enrichment_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.enrichment_freshness(_t(spark, root).repos(), AS_OF)


def rising_repos_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return SU.rising_repos(t.repos_legacy_stored(), t.repos())


def catalog_diff_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return SU.catalog_diff(conform_repos(t.repos_legacy_stored()), t.repos())


def language_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.language_shares(_t(spark, root).repos())


def trend_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.trend_shares(_t(spark, root).repos())


def pending_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    return SU.pending_enrichment(_t(spark, root).repos())


# Health --------------------------------------------------------------------

def dds_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return HE.dds_histogram(_t(spark, root).repos())


def file_adoption_job(spark: SparkSession, root: str) -> DataFrame:
    return HE.file_adoption(_t(spark, root).repos())


def scorecard_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return HE.scorecard_summary(_t(spark, root).repos())


def health_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return HE.health_summary(_t(spark, root).repos())


def dds_bucket_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return HE.dds_bucket_shares(_t(spark, root).repos())


# Search --------------------------------------------------------------------
# The parameters are those of a saved example search of each kind.

def search_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return SE.search(_t(spark, root).repos(), q="  Parser\t", lang="", topics=["cli"], limit=40)


def search_total_job(spark: SparkSession, root: str) -> DataFrame:
    return SE.search_total(_t(spark, root).repos(), q="100%_", lang="", topics=[])


def search_top_job(spark: SparkSession, root: str) -> DataFrame:
    return SE.search_top(_t(spark, root).repos(), q="Web", lang="", topics=[])


def language_facets_job(spark: SparkSession, root: str) -> DataFrame:
    return SE.language_facets(_t(spark, root).repos())


def topic_facets_job(spark: SparkSession, root: str) -> DataFrame:
    return SE.topic_facets(_t(spark, root).repos())


def search_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the extract, then search it the way the site does."""
    path = f"{run_folder(spark, 'extract')}/ranking"
    SK.write_ranking(_t(spark, root).repos(), path)
    return SE.search_extract(spark, path, q=" Kit ", lang="Python")


# Keyspace ------------------------------------------------------------------
# Scope of the crawl the stored checkpoint belongs to.
SCOPE_DATE_TO = "2026-06-30"


def in_scope_repos_job(spark: SparkSession, root: str) -> DataFrame:
    return KS.in_scope(_t(spark, root).repos(), date_to=SCOPE_DATE_TO)


def bisect_keyspace_job(spark: SparkSession, root: str) -> DataFrame:
    tree = KS.bisect_keyspace(_t(spark, root).repos(), date_to=SCOPE_DATE_TO)
    return tree.select("star_min", "star_max", "date_min", "date_max", "n", "kind", "depth")


def leaf_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return KS.leaf_windows(_t(spark, root).windows())


def truncated_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return KS.truncated_windows(_t(spark, root).windows())


def window_queries_job(spark: SparkSession, root: str) -> DataFrame:
    return KS.window_queries(_t(spark, root).windows())


def recount_windows_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return KS.recount_windows(t.repos(), t.windows())


def drain_windows_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return KS.drain_windows(t.repos(), t.windows())


def overlapping_leaf_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return KS.overlapping_leaf_windows(_t(spark, root).windows())


def repos_outside_leaves_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return KS.repos_outside_leaves(t.repos(), t.windows(), date_to=SCOPE_DATE_TO)


def window_page_plan_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return KS.window_page_plan(t.windows(), spark.read.parquet(t.path("drain_log")))


def _page_results(spark: SparkSession, t: TableSet) -> DataFrame:
    return written(SP.page_results(t.search_pages()), f"{run_folder(spark, 'page-results')}/pages")


def checkpoint_landed_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Commit the checkpoint with all drained windows marked and return it."""
    t = _t(spark, root)
    marked = LW.mark_landed_windows(t.windows(), _page_results(spark, t), AS_OF)
    path = SN.commit(marked, f"{run_folder(spark, 'landed')}/crawl_windows", 1, note="landed windows")
    return SN.read_snapshot(spark, path)


def vanished_repos_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return LW.vanished_repos(t.repos(), _page_results(spark, t))


# Coverage ------------------------------------------------------------------

def coverage_months_job(spark: SparkSession, root: str) -> DataFrame:
    return CO.coverage_months(_t(spark, root).repos(), AS_OF)


def coverage_density_job(spark: SparkSession, root: str) -> DataFrame:
    return CO.coverage_density(_t(spark, root).repos(), AS_OF)


def window_cell_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return CO.window_cell_overlap(t.windows(), t.repos(), AS_OF)


def coverage_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return CO.coverage_ratio(t.windows(), t.repos(), AS_OF)


def coverage_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return CO.coverage_matrix(t.repos(), t.windows(), AS_OF)


def coverage_levels_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return CO.coverage_levels(t.repos(), t.windows(), AS_OF)


def coverage_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return CO.coverage_gaps(t.repos(), t.windows(), AS_OF)


# Attempt logs --------------------------------------------------------------

def attempt_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return AT.attempt_outcomes(_t(spark, root).eco_attempts())


def resolve_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    return AT.resolve_attempts(_t(spark, root).eco_attempts())


def retry_waits_job(spark: SparkSession, root: str) -> DataFrame:
    return AT.retry_waits(_t(spark, root).eco_attempts())


def retry_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return AT.retry_stats(_t(spark, root).eco_attempts())


def enrichment_run_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return AT.enrichment_run_counts(t.repos(), t.eco_attempts())


def resolve_search_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    return AT.resolve_search_attempts(_t(spark, root).search_pages())


def search_retry_waits_job(spark: SparkSession, root: str) -> DataFrame:
    return AT.search_retry_waits(_t(spark, root).search_pages())


# Decoding and conforming ---------------------------------------------------

def parse_search_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return SP.parse_search_pages(_t(spark, root).search_pages())


def invalid_search_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine and return it as written."""
    return written(SP.invalid_search_pages(_t(spark, root).search_pages()), f"{run_folder(spark, 'quarantine')}/pages")


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return SP.quarantine_summary(_t(spark, root).search_pages())


def normalize_search_items_job(spark: SparkSession, root: str) -> DataFrame:
    return SP.normalize_search_items(_t(spark, root).search_pages(), SYNCED_AT)


def latest_search_items_job(spark: SparkSession, root: str) -> DataFrame:
    return IT.latest_search_items(SP.parse_search_pages(_t(spark, root).search_pages()))


def flatten_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    return ED.flatten_enrichment(_t(spark, root).eco_attempts())


def conform_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).repos()


def conform_legacy_repos_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_repos(_t(spark, root).repos_legacy_stored())


def export_catalog_text_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return SK.catalog_text_lists(_t(spark, root).repos())


# Merges, passes and published outputs --------------------------------------

def upsert_change_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    winners = IT.winning_items(SP.normalize_search_items(t.search_pages(), SYNCED_AT))
    return IT.upsert_change_counts(winners, t.repos())


def ingest_search_pages_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PI.ingest_search_pages(t.search_pages(), t.repos(), run_folder(spark, "ingest"), SYNCED_AT)


def enrich_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PE.enrich_catalog(t.repos(), t.eco_attempts(), run_folder(spark, "enrich"), SYNCED_AT)


def next_enrichment_batch_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PE.next_enrichment_batch(t.repos(), t.eco_attempts(), SYNCED_AT)


def enrich_until_drained_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PE.enrich_until_drained(t.repos(), t.eco_attempts(), run_folder(spark, "drain"), SYNCED_AT)


def init_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PS.init_catalog(spark, t.path("repos"), t.path("crawl_windows"), run_folder(spark, "init"))


def enumerate_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    windows, _truncated = PN.enumerate_catalog(t.repos(), t.windows(), run_folder(spark, "enumerate"),
                                               AS_OF, date_to=SCOPE_DATE_TO)
    return windows


def export_ranking_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return PR.export_ranking_extract(_t(spark, root).repos(), run_folder(spark, "extract"))


def top_of_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the extract, then read the front page's repos from it."""
    path = f"{run_folder(spark, 'extract')}/ranking"
    SK.write_ranking(_t(spark, root).repos(), path)
    return SK.read_top_ranking(spark, path)


def aggregate_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PR.build_report(t.repos(), t.windows(), run_folder(spark, "report"), AS_OF)


def report_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Count the stored catalog, take in the landed pages, and bring the
    report and its counts up to date from the parts that changed."""
    t, work = _t(spark, root), run_folder(spark, "running-report")
    ST_I.seed_catalog(t.repos(), f"{work}/repos")
    table = ST_I.catalog_table(spark, f"{work}/repos")
    PU.refresh_counts(table, f"{work}/counts")
    ST_I.merge_pages(t.search_pages(), 0, table, SYNCED_AT)
    PU.refresh_report(table, t.windows(), f"{work}/counts", f"{work}/report", AS_OF)
    return PU.refresh_counts(table, f"{work}/counts")


# Streams -------------------------------------------------------------------

def stream_ingest_pages_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ST_I.stream_ingest(spark, t.path("search_pages"), t.repos(), run_folder(spark, "stream-ingest"),
                              SYNCED_AT)


def resume_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Bounded runs of the streaming ingest until the input is consumed,
    then one further run with no new input, which changes nothing."""
    t = _t(spark, root)
    work = run_folder(spark, "resume-ingest")
    ST_I.stream_ingest(spark, t.path("search_pages"), t.repos(), work, SYNCED_AT,
                       max_files_per_trigger=1, max_runtime_s=60)
    return ST_I.stream_ingest(spark, t.path("search_pages"), t.repos(), work, SYNCED_AT,
                              max_files_per_trigger=1, max_runtime_s=60)


def stream_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ST_E.stream_enrichment(spark, t.path("eco_attempts"), t.repos(),
                                  run_folder(spark, "stream-enrich"), SYNCED_AT)


def stream_retry_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ST_R.stream_retry_stats(spark, t.path("eco_attempts"), run_folder(spark, "stream-retry"))


def crawl_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ST_C.crawl_catalog(spark, t.path("search_pages"), t.repos(), t.path("eco_attempts"),
                              run_folder(spark, "crawl"), SYNCED_AT)


def follow_crawl_job(spark: SparkSession, root: str) -> DataFrame:
    """A followed crawl of a feed that has ended."""
    t = _t(spark, root)
    return ST_C.follow_crawl(spark, t.path("search_pages"), t.repos(), t.windows(), t.path("eco_attempts"),
                             run_folder(spark, "follow"), AS_OF, lambda: False)


def refresh_site_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PF.refresh_site(spark, t.path("search_pages"), t.repos(), t.windows(), t.path("eco_attempts"),
                           run_folder(spark, "refresh"), AS_OF)


def quota_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ST_Q.quota_usage(spark, t.path("search_pages"), t.path("drain_log"), t.path("eco_attempts"),
                            run_folder(spark, "quota"))


# Approximate summaries -----------------------------------------------------

def approx_topic_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_topic_counts(_t(spark, root).repos())


def approx_distinct_topics_job(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_distinct_topics(_t(spark, root).repos())


def approx_star_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_star_quantiles(_t(spark, root).repos())


# Upkeep of the catalog -------------------------------------------------------

def star_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return SH.star_history([t.repos_legacy_stored(), t.repos_stored()], SP.parse_search_pages(t.search_pages()))


def validate_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Broken rows, also written aside with the number of rows per rule."""
    out = run_folder(spark, "audit")
    broken = written(AU.validate_catalog(_t(spark, root).repos_stored()), f"{out}/broken_rows")
    written(AU.broken_per_rule(broken), f"{out}/rows_per_rule")
    return broken


def enrichment_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return PE.enrichment_schedule(_t(spark, root).repos())


def merge_catalog_copies_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PC.merge_catalog_copies(t.repos(), conform_repos(t.repos_legacy_stored()), run_folder(spark, "merge-copies"))


def prune_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PC.prune_catalog(t.search_pages(), _page_results(spark, t), t.repos(), run_folder(spark, "prune"), SYNCED_AT)


def build_search_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the text index, sorted by gram, and count the repos of each gram."""
    index = TI.text_index(_t(spark, root).repos()).repartitionByRange("gram", "repo_id").sortWithinPartitions("gram", "repo_id")
    return TI.gram_counts(written(index, f"{run_folder(spark, 'text-index')}/grams"))


def crawl_progress_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return PP.crawl_progress_history(t.search_pages(), t.repos(), t.windows(), t.eco_attempts(), *FEED_DAYS)


def related_repos_job(spark: SparkSession, root: str) -> DataFrame:
    return RE.related_repos(_t(spark, root).repos())
