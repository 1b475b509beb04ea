"""Hourly use of both services' request quotas, counted as the logs arrive.

The three request logs are read as one stream each and counted by api and hour
in Spark's state store. An hour is never closed, so a request counts in the hour
of its own time however late it lands. Each micro-batch writes the hours that it
changed; a batch that runs again after a stop writes the same figures again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.streaming.common import attempt_folder, read_landed, read_stream

#: Requests that each service accepts in an hour.
HOURLY_QUOTAS = {"search": 1800, "enrichment": 15_000}
_COUNTS = "api string, hour timestamp_ntz, requests long, rate_limited long, failed long, batch_id long"


def requests_per_hour(requests: DataFrame) -> DataFrame:
    """Requests, refusals and errors per ``api`` and hour of ``at``."""
    status = F.col("status")
    return (requests.groupBy("api", F.window("at", "1 hour").alias("_w"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(status.isin(403, 429)).alias("rate_limited"),
                 F.count_if(status.isNull() | status.between(500, 599)).alias("failed"))
            .select("api", F.col("_w.start").alias("hour"), "requests", "rate_limited", "failed"))


def _quota(api: Column, quotas: dict[str, int]) -> Column:
    return F.create_map(*[F.lit(x) for pair in quotas.items() for x in pair])[api]


def quota_usage(spark: SparkSession, pages_path: str, drain_path: str, attempts_path: str, work_dir: str,
                max_files_per_trigger: int | None = None, quotas: dict[str, int] = HOURLY_QUOTAS) -> DataFrame:
    """Take in the requests that landed since the last run in ``work_dir`` and
    return all hours so far: api, hour, requests, rate_limited, failed and
    quota_share. A replayed enrichment attempt (same name and number) is one
    request; rows of the other two logs are all requests of their own."""
    def requests(path, schema, api, at):
        log = read_stream(spark, path, schema, max_files_per_trigger)
        if api == "enrichment":
            log = log.select("full_name", "attempt", "status", at).dropDuplicates(["full_name", "attempt"])
        return log.select(F.lit(api).alias("api"), F.col(at).alias("at"), "status")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("*", F.lit(batch_id).cast("long").alias("batch_id"))
         .write.parquet(attempt_folder(f"{work_dir}/hours", batch_id)))

    no_hours = spark.createDataFrame([], _COUNTS)
    no_hours.write.parquet(attempt_folder(f"{work_dir}/hours", 0))
    search = requests(pages_path, S.SEARCH_PAGES, "search", "fetched_at").unionByName(
        requests(drain_path, S.DRAIN_LOG, "search", "landed_at"))
    for name, log in (("search", search), ("enrichment", requests(attempts_path, S.ECO_ATTEMPTS, "enrichment", "attempted_at"))):
        (requests_per_hour(log).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{work_dir}/checkpoint_{name}").trigger(availableNow=True).start().awaitTermination())
    hours = read_landed(spark, f"{work_dir}/hours", no_hours.schema)
    figures = F.struct("requests", "rate_limited", "failed")
    return (hours.groupBy("api", "hour").agg(F.max_by(figures, "batch_id").alias("f")).select("api", "hour", "f.*")
            .withColumn("quota_share", F.col("requests") / _quota(F.col("api"), quotas)))


# Reference SQL (DuckDB, over the stored tables) --------------------------

QUOTA_USAGE_SQL = """
WITH r AS (SELECT 'search' AS api, fetched_at AS t, status FROM search_pages
           UNION ALL SELECT 'search', landed_at, status FROM drain_log
           UNION ALL SELECT 'enrichment', any_value(attempted_at), any_value(status) FROM eco_attempts GROUP BY full_name, attempt)
SELECT api, date_trunc('hour', t) AS hour, count(*) AS requests, count(*) FILTER (status IN (403, 429)) AS rate_limited,
       count(*) FILTER (status IS NULL OR status BETWEEN 500 AND 599) AS failed,
       count(*) / CASE api WHEN 'search' THEN 1800 ELSE 15000 END AS quota_share
FROM r GROUP BY api, date_trunc('hour', t)
"""
