"""Running retry totals over the attempt log read as a stream.

The stream groups by name and keeps, in Spark's state store, the attempts
within the budget without their bodies. An attempt remembers the batch that
first brought it, so a repeated row changes nothing, and a name adds to the
totals in the one batch that completes it: that brings the last of the attempts
up to its decision, or the last of the budget. What names are worth so far is
written per batch; the log is not kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.functions.status import retryable_status
from forgecat.operators.attempts import ENRICH_BUDGET, rate_limit_wait
from forgecat.session import written
from forgecat.streaming.common import attempt_folder, read_landed, read_stream

TOTALS = ["server_errors", "rate_limited", "retries", "total_wait_s"]
_NAMES = "full_name string, server_errors long, rate_limited long, retries long, total_wait_s double, completed boolean, batch_id long"


def attempts_by_name(log: DataFrame, budget: int = ENRICH_BUDGET) -> DataFrame:
    """``full_name``, ``now`` (the batch) and ``attempts``, those seen so far."""
    row = F.struct(F.col("now").alias("since"), "attempt", "status", "retry_after_s", "reset_epoch_s", "attempted_at")
    kept = [F.min(F.when(F.col("attempt") == k, row)) for k in range(1, budget + 1)]
    return (log.where(F.col("attempt").between(1, budget)).withColumn("now", F.current_timestamp())
            .groupBy("full_name").agg(F.max("now").alias("now"), F.array_compact(F.array(*kept)).alias("attempts")))


def worth(names: DataFrame, budget: int = ENRICH_BUDGET) -> DataFrame:
    """What each name adds to the totals, and whether this batch completed it."""
    def failed(a: Column) -> Column:
        return retryable_status(a["status"])

    answer = F.array_min(F.transform(F.filter("attempts", lambda a: ~failed(a)), lambda a: a["attempt"]))
    considered = F.filter("attempts", lambda a: a["attempt"] <= F.coalesce("answer", F.lit(budget)))
    waited = F.filter("considered", lambda a: failed(a) & (a["attempt"] < budget))
    limited = lambda a: F.coalesce(a["status"].isin(403, 429), F.lit(False))
    start = F.struct(F.lit(0.0).alias("total"), F.lit(1.0).alias("backoff"))
    waits = F.aggregate(waited, start, lambda s, a: F.struct(
        (s["total"] + F.when(limited(a), rate_limit_wait(a["retry_after_s"], a["reset_epoch_s"], a["attempted_at"], 30.0)).otherwise(s["backoff"])).alias("total"),
        F.when(limited(a), s["backoff"]).otherwise(s["backoff"] * 2).alias("backoff")))
    count = lambda rows: F.size(rows).cast("long")
    complete = F.size("considered") == F.coalesce("answer", F.lit(budget))
    last = F.array_max(F.transform("considered", lambda a: a["since"]))
    return (names.withColumn("answer", answer).withColumn("considered", considered)
            .select("full_name", count(F.filter("considered", lambda a: a["status"].between(500, 599))).alias("server_errors"),
                    count(F.filter("considered", limited)).alias("rate_limited"), count(waited).alias("retries"),
                    waits["total"].alias("total_wait_s"), (complete & (last == F.col("now"))).alias("completed")))


def summed(names: DataFrame) -> DataFrame:
    return names.agg(*[F.coalesce(F.sum(c), F.lit(0).cast(names.schema[c].dataType)).alias(c) for c in TOTALS])


def stream_retry_stats(spark: SparkSession, attempts_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None, budget: int = ENRICH_BUDGET) -> DataFrame:
    """Take in what landed since the last run, write the totals' growth per
    micro-batch, and return the totals as of now, names with gaps included."""
    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch_id")
        names = written(batch.select("*", number), attempt_folder(f"{work_dir}/names", batch_id))
        summed(names.where("completed")).select("*", number).write.parquet(attempt_folder(f"{work_dir}/totals", batch_id))

    log = read_stream(spark, attempts_path, S.ECO_ATTEMPTS, max_files_per_trigger)
    names = worth(attempts_by_name(log, budget), budget)
    (names.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    seen = read_landed(spark, f"{work_dir}/names", spark.createDataFrame([], _NAMES).schema)
    return summed(seen.groupBy("full_name").agg(F.max_by(F.struct(*TOTALS), "batch_id").alias("t")).select("t.*"))


def running_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The totals after each micro-batch, over names complete by then."""
    schema = "server_errors long, rate_limited long, retries long, total_wait_s double, batch_id long"
    per_batch = read_landed(spark, f"{work_dir}/totals", spark.createDataFrame([], schema).schema).dropDuplicates(["batch_id"])
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select("batch_id", *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
