from pyspark.sql import functions as F

from forgecat.operators.ranking import global_position
from forgecat.session import run_folder


def test_positions_are_complete_on_many_rows(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.lit("x"), 100).alias("payload"))
    path = run_folder(spark, "positions-test")
    global_position(rows, [F.col("key").asc()], "pos").write.parquet(path)
    found = spark.read.parquet(path).agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(found) == (400_000, 1, 400_000)
