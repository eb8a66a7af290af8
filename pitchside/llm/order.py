"""Neighbours in a global order without moving a table through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitchside.session import checkpoint_root


def successors(ids: DataFrame, key: str, following: str) -> DataFrame:
    """Add to each distinct ``key`` the next lower one; the lowest gets the highest.

    Only the narrow rows of ``ids`` move: they are range-partitioned, numbered
    from their partition's offset and joined with themselves one place on.
    The numbered rows are checkpointed, so a lost executor cannot change the
    bounds between the two reads.
    """
    spark = ids.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (ids.repartitionByRange(n, F.desc(key)).sortWithinPartitions(F.desc(key))
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_at", F.monotonically_increasing_id() % (1 << 33)).checkpoint())
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, so this window and the broadcast stay small
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    placed = (ranged.join(F.broadcast(offsets), "_part")
              .withColumn("_at", F.col("_at") + F.col("_base")).drop("_part", "_base"))
    total = ranged.count()
    follower = placed.select(F.col(key).alias(following),
                             F.pmod(F.col("_at") - 1, F.lit(max(total, 1))).alias("_at"))
    return placed.join(follower, "_at").drop("_at")
