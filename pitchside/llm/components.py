"""Connected components of an edge list, as Spark joins."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchside.llm.batches import BATCH_BYTES, SLICE_BYTES, small_batches
from pitchside.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def frugal_steps(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside lose their shuffle files when they end, and hand Python little text at a time.

    Otherwise files stay until the driver happens to collect garbage, and a
    job of many steps fills the disks; executors keep the memory that their
    largest batches took.  Build what the caller gets outside.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with small_batches(spark, BATCH_BYTES, SLICE_BYTES):
            yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def settled(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` that leaves no shuffle files behind."""
    with frugal_steps(df.sparkSession):
        return df.select("*").checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns a, b): the root is the smallest node reached.

    Alternates two steps until the edges stop changing: each node hangs its
    larger neighbours, then its smaller ones, under the smallest of them.
    Rounds grow with the logarithm of the longest chain.  Neighbour lists are
    never gathered: a step is a minimum per node and a join.
    """
    checkpoint_root(edges.sparkSession)

    def state(e):
        with frugal_steps(e.sparkSession):
            return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # every edge points from its larger to its smaller end
    edges = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct())
    now = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct())
        edges, before = settled(small), now
        now = state(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
