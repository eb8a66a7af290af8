"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Equal texts are one indivisible group.  A partial partition is a vector with
one sum per shard.  Differencing keeps taking the two partial partitions with
the largest spread and adds them in opposite order, largest sum to smallest,
until one is left; its few units of spread are the imbalance.

Partial partitions can be combined in any grouping, so tasks first difference
buckets of about ``BUCKET`` groups each, and what each bucket leaves is
differenced again in the same way until one bucket holds the rest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from pitchside.session import checkpoint_root

SHARDS = 24
BUCKET = 2000


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (rows of ``sums``) into one.

    Returns its sums and, for every row, the place in it that each of the
    row's own places went to.
    """
    n, shards = sums.shape
    order = [np.argsort(-row, kind="stable") for row in sums]
    nodes = [(row[o], o) for row, o in zip(sums.astype(np.int64), order)]
    heap = [(int(s[-1] - s[0]), i) for i, (s, _) in enumerate(nodes)]
    heapq.heapify(heap)
    pairs = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joint = nodes[a][0] + nodes[b][0][::-1]
        o = np.argsort(-joint, kind="stable")
        pairs.append((a, b, o))
        nodes.append((joint[o], None))
        heapq.heappush(heap, (int(joint[o[-1]] - joint[o[0]]), len(nodes) - 1))
    # from the last partition back to its parts: where does each place of a part end up?
    place = [None] * len(nodes)
    place[-1] = np.arange(shards)
    for i, (a, b, o) in reversed(list(enumerate(pairs, n))):
        place[a] = np.empty(shards, np.int64)
        place[a][o] = place[i]
        place[b] = place[a][::-1]
    went = np.empty((n, shards), np.int64)
    for i, o in enumerate(order):
        went[i][o] = place[i]
    return nodes[-1][0], went


def assign_groups(groups: DataFrame, key: str, size: str, shards: int = SHARDS, bucket: int = BUCKET) -> DataFrame:
    """``key, shard`` for groups with distinct keys and the given sizes."""
    checkpoint_root(groups.sparkSession)
    count = groups.count()
    level = groups.select(F.col(key).alias("node"), F.array(F.col(size).cast("long"), *[F.lit(0).cast("long")] * (shards - 1)).alias("sums"))
    kind, home = level.schema["node"].dataType.simpleString(), None
    while True:
        buckets = -(-count // bucket)

        def work(part: pd.DataFrame) -> pd.DataFrame:
            part = part.assign(first=part.sums.str[0]).sort_values(["first", "node"], kind="stable")
            total, went = difference(np.stack(part.sums))
            return pd.DataFrame({"node": part.node, "parent": part.bucket, "went": list(went), "total": [total] * len(part)})

        joined = (level.withColumn("bucket", F.pmod(F.xxhash64("node"), F.lit(max(buckets, 1))))
                  .groupBy("bucket").applyInPandas(
                      work, f"node {kind}, parent long, went array<long>, total array<long>").checkpoint())
        step = joined.select("node", "parent", "went")
        if home is None:
            home = step.select(F.col("node").alias(key), "parent", F.get("went", F.lit(0)).alias("shard"))
        else:
            home = home.join(step.select(F.col("node").alias("parent"), F.col("parent").alias("above"), "went"), "parent").select(
                key, F.col("above").alias("parent"), F.get("went", F.col("shard").cast("int")).alias("shard"))
        if buckets <= 1:
            return home.select(key, F.col("shard").cast("int"))
        level = joined.groupBy(F.col("parent").alias("node")).agg(F.first("total").alias("sums"))
        count, kind = buckets, "long"


def shard_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS,
                    bucket: int = BUCKET) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus eight; null counts as empty.
    Slots number a shard's rows from 0 without gaps.  Only ids, sizes and
    digests move between tasks.  Other columns of ``docs`` are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"), F.unhex(F.sha2(F.encode(body, "UTF-8"), 256)).alias("digest"))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    placed = rows.join(assign_groups(groups, "digest", "bytes", shards, bucket), "digest").drop("digest")
    return number_within(placed, "shard", F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count() // bucket))))


def number_within(rows: DataFrame, group: str, block: Column) -> DataFrame:
    """Add ``slot``: 0, 1, ... within each ``group``, numbered block by block so no task holds a group."""
    rows = rows.withColumn("_block", block)
    sizes = rows.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inner = Window.partitionBy(group, "_block").orderBy("doc_id")
    return (rows.withColumn("_at", F.row_number().over(inner)).join(offsets, [group, "_block"])
            .withColumn("slot", F.col("_before") + F.col("_at") - 1).drop("_block", "_at", "_before"))
