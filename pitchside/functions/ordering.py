"""Ordered numbering, top-k and surrogate keys without a single-task step.

Numbering rows in a global order is the one place where a plain
``row_number().over(Window.orderBy(...))`` would move a whole table into one
task.  ``number_rows`` instead range-partitions the rows, numbers them inside
each partition and adds the row count of the partitions before it.  The only
data that crosses partitions is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SURROGATE_BUCKETS = 65536


def _sort_cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in the given total order.

    ``order`` must end with a key so that the order is total.  The rows are
    range-partitioned, sorted within partitions and tagged with their
    partition and position, then checkpointed to the shared checkpoint
    folder: the per-partition counts and the numbered rows both read that
    one materialised copy, so they always agree, and a lost executor
    re-reads it instead of re-sampling the range bounds.
    """
    from pitchside.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order)
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), 33))
              .checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: the window below runs over ``n`` rows only
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_pid", "_local", "_offset"))


def top_k(df: DataFrame, order: list, k: int | None, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1 in ``name``.

    With a ``k`` the rows are taken by Spark's top-k operator (a bounded heap
    per partition), and only those ``k`` rows are numbered.  Without one every
    row is numbered with ``number_rows``.
    """
    cols = _sort_cols(order)
    if k is None:
        return number_rows(df, order, name)
    head = df.orderBy(*cols).limit(int(k))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def with_keys(df: DataFrame, key_cols: list[str], id_col: str,
              existing: DataFrame | None = None, buckets: int = SURROGATE_BUCKETS) -> DataFrame:
    """Add surrogate ids to a table holding one row per ``key_cols``.

    A key of one whole number gets a permanent id: a hash that maps each
    number to a different one, so the id never depends on other keys, on
    earlier runs or on a stored map.

    For other keys, those found in ``existing`` (a ``key_cols`` + ``id_col`` map) keep their
    id.  A new key falls into one of ``buckets`` hash buckets and is numbered
    in key order among the new keys of its bucket; its id is
    ``(base + number) * buckets + bucket``, where ``base`` lies above every
    existing id.  Ids are unique (the bucket is the residue, the number
    separates keys within it), depend only on the key set and the map, and
    need one window pass over the table: no step holds more than a bucket.
    """
    if len(key_cols) == 1 and df.schema[key_cols[0]].dataType.typeName() in ("integer", "long"):
        return df.withColumn(id_col, F.xxhash64(F.col(key_cols[0]).cast("long")))
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(buckets))
    if existing is not None:
        known = existing.select(*key_cols, F.col(id_col).alias("_known_id"))
        top = known.agg(F.max("_known_id")).first()[0]
        base = 0 if top is None else top // buckets + 1
        df = df.join(known, key_cols, "left")
    else:
        base = 0
        df = df.withColumn("_known_id", F.lit(None).cast("long"))
    df = df.withColumn("_bucket", bucket).withColumn("_new", F.col("_known_id").isNull())
    number = F.row_number().over(Window.partitionBy("_bucket", "_new").orderBy(*key_cols))
    fresh = (F.lit(base) + number) * F.lit(buckets) + F.col("_bucket")
    return (df.withColumn(id_col, F.coalesce(F.col("_known_id"), fresh.cast("long")))
            .drop("_known_id", "_bucket", "_new"))


def assign_keys(keys: DataFrame, key_cols: list[str], id_col: str,
                existing: DataFrame | None = None, buckets: int = SURROGATE_BUCKETS) -> DataFrame:
    """Surrogate ids for the distinct ``key_cols`` of ``keys`` (see ``with_keys``)."""
    distinct = keys.select(*key_cols).dropDuplicates()
    return with_keys(distinct, key_cols, id_col, existing, buckets)
