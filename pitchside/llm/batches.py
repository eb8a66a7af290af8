"""Helpers for operators that work on Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchside.session import scratch_folder

SLICE_BYTES = 4 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def numbered_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once with a distinct number per row as ``name``, which every later read finds unchanged."""
    path = scratch_folder(df.sparkSession, "numbered")
    numbered = df.withColumn(name, F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)


@contextlib.contextmanager
def small_batches(spark: SparkSession, limit: str = BATCH_ROWS, most: int = 500) -> Iterator[None]:
    """Jobs run inside hand texts to Python in small batches, which the JVM and Python each hold whole."""
    before = spark.conf.get(limit)
    spark.conf.set(limit, most)
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def slices(batches: Iterator[pa.RecordBatch], text: int | str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of text, or a single row.

    A batch of 10,000 rows can hold gigabytes when texts are long; the cut
    bounds what a vectorised step holds at a time by the longest text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        part = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each row starts (one more for the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def rows(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)],
        schema=schema)
