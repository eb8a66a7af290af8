"""Whitening of embeddings with distributed block matrices.

The rows of a table are numbered, centred and indexed into a ``BlockMatrix``.
Its transpose times itself is the scatter matrix, whose eigenvectors, a matter
of dimensions and not of rows, are found on the driver.  Scaled, they form the
matrix that projects all rows by a second block multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, functions as F

from pitchside.llm.batches import numbered_copy, unused_name
from pitchside.session import checkpoint_root

BLOCK_ROWS = 4096
BLOCK_COLUMNS = 1024
NO_SPREAD = 1e-12            # eigenvalues below this part of the largest are rounding noise
ADDED = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def _indexed(df: DataFrame, row: str) -> tuple[DataFrame, int]:
    """Turn the numbers of ``numbered_copy`` into gapless ones from 0; also returns their count."""
    part, at = F.shiftright(row, 33), F.col(row).bitwiseAND((1 << 33) - 1)
    sizes = sorted(df.groupBy(part.alias("p")).count().collect())   # one row per written partition
    starts = np.cumsum([0, *(n for _, n in sizes)])
    if not sizes:
        return df, 0
    before = unused_name(df, "before")
    offsets = df.sparkSession.createDataFrame([(p, int(s)) for (p, _), s in zip(sizes, starts)], f"{row}_p long, {before} long")
    return (df.join(F.broadcast(offsets), part == F.col(f"{row}_p")).withColumn(row, at + F.col(before))
            .drop(before, f"{row}_p")), int(starts[-1])


def _sums(df: DataFrame, x: str) -> list[int]:
    """The exact sum of each dimension; every task sends one row per dimension."""
    schema = pa.schema([("dimension", pa.int32()), ("total", pa.int64())])

    def work(batches):
        total = None
        for batch in batches:
            column = batch.column(0)
            if not len(column):
                continue
            values = column.flatten().to_numpy()
            if len(values) % len(column) or len(set(np.diff(column.offsets.to_numpy()))) > 1:
                raise ValueError("vectors to whiten must all have the same length")
            part = values.reshape(len(column), -1).sum(axis=0)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], schema=schema)

    totals = df.select(x).mapInArrow(work, "dimension int, total long").groupBy("dimension").agg(F.sum("total"))
    return [total for _, total in sorted(totals.collect())]


def _matrix(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """``index long, row array<double>`` as a matrix in blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("row").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, min(width, BLOCK_COLUMNS))


def _covariance(matrix: BlockMatrix, n: int, tasks: int) -> np.ndarray:
    """The transpose times the matrix, over ``n``.

    All row blocks add to one small product.  ``multiply`` would send them to
    one task; its second argument, which only the Java method has, deals them
    to several and adds up their products.
    """
    flipped, splits = matrix.transpose(), max(1, min(tasks, matrix.numRowBlocks))
    product = flipped._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, flipped.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / n


def whiten(df: DataFrame, x: str, most: int = 32) -> DataFrame:
    """Project whole-number vectors on their ``most`` strongest components, each scaled to variance one.

    Returns the columns of ``df`` without ``x`` once per component, numbered
    from 1 by falling eigenvalue, with ``n`` (rows), ``deviation`` (the exact
    sum over dimensions of (n * x - sum)^2, a decimal), ``whitened``,
    ``explained`` (the component's share of the total variance) and
    ``identity_error`` (how far the covariance of all whitened values is from
    the identity).  Columns of ``df`` with these names are replaced.

    Repeated rows count as often as they stand there.  Directions in which all
    rows agree have no component, so equal rows, a single row and an empty
    table give no rows.  Vectors of different lengths raise an error; rows
    whose vector is null must go first (``vectors.fixed_point`` does both).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.drop(*ADDED)
    row = unused_name(df, "row")
    rows, n = _indexed(numbered_copy(df, row), row)
    sums = _sums(rows, x) if n else []
    kept = [c for c in df.columns if c != x]
    # small whole numbers less a fraction: the large common part of a dimension costs no precision
    middle = F.array(*[F.struct(F.lit(s // n).alias("whole"), F.lit(s % n).alias("rest")) for s in sums]) if n else F.array()

    def projected(z: DataFrame, share: list[float], error: float) -> DataFrame:
        away = F.zip_with(x, middle, lambda v, m: ((v - m["whole"]) * F.lit(n) - m["rest"]).cast("decimal(19,0)"))
        deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda a, v: (a + v * v).cast("decimal(38,0)"))
        each = F.posexplode(F.arrays_zip(F.col("z").alias("whitened"), F.array(*map(F.lit, share)).alias("explained")))
        return (rows.select(*kept, F.col(row).alias("_index"), deviation.alias("deviation"))
                .join(z.select(F.col("index").alias("_index"), "z"), "_index")
                .select(*kept, "deviation", each.alias("component", "of"))
                .select(*kept, (F.col("component") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                        "of.whitened", "of.explained", F.lit(error).alias("identity_error")))

    nothing = spark.createDataFrame([], "index long, z array<double>")
    if not n:
        return df.select(*kept, F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"),
                         F.lit(0).cast("decimal(38,0)").alias("deviation"),
                         *[F.lit(0.0).alias(c) for c in ADDED[3:]]).limit(0)
    centred = F.zip_with(x, middle, lambda v, m: (v - m["whole"]).cast("double") - m["rest"] / F.lit(float(n)))
    matrix = _matrix(rows.select(F.col(row).alias("index"), centred.alias("row")), n, len(sums))
    covariance = _covariance(matrix, n, tasks)
    values, directions = np.linalg.eigh(covariance)
    strongest = np.argsort(-values)[:most]
    strongest = strongest[values[strongest] > max(values.max(), 0) * NO_SPREAD]
    if not len(strongest):
        return projected(nothing, [0.0], 0.0)
    scaled = directions[:, strongest] / np.sqrt(values[strongest])
    whitener = IndexedRowMatrix(spark.sparkContext.parallelize([IndexedRow(i, r.tolist()) for i, r in enumerate(scaled)]),
                                len(sums), len(strongest)).toBlockMatrix(matrix.colsPerBlock, len(strongest))
    product = matrix.multiply(whitener).toIndexedRowMatrix()
    z = (callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
         .select("index", vector_to_array("vector").alias("z")).checkpoint())
    of_whitened = _covariance(_matrix(z.select("index", F.col("z").alias("row")), n, len(strongest)), n, tasks)
    error = float(np.abs(of_whitened - np.eye(len(strongest))).max())
    return projected(z, (values[strongest] / np.trace(covariance)).tolist(), error)
