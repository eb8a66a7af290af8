"""Token-id files in patched frame-of-reference blocks.

Documents are written in id order.  A file row holds a segment: whole
documents of about ``SEGMENT_IDS`` ids, cut into blocks of ``BLOCK`` ids.  Per
block the minimum is subtracted and the rest packed at the bit width that
holds ``PERCENTILE`` per cent of the values; larger ones keep their low bits in
place and go to an exception list with their position and high bits.  An index
of block starts lets a reader decode any block alone.

Segment layout, little-endian: ids and exceptions (two uint32); per block its
minimum (uint32), width (uint8) and start in the packed bytes (uint32, one more
for the end); exception positions and high bits (uint32 each); packed bytes.
A block is packed by bit plane: the lowest bits of its values, then the next.

Segments are rows of Parquet files, so Spark's commit protocol covers them and
any storage Spark can reach will do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pitchside.llm.batches import slices, small_batches
from pitchside.llm.tokens import encoder

BLOCK = 128
PERCENTILE = 97
PLANE = BLOCK // 8                # bytes
SEGMENT_IDS = 1 << 18
END_ID = 0
FILE_COLUMNS = "part int, start_in_part long, n_ids long, doc_ids array<long>, doc_tokens array<long>, payload binary"
FILE_ARROW = pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                        ("payload", pa.binary())])


def encode_blocks(ids: np.ndarray) -> bytes:
    """Ids (uint32) as one segment's bytes."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    full = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint32)
    full[:n] = ids
    full = full.reshape(blocks, BLOCK)
    low = full.min(axis=1) if blocks else np.empty(0, np.uint32)
    rest = full - low[:, None]
    rank = BLOCK * PERCENTILE // 100
    wide = np.partition(rest, rank, axis=1)[:, rank] if blocks else low
    width = np.ceil(np.log2(wide.astype(np.float64) + 1)).astype(np.uint8)
    high = rest >> width[:, None].astype(np.uint32)
    row, column = np.nonzero(high)
    plane = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
    packed = np.zeros((plane[-1], PLANE), np.uint8)
    for bit in range(width.max(initial=0)):
        of = np.flatnonzero(width > bit)
        packed[plane[of] + bit] = np.packbits((rest[of] & np.uint32(1 << bit)) != 0, axis=1)
    parts = [np.array([n, len(row)], "<u4"), low.astype("<u4"), width, (plane * PLANE).astype("<u4"),
             (row * BLOCK + column).astype("<u4"), high[row, column].astype("<u4"), packed]
    return b"".join(p.tobytes() for p in parts)


def decode_blocks(data: bytes) -> np.ndarray:
    """The ids (uint32) of a segment."""
    n, exceptions = (int(x) for x in np.frombuffer(data, "<u4", 2))
    blocks, at = -(-n // BLOCK), 8

    def take(kind, count):
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    low, width, starts = take("<u4", blocks), take("u1", blocks), take("<u4", blocks + 1)
    place, high = take("<u4", exceptions), take("<u4", exceptions)
    packed = np.frombuffer(data, np.uint8, offset=at).reshape(-1, PLANE)
    out = np.zeros((blocks, BLOCK), np.uint32)
    for bit in range(width.max(initial=0)):
        of = np.flatnonzero(width > bit)
        out[of] |= np.unpackbits(packed[starts[of] // PLANE + bit], axis=1).astype(np.uint32) << np.uint32(bit)
    flat = out.ravel()
    flat[place] |= high << width[place // BLOCK].astype(np.uint32)
    return (out + low[:, None]).ravel()[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = END_ID) -> None:
    """Tokenise all documents and write their ids to ``path`` in ascending id order.

    Null ids come first, null texts count as empty, ``end_id`` closes every
    document and rows with the same id stand side by side.  Texts are ranged
    before they are tokenised, so each is tokenised once.
    """
    end = end_id.to_bytes(4, "little")

    def work(batches):
        encode, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, sizes, held, n = [], [], [], 0

        def segment():
            nonlocal before, n
            payload = encode_blocks(np.frombuffer(b"".join(held), "<u4"))
            out = pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
                (part, before, n, list(keys), list(sizes), payload), FILE_ARROW)], schema=FILE_ARROW)
            before += n
            for x in (keys, sizes, held):
                x.clear()
            n = 0
            return out

        for batch in slices(batches, 1):
            for key, ids in zip(batch.column(0).to_pylist(), encode.encode_all(batch.column(1))):
                ids += end
                keys.append(key)
                sizes.append(len(ids) // 4)
                held.append(ids)
                n += sizes[-1]
                if n >= SEGMENT_IDS:
                    yield segment()
        if keys:
            yield segment()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with small_batches(docs.sparkSession):
        (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
         .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(work, FILE_COLUMNS)
         # packed ids don't shrink any more, and a codec would hold whole pages outside the heap
         .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit.
    """
    columns = "doc_id long, start_in_part long, part int, n_tokens long, ids binary"
    schema = pa.schema([("doc_id", pa.int64()), ("start_in_part", pa.int64()), ("part", pa.int32()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def work(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, _, keys, sizes, payload = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum([0, *sizes])
                # the ids of all documents end to end; arrays made of memoryviews would never be freed
                ids = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(decode_blocks(payload).astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(start + ends[:-1]), pa.array([part] * len(keys), pa.int32()),
                     pa.array(sizes, pa.int64()), ids], schema=schema)

    files = spark.read.schema(FILE_COLUMNS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per written partition, so this window and the broadcast stay small
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (files.mapInArrow(work, columns).join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))
