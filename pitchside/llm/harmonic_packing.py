"""Harmonic packing of documents into training sequences of a fixed capacity.

A length belongs to the reciprocal class ``k`` when ``k`` pieces of it fill one
sequence.  Every class has one open sequence, which takes exactly ``k`` pieces
and is then closed, so no search for free space is needed and each worker packs
its own documents without hearing of the others.

A document is cut into pieces that fit a class closely: whole sequences first,
then the largest share ``capacity // k`` that fits, until what is left fills its
class to within ``SLACK`` tokens.  When a worker runs out of documents, the
pieces in its open sequences are laid end to end and cut again at the capacity;
the last cuts fall at powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pitchside.llm.batches import slices
from pitchside.llm.tokens import KNOWN_CHUNKS, encoder

CAPACITY = 2048
SLACK = 16
END_ID = 1
COLUMNS = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")
ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def cuts(tokens: int, capacity: int = CAPACITY, slack: int = SLACK) -> Iterator[tuple[int, int]]:
    """Lengths and classes of the pieces a document of ``tokens`` tokens is cut into."""
    while tokens:
        k = max(1, capacity // tokens)
        if tokens <= capacity and k * tokens >= capacity - slack:
            yield tokens, k
            return
        k = 1 if tokens >= capacity else k + 1
        yield capacity // k, k
        tokens -= capacity // k


class Packer:
    """The open sequences of one worker; ``add`` and ``finish`` return pieces of closed ones."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity, self.open = first_id, capacity, {}

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for piece in pieces:
            out.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1
        return out

    def add(self, doc_id: int | None, ids: bytes) -> list[tuple]:
        out, start, total = [], 0, len(ids) // 4
        for length, k in cuts(total, self.capacity):
            waiting = self.open.setdefault(k, [])
            waiting.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(waiting) == k:
                out += self._close(self.open.pop(k))
        return out

    def finish(self) -> list[tuple]:
        rest = [piece for k in sorted(self.open) for piece in self.open[k]]
        self.open = {}
        left, out, sequence, room = sum(p[2] for p in rest), [], [], 0
        for doc_id, start, length, ids, total in rest:
            while length:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                n = min(room, length)
                sequence.append((doc_id, start, n, ids[:4 * n], total))
                start, length, ids, room, left = start + n, length - n, ids[4 * n:], room - n, left - n
                if not room:
                    out += self._close(sequence)
                    sequence = []
        return out


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, end_id: int = END_ID, most_known: int = KNOWN_CHUNKS) -> DataFrame:
    """Pieces of all documents with their token ids and their place in a sequence.

    ``tokenizer`` is the path of a ``tokenizers`` file every worker can read;
    ``end_id`` closes each document, so null and empty texts give one token.
    A piece's ``ids`` are little-endian 32-bit; ``start`` counts the document's
    ids before it and ``offset`` the sequence's.  Sequence ids are unique but
    not consecutive.  Repeated rows are packed once each; other columns of
    ``docs`` are not read.  Each worker remembers the ids of about ``most_known``
    words; fewer take less memory and more time.
    """
    end = end_id.to_bytes(4, "little")

    def work(batches):
        encode = encoder(tokenizer, most_known)
        packer = Packer(TaskContext.get().partitionId() << 33, capacity)

        def emit(pieces):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*pieces) if pieces else [[]] * len(ARROW), ARROW)],
                schema=ARROW)

        for batch in slices(batches, 1):
            yield emit([piece for key, ids in zip(batch.column(0).to_pylist(), encode.encode_all(batch.column(1)))
                        for piece in packer.add(key, ids + end)])
        yield emit(packer.finish())

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(work, COLUMNS)
