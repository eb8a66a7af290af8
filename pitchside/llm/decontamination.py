"""Find benchmark passages in documents with one Aho-Corasick automaton.

Both sides are reduced to lower-case words (digits, letters a-z and everything
outside ASCII).  Each run of ``WINDOW`` consecutive words of a test item is a
pattern; a shorter item is one pattern.  A document is scanned once, whatever
the number of patterns, and matches are mapped back to its original text.

The automaton holds at most ``BLOCK_BYTES`` of item text.  A larger benchmark
is dealt into blocks by item, and the documents pass one automaton per block.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitchside.llm.batches import slices

WINDOW = 10
BLOCK_BYTES = 512 << 10     # an automaton takes about 400 times its item text, so some 200 MB a worker
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
# every byte that is no part of a word becomes a space; multi-byte characters are kept as they are
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))
OUT = pa.schema([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.int64()))])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


def _joined(parts: list[bytes]) -> str:
    """Words with a space on both sides, one character per byte."""
    return (b" " + b" ".join(parts) + b" ").decode("latin-1")


def windows(items: list[tuple[int | None, str | None]], window: int = WINDOW) -> dict[str, tuple[int, set]]:
    """Each pattern with its length in words and the ids of the items that hold it."""
    found: dict[str, tuple[int, set]] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i:i + window]
            found.setdefault(_joined(part), (len(part), set()))[1].add(item)
    return found


def build(patterns: dict[str, tuple[int, set]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set]:
    """Number of words, places of the words inside any match, and ids of the matching items."""
    own = words(text)
    joined = _joined(own)
    matches = list(automaton.iter(joined)) if own and len(automaton) else []
    if not matches:
        return len(own), np.empty(0, np.int32), set()
    gaps = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in matches]) - 1
    marks = np.zeros(len(own) + 1, np.int64)
    np.add.at(marks, last - [n - 1 for _, (n, _) in matches], 1)
    np.add.at(marks, last + 1, -1)
    return len(own), np.flatnonzero(np.cumsum(marks[:-1])).astype(np.int32), set().union(*(i for _, (_, i) in matches))


def spans(text: str, hits: list[int]) -> list[tuple[int, int]]:
    """Character ranges of runs of hit words in the original text."""
    place = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    out: list[tuple[int, int]] = []
    for before, i in zip([-2, *hits], hits):
        if i == before + 1:
            out[-1] = (out[-1][0], place[i][1])
        else:
            out.append(place[i])
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, prefix: str = "bench_",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hits`` (places of hit words) and ``items`` to every row of ``docs``.

    The new columns carry ``prefix``, which must keep them apart from the
    columns of ``docs``; those are all kept.  A null or empty text has no words.
    An item without an id still marks words but is not listed; items that
    share an id are listed once.  An empty benchmark marks nothing.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    at = docs.columns.index(text)
    names = [prefix + f.name for f in OUT]
    for block in range(blocks):
        # at most about block_bytes of item text reach the driver at a time
        own = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        patterns = windows([tuple(r) for r in own.collect()], window)
        docs = docs.mapInArrow(_scanner(patterns, at, names, len(docs.columns) if block == 0 else len(docs.columns) - 3),
                               docs.schema if block else
                               ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                                          *(f"`{n}` {k}" for n, k in zip(names, ("long", "array<int>", "array<long>")))]))
    return docs


def _scanner(patterns, at: int, names: list[str], width: int):
    def work(batches):
        automaton = build(patterns)
        for batch in slices(batches, at):
            found = [scan(t, automaton) for t in batch.column(at).to_pylist()]
            hits, items = [h for _, h, _ in found], [i - {None} for _, _, i in found]
            if batch.num_columns > width:  # an earlier block has been here
                hits = [np.union1d(a, b or []).astype(np.int32) for a, b in zip(hits, batch.column(width + 1).to_pylist())]
                items = [a | set(b) for a, b in zip(items, batch.column(width + 2).to_pylist())]
            new = [pa.array([n for n, _, _ in found], pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                   pa.array([sorted(i) for i in items], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *new], names=[*batch.schema.names[:width], *names])
    return work
