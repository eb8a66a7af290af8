"""Personal data in whole texts: fixed patterns, and a character tagger that adds to them.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  A bidirectional LSTM with CRF transitions learns these spans from a
bounded sample of texts and reads every place near a digit or an at sign; all
four kinds hold one.  It reads overlapping windows on a fixed grid, and each
character takes its tag from the window that has it in its middle half, so a
span at a window's edge is decided by the neighbour that sees all of it.  A
tagged span that touches no pattern's span is added.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitchside.llm.batches import slices
from pitchside.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
TRAINING_DOCUMENTS = 4000
TRAINING_WINDOWS = 6000
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only start where a run of digits starts, which keeps long runs linear
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MARKS = "@.-_%+() \n:/\"'=,"
SYMBOLS = len(MARKS) + 6
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
SPAN_SQL = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"


def _table() -> np.ndarray:
    """Symbol of each character: 0 is padding, then digits, cases, marks, other text, other signs."""
    out = np.full(0x10000, SYMBOLS - 1, np.int64)
    for code in range(0x10000):
        c = chr(code)
        out[code] = (1 if "0" <= c <= "9" else 2 if "a" <= c <= "z" else 3 if "A" <= c <= "Z" else
                     5 + MARKS.index(c) if c in MARKS else 4 if c.isalpha() else SYMBOLS - 1)
    return out


TABLE = _table()


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end()))
        last = match.end() if match else at + 1
        at = text.find("@", last)
    return found


def patterns(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all pattern matches, in that order; kinds count along ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and symbols of the grid windows that hold a digit or an at sign."""
    half = WINDOW // 2
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = TABLE[np.minimum(codes, 0xFFFF)]
    signs = np.flatnonzero((symbols == 1) | (symbols == 5))
    # the window with number g covers half * g - WINDOW / 4 onwards
    last = (signs + WINDOW // 4) // half
    grid = np.unique(np.concatenate([last, last - 1]))
    padded = np.concatenate([np.zeros(WINDOW, np.int64), symbols, np.zeros(WINDOW, np.int64)])
    starts = grid * half - WINDOW // 4
    return starts, padded[starts[:, None] + WINDOW + np.arange(WINDOW)]


def _tags(spans: list[tuple[int, int, int]], starts: np.ndarray, length: int) -> np.ndarray:
    """Tags of each window: 0 outside, 2k + 1 where a span of kind k starts, 2k + 2 inside it."""
    tags = np.zeros(length + 2 * WINDOW, np.int64)
    for start, kind, end in spans:
        tags[WINDOW + start:WINDOW + end] = 2 * kind + 2
        tags[WINDOW + start] = 2 * kind + 1
    return tags[starts[:, None] + WINDOW + np.arange(WINDOW)]


def reconcile(starts: np.ndarray, tags: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Spans of a text from its windows' tags, each character tagged by the window it is central to."""
    quarter = WINDOW // 4
    places = (starts[:, None] + np.arange(quarter, 3 * quarter)).ravel()
    values = tags[:, quarter:3 * quarter].ravel()
    used = (places >= 0) & (places < length) & (values > 0)
    spans: list[tuple[int, int, int]] = []
    for place, value in zip(places[used].tolist(), values[used].tolist()):
        kind = (value - 1) // 2
        if value % 2 == 0 and spans and spans[-1][1:] == (kind, place):
            spans[-1] = (spans[-1][0], kind, place + 1)
        else:
            spans.append((place, kind, place + 1))
    return spans


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Tagger:
    """A tagger of the patterns' spans, from at most ``TRAINING_DOCUMENTS`` texts chosen by hashed id.

    Their windows near a digit or an at sign are the examples, up to
    ``TRAINING_WINDOWS``; without any the tagger stays untrained and unused.
    """
    sample = (docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id")).distinct()
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    schema = pa.schema([("id", pa.int64()), ("x", pa.list_(pa.int64())), ("y", pa.list_(pa.int64()))])

    def work(batches):
        for batch in slices(batches, 1):
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                starts, x = windows(value or "")
                y = _tags(patterns(value or ""), starts, len(value or ""))
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(x), pa.int64()), pa.array(list(x), pa.list_(pa.int64())),
                                                  pa.array(list(y), pa.list_(pa.int64()))], schema=schema)

    found = (texts.select(F.col("id").cast("long"), "text").mapInArrow(work, "id long, x array<long>, y array<long>")
             .orderBy(F.xxhash64("id", "x"), "x").limit(TRAINING_WINDOWS).toPandas())
    tagger = Tagger(SYMBOLS, 2 * len(KINDS) + 1)
    tagger.trained = len(found) > 0
    return tagger.train(np.stack(found.x), np.stack(found.y)) if tagger.trained else tagger


def find_spans(texts: list[str], tagger: Tagger | None) -> list[list[tuple[int, int, int, bool]]]:
    """``start, kind, end, base`` of all spans of each text, sorted."""
    base = [patterns(t) for t in texts]
    out = [[(*s, True) for s in b] for b in base]
    cut = [windows(t) for t in texts] if tagger and tagger.trained else []
    rows = np.concatenate([x for _, x in cut]) if cut else np.empty((0, WINDOW), np.int64)
    if len(rows):
        tags = np.concatenate([tagger.tag(rows[i:i + 512]) for i in range(0, len(rows), 512)])
        at = 0
        for text, own, all_spans, (starts, x) in zip(texts, base, out, cut):
            for a, kind, b in reconcile(starts, tags[at:at + len(x)], len(text)) if len(x) else []:
                if b - a > 6 and not any(a < end and start < b for start, _, end in own):
                    all_spans.append((a, kind, b, False))
            all_spans.sort()
            at += len(x)
    return out


def add_spans(docs: DataFrame, tagger: Tagger | None, text: str = "text", name: str = "spans",
              mask: bool = False) -> DataFrame:
    """Add the personal data of each text as ``name``: kind, start, end (exclusive) and whether a pattern found it.

    Offsets count code points.  Null and empty texts have no spans.  With
    ``mask`` the text itself is returned with each span replaced by its kind in
    angle brackets; where spans overlap, the first one covers the rest.  A column
    of ``docs`` that is already called ``name`` is replaced.
    """
    if name == text:
        raise ValueError(f"the spans need a name other than that of the text column, {text!r}")
    docs = docs.drop(name)
    at, names = docs.columns.index(text), docs.columns

    def work(batches):
        for batch in slices(batches, at):
            texts = batch.column(at).to_pylist()
            found = find_spans([t or "" for t in texts], tagger)
            columns = list(batch.columns)
            if mask:
                columns[at] = pa.array([t and _masked(t, s) for t, s in zip(texts, found)], pa.string())
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "base": own} for a, k, b, own in s] for s in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(SPAN))], names=[*names, name])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{name}` {SPAN_SQL}"])
    return docs.mapInArrow(work, schema)


def _masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    out, last = [], 0
    for start, kind, end, _ in spans:
        if start >= last:
            out += [text[last:start], f"<{KINDS[kind].upper()}>"]
        last = max(last, end)
    return "".join(out) + text[last:]
