"""Short codes for vectors: ball k-means over each part of a vector.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of that part's codebook.  An entry and the parts assigned to it
form a ball.  When entries have moved, a part at distance d from its own entry
can only be nearer to entries within 2d of that one.  So parts in the stable
core of a ball (no other entry that close) are left alone, and the rest compare
themselves with the entries of their ring, nearest first.

All numbers are whole and all sums exact, so the result does not depend on how
Spark deals out the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitchside.llm.batches import unused_name
from pitchside.session import checkpoint_root

PARTS, ENTRIES, ROUNDS = 4, 256, 4
EXACT = 1 << 53                 # doubles hold whole numbers up to here


class Balls:
    """The entries of one codebook, with all others of each entry sorted by their distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.norms = (self.entries ** 2).sum(axis=1)
        apart = self.norms[:, None] - 2 * self.entries @ self.entries.T + self.norms
        np.fill_diagonal(apart, -1)
        self.order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def _distances(self, x: np.ndarray, entries) -> np.ndarray:
        return (x ** 2).sum(axis=1)[:, None] - 2 * x @ self.entries[entries].T + self.norms[entries]

    def search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row of ``x`` among all, the lower index on ties, and its squared distance."""
        away = self._distances(x, slice(None))
        codes = away.argmin(axis=1)
        return codes, away[np.arange(len(x)), codes]

    def update(self, x: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same result as ``search``, starting from the entries the rows had before."""
        codes, away = codes.copy(), ((x - self.entries[codes]) ** 2).sum(axis=1)
        by_entry = np.argsort(codes, kind="stable")
        for ball in np.split(by_entry, np.flatnonzero(np.diff(codes[by_entry])) + 1):
            if not len(ball):
                continue
            entry = codes[ball[0]]
            ring = np.searchsorted(self.apart[entry], 4 * away[ball], side="right")
            ball, ring = ball[ring > 0], ring[ring > 0]
            if not len(ball):
                continue
            near = self.order[entry, :ring.max()]      # within the ball's diameter
            to = self._distances(x[ball], near)
            to[np.arange(len(near)) >= ring[:, None]] = np.inf
            best = np.minimum(to.min(axis=1), away[ball])
            index = np.where(to == best[:, None], near, len(self.entries)).min(axis=1)
            codes[ball] = np.where(away[ball] == best, np.minimum(index, entry), index)
            away[ball] = best
        return codes, away


def _rows(column: pa.Array | pd.Series, parts: int) -> np.ndarray:
    x = np.array(column.tolist(), np.float64)
    if x.shape[1] % parts:
        raise ValueError(f"vectors of {x.shape[1]} entries can't be cut into {parts} equal parts")
    if 4 * x.shape[1] * np.abs(x).max() ** 2 >= EXACT:
        raise ValueError("vector entries are too large for exact distances")
    return x.reshape(len(x), parts, -1).transpose(1, 0, 2)


def _assign(books: np.ndarray):
    """A function of (vector, codes so far or null) that finds each part's nearest entry."""
    @F.pandas_udf("codes binary, error long")
    def assign(vectors: pd.Series, before: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"codes": [], "error": []})
        codes, error = [], np.zeros(len(vectors))
        known = None if before.isna().any() else np.frombuffer(b"".join(before), "<u2").reshape(-1, len(books)).T
        for at, (x, book) in enumerate(zip(_rows(vectors, len(books)), books)):
            balls = Balls(book)
            found, away = balls.search(x) if known is None else balls.update(x, known[at].astype(np.int64))
            codes.append(found)
            error += away
        packed = np.stack(codes, axis=1).astype("<u2")
        return pd.DataFrame({"codes": [r.tobytes() for r in packed], "error": error.astype(np.int64)})

    return assign


def _moved(df: DataFrame, x: str, codes: str, books: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; unused entries stay.

    A task sends one row per entry and dimension, so what reaches the driver
    is the size of the codebooks.
    """
    parts, entries, width = books.shape
    schema = pa.schema([("at", pa.int32()), ("total", pa.int64()), ("n", pa.int64())])

    def work(batches):
        total, n = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                found = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u2").reshape(-1, parts).T
                for part, (values, code) in enumerate(zip(_rows(batch.column(0), parts), found)):
                    np.add.at(total[part], code, values.astype(np.int64))
                    n[part] += np.bincount(code, minlength=entries)
        used = np.flatnonzero(np.repeat(n.ravel(), width))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total.ravel()[used]),
                                          pa.array(np.repeat(n.ravel(), width)[used])], schema=schema)

    sums = df.select(x, codes).mapInArrow(work, "at int, total long, n long").groupBy("at").agg(F.sum("total"), F.sum("n"))
    moved = books.copy().ravel()
    for at, total, n in sums.collect():
        moved[at] = total // n
    return moved.reshape(books.shape)


def compress(df: DataFrame, key: str, x: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for all whole-number vectors ``x``, and the codebooks (part, entry, position).

    The codebooks start as the parts of the ``entries`` vectors with the
    smallest ``key`` (fewer rows: fewer entries) and move ``rounds`` times.
    The table gets ``codes`` (16 bits per part, little-endian) and ``error``
    (squared distances summed over the parts); columns of these names are
    replaced.  Equal vectors get equal codes, and an empty table stays empty.
    Vectors must not be null (``vectors.fixed_point`` drops those); entries too
    large for exact distances, and lengths that ``parts`` does not divide,
    raise an error.
    """
    checkpoint_root(df.sparkSession)
    found, df = unused_name(df, "found"), df.drop("codes", "error")
    first = np.array([r[1] for r in df.select(key, x).orderBy(key, x).limit(entries).collect()], np.int64)
    if not len(first):
        return df.withColumns({"codes": F.lit(b""), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    books = np.ascontiguousarray(_rows(pd.Series(list(first)), parts)).astype(np.int64)
    state = df.withColumn("codes", F.lit(None).cast("binary"))
    for step in range(rounds + 1):
        if step:
            books = _moved(state, x, "codes", books)
        state = (state.withColumn(found, _assign(books)(x, "codes"))
                 .withColumns({"codes": F.col(found)["codes"], "error": F.col(found)["error"]}).drop(found).checkpoint())
    return state, books
