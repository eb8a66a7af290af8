"""Toxicity scores from class-conditional Kneser-Ney models of words.

Toxic and ordinary texts each have a model of runs of up to ``WORDS`` words,
counted once a text in tables that grow with the labelled text.  A class's
likelihood of a run is its discounted count, plus ``SHARED_WEIGHT`` counts that
both classes deal out by what the run without its first word says; behind a
single word stand two models of its characters, which share their lower orders.
So rare expressions hardly weigh, and words never seen before are judged by
their characters.

A text's value is the toxic log-likelihood of its words less the ordinary one,
over the number of words.  Toxic texts are mostly made of ordinary words, so a
word counts by how far its difference exceeds ``MARGIN``.  Labelled rows kept
out of the counts turn the value into a probability.

What a run adds to the value of its shorter form is stored.  A text's value is
then the sum over its runs, found by a join, on top of its words' characters.
Runs that add nothing need no counting: those without toxic texts whose shorter
form does not speak for toxicity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pitchside.llm.batches import slices
from pitchside.llm.components import frugal_steps, settled
from pitchside.llm.ngram_join import maybe_seen, seen_filter
from pitchside.llm.shingles import mix
from pitchside.session import checkpoint_root, scratch_folder

WORDS = 2
UNIT = 1 << 20           # values are summed as whole numbers, so their order does not matter
ORDER = 3                # characters
SYMBOLS = 40
CELLS = SYMBOLS ** ORDER
DISCOUNT = 0.75
SHARED_WEIGHT = 3.0
MARGIN = 3.0
CALIBRATION_ROWS = 6000
REJECT_AT = 0.3


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By character: its symbol in the character models, whether it can start or end a word, whether it is a word."""
    symbol, edge, alone = np.zeros(0x10000, np.int64), np.zeros(0x10000, bool), np.zeros(0x10000, bool)
    for code in range(0x10000):
        letter = chr(code)
        symbol[code] = code - 96 if "a" <= letter <= "z" else 27 + code % (SYMBOLS - 27)
        edge[code] = letter.isalnum()
    # scripts written without spaces, and all beyond the basic plane
    for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF)):
        alone[first:last + 1] = True
    edge[0xFFFF] = alone[0xFFFF] = True
    return symbol, edge, alone


SYMBOL, EDGE, ALONE = _tables()
SPACE = np.array([chr(c).isspace() for c in range(0x10000)])
LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, the cells of all words' character n-grams, and where each word's cells start.

    Digits and signs inside a word belong to it; signs around it do not.
    """
    codes = np.frombuffer(((text or "").lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    low = np.minimum(codes, 0xFFFF)
    edge, space = EDGE[low], SPACE[low]
    seen = np.cumsum(edge)
    # edges before a run of non-spaces, and up to its end
    at = np.arange(len(codes))
    before = seen[np.maximum.accumulate(np.where(space, at, 0))] * (np.cumsum(space) > 0)
    upto = seen[np.minimum.accumulate(np.where(space, at, len(codes) - 1)[::-1])[::-1]]
    kept = np.flatnonzero(~space & (seen > before) & (upto - seen + edge > 0))
    if not len(kept):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    codes, low = codes[kept], low[kept]
    first = np.ones(len(kept), bool)
    first[1:] = (np.diff(kept) > 1) | ALONE[low[1:]] | ALONE[low[:-1]]
    starts, word = np.flatnonzero(first), np.cumsum(first) - 1
    place = np.arange(len(kept)) - starts[word]
    hashes = mix(np.add.reduceat(mix(codes.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))), starts))
    # numbers and codes are known as whole words only: their characters say nothing
    letters = np.add.reduceat(LETTER[low].astype(np.int64), starts)
    length = np.diff(np.append(starts, len(kept)))
    length = np.where(2 * letters >= length, length, 0)
    low, word = low[length[word] > 0], word[length[word] > 0]
    # every word is followed by an end, symbol 0, and what stands before it is not seen
    begin = np.concatenate([[0], np.cumsum(length + 1)[:-1]])
    symbols = np.zeros(length.sum() + len(starts), np.int64)
    symbols[np.arange(len(low)) + word] = SYMBOL[low]
    place = np.arange(len(symbols)) - np.repeat(begin, length + 1)
    cells = symbols.copy()
    for i in range(1, ORDER):
        cells[i:] += np.where(place[i:] >= i, symbols[:-i], 0) * SYMBOLS ** i
    return hashes, cells, begin


def runs(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the runs of ``length`` words, and of the same runs without their first word."""
    run = shorter = hashes
    for n in range(1, length):
        shorter = run[1:]
        run = mix(shorter + mix(hashes[:len(shorter)] + np.uint64(n)))
    return run.view(np.int64), shorter.view(np.int64)


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """Toxic over ordinary log-likelihood of every cell, from counts of shape (2, CELLS)."""
    counts = counts.reshape((2,) + (SYMBOLS,) * ORDER).astype(np.float64)
    pooled = counts.sum(axis=0)

    def smooth(n, lower):
        total, kinds = n.sum(-1, keepdims=True), (n > 0).sum(-1, keepdims=True)
        return np.where(total > 0, (np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(total, 1), lower)

    shared = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER):  # lower orders count distinct histories, not occurrences
        shared = smooth((pooled > 0).sum(axis=tuple(range(ORDER - order))).astype(np.float64), shared)
    shared = smooth(pooled, shared)
    by_class = [(np.maximum(n - DISCOUNT, 0) + (SHARED_WEIGHT + DISCOUNT * (n > 0).sum(-1, keepdims=True)) * shared)
                / (n.sum(-1, keepdims=True) + SHARED_WEIGHT) for n in counts]
    return np.log(by_class[1] / by_class[0]).ravel().astype(np.float32)


def _count(rows: DataFrame) -> np.ndarray:
    """Character n-gram counts of shape (2, 2, CELLS) by ``part`` and ``label`` of ``rows`` (text, part, label)."""
    schema = pa.schema([("cell", pa.int64()), ("n", pa.int64())])

    def work(batches):
        total, waiting, held = np.zeros(4 * CELLS, np.int64), [], 0
        for batch in slices(batches, 0):
            for text, part, label in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append(words(text)[1] + (2 * part + label) * CELLS)
                held += len(waiting[-1])
            if held > 1 << 22:
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
                waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], schema=schema)

    # at most 4 * CELLS rows come back, whatever the corpus holds
    with frugal_steps(rows.sparkSession):
        found = rows.mapInArrow(work, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(4 * CELLS, np.int64)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(2, 2, CELLS)


def _run_counts(rows: DataFrame, length: int, ratios: list[np.ndarray], toxic: np.ndarray | None,
                telling: np.ndarray | None) -> DataFrame:
    """Texts of each class with each run that can add something, for all of ``rows`` (text, part, label) and for part 0.

    Returns ``run, shorter`` and, ending in 0 for part 0 and 1 for all, ``own``
    (what the characters of a single word say), ``toxic`` and ``plain``.
    """
    schema = pa.schema([("run", pa.int64()), ("shorter", pa.int64()), ("own0", pa.float64()), ("own1", pa.float64()),
                        ("part", pa.int64()), ("label", pa.int64())])

    def work(batches):
        for batch in slices(batches, 0):
            found = []
            for text, part, label in zip(*(c.to_pylist() for c in batch.columns)):
                hashes, cells, starts = words(text)
                if len(hashes) < length:
                    continue
                run, shorter = runs(hashes, length)
                run, at = np.unique(run, return_index=True)
                shorter, own = shorter[at], np.zeros((2, len(run)))
                if length == 1:
                    own = np.stack([np.add.reduceat(r[cells], starts)[at] for r in ratios]).astype(np.float64)
                elif not label:
                    wanted = maybe_seen(run, toxic) | maybe_seen(shorter, telling)
                    run, shorter, own = run[wanted], shorter[wanted], own[:, wanted]
                found.append((run, shorter, *own, np.full(len(run), part), np.full(len(run), label)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)

    def count(condition):
        return F.count_if(F.expr(condition))

    return (rows.mapInArrow(work, "run long, shorter long, own0 double, own1 double, part long, label long").groupBy("run")
            .agg(F.min("shorter").alias("shorter"), F.min("own0").alias("own0"), F.min("own1").alias("own1"),
                 count("label = 1 and part = 0").alias("toxic0"), count("label = 0 and part = 0").alias("plain0"),
                 count("label = 1").alias("toxic1"), count("label = 0").alias("plain1")))


def _toxic_runs(rows: DataFrame, length: int) -> np.ndarray:
    """A filter of the runs in toxic texts."""
    def work(batches):
        for batch in slices(batches, 0):
            found = [runs(h, length)[0] for h in (words(t)[0] for t in batch.column(0).to_pylist()) if len(h) >= length]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)))], names=["node"])

    return seen_filter(rows.filter("label = 1").mapInArrow(work, "node long"))


def _learn_runs(rows: DataFrame, ratios: list[np.ndarray]) -> DataFrame:
    """``run, adds0, adds1``: what each run adds to the value of its shorter form, in ``UNIT``, where that is not 0.

    ``adds0`` is learned from part 0 alone, ``adds1`` from all rows.
    """
    sizes = rows.agg(*[F.count_if(F.expr(c)) for c in ("part = 0 and label = 1", "part = 0 and label = 0", "label = 1", "label = 0")]).first()
    prior = [float(np.log((sizes[i] + 0.5) / (sizes[i + 1] + 0.5))) for i in (0, 2)]

    def says(i: int) -> Column:
        """The toxic log-likelihood of a run less the ordinary one; both classes back off to ``own``."""
        share = 1 / (1 + F.exp(-F.greatest(F.lit(-12.0), F.least(F.lit(12.0), f"own{i}")) - prior[i]))
        toxic, plain = (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + SHARED_WEIGHT * back
                        for c, back in ((f"toxic{i}", share), (f"plain{i}", 1 - share)))
        return (F.log(toxic) - F.log(plain) - prior[i]).alias(f"says{i}")

    found, known, telling = [], None, None
    for length in range(1, WORDS + 1):
        toxic = _toxic_runs(rows, length) if length > 1 else None
        counts = _run_counts(rows, length, ratios, toxic, telling)
        if known is not None:
            counts = counts.drop("own0", "own1").join(known.select(
                F.col("run").alias("shorter"), F.col("says0").alias("own0"), F.col("says1").alias("own1")), "shorter")
        known = settled(counts.select("run", "own0", "own1", says(0), says(1)))
        value = {c: F.round(F.greatest(F.col(c) - MARGIN, F.lit(0.0)) * UNIT).cast("long") for c in ("says0", "own0", "says1", "own1")}
        found.append(known.select("run", (value["says0"] - value["own0"]).alias("adds0"),
                                  (value["says1"] - value["own1"]).alias("adds1")).filter("adds0 <> 0 or adds1 <> 0"))
        if length < WORDS:
            telling = seen_filter(known.filter(F.greatest("says0", "says1") > MARGIN).select(F.col("run").alias("node")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return settled(out)


def _scored(texts: DataFrame, ratio: np.ndarray, learned: DataFrame, kept: str) -> DataFrame:
    """``excess`` and the column ``kept`` for each row of ``texts`` (text, kept): the mean value of its words, 0 without words."""
    wanted = seen_filter(learned.select(F.col("run").alias("node")))
    numbered = texts.select("text", kept, F.monotonically_increasing_id().alias("row"))
    kind = numbered.schema[kept].dataType.simpleString()

    def work(batches):
        for batch in slices(batches, 0):
            rows, run, times, base, size = [], [], [], [], []
            for i, text in enumerate(batch.column(0).to_pylist()):
                hashes, cells, starts = words(text)
                own = np.add.reduceat(ratio[cells], starts).astype(np.float64) if len(hashes) else np.zeros(0)
                base.append(int(np.round(np.maximum(own - MARGIN, 0) * UNIT).sum()))
                size.append(len(hashes))
                for length in range(1, min(WORDS, len(hashes)) + 1):
                    found = runs(hashes, length)[0]
                    found, n = np.unique(found[maybe_seen(found, wanted)], return_counts=True)
                    rows.append(np.full(len(found), i))
                    run.append(found)
                    times.append(n)
            at = np.concatenate([np.arange(len(batch)), *rows]).astype(np.int64)
            rest = len(at) - len(batch)
            number = batch.column(2).take(pa.array(at))
            # each text also has a row of its own, under an id that no run has and that spreads evenly
            own_id = mix(batch.column(2).to_numpy().astype(np.uint64) + np.uint64(1 << 63)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [number, pa.array(np.concatenate([own_id, *run]).astype(np.int64)),
                 pa.array(np.concatenate([np.zeros(len(batch)), *times]).astype(np.int64)),
                 pa.array(base + [0] * rest, pa.int64()), pa.array(size + [0] * rest, pa.int64()),
                 batch.column(1).take(pa.array([*range(len(batch)), *[None] * rest], pa.int64()))],
                names=["row", "run", "times", "base", "size", "kept"])

    parts = numbered.mapInArrow(work, f"row long, run long, times long, base long, size long, kept {kind}")
    value = F.sum(F.col("base") + F.col("times") * F.coalesce("adds", F.lit(0)))
    return (parts.join(learned, "run", "left").groupBy("row")
            .agg(value.alias("value"), F.sum("size").alias("size"), F.first("kept", ignorenulls=True).alias(kept))
            .select((F.greatest("value", F.lit(0)) / F.greatest("size", F.lit(1)) / UNIT).alias("excess"), kept))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic fit."""
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + np.eye(2) * 1e-1, design.T @ (y - p) - 1e-1 * weights)
        weights += np.clip(step, -2, 2)
    return max(float(weights[0]), 0.0), float(weights[1])


class Model:
    """A fitted scorer: what characters and runs of words say, and the calibration of their excess."""

    def __init__(self, ratio: np.ndarray, learned: DataFrame, slope: float, intercept: float):
        self.ratio, self.learned, self.slope, self.intercept = ratio, learned, slope, intercept

    def probability(self, excess_column: Column) -> Column:
        return 1 / (1 + F.exp(-(F.log(excess_column + 0.01) * self.slope + self.intercept)))

    def score(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``doc_id, score`` for every row; null and empty texts have no words and score lowest."""
        scored = _scored(docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id")), self.ratio, self.learned, "doc_id")
        return scored.select("doc_id", self.probability(F.col("excess")).alias("score"))

    def keep_ordinary(self, docs: DataFrame, text: str = "text", below: float = REJECT_AT) -> DataFrame:
        """The rows of ``docs``, all columns kept, that score lower than ``below``.

        Equal texts score the same, so rejected ones are known by two hashes.
        """
        def key(column):
            return F.struct(F.xxhash64(column).alias("a"), F.hash(column).alias("b"))

        path = scratch_folder(docs.sparkSession, "rejected")
        with frugal_steps(docs.sparkSession):
            (self.score(docs.select(key(F.col(text)).alias("key"), F.col(text).alias("text")), "key", "text")
             .filter(F.col("score") >= below).select("doc_id.a", "doc_id.b").distinct().write.parquet(path))
        rejected = docs.sparkSession.read.schema("a long, b int").parquet(path)
        return docs.join(rejected, (F.xxhash64(docs[text]) == rejected["a"]) & (F.hash(docs[text]) == rejected["b"]), "left_anti")


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from the rows of ``docs`` that ``labels`` marks 0 or 1.

    An id that is labelled more than once counts as toxic if any row says so.
    Half of the labelled rows are counted for the calibration, which scores up
    to ``CALIBRATION_ROWS`` of the other half; the final model counts all.
    Without rows of both classes every score is one half or less.
    """
    marks = (labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(2)).cast("int")))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # labels grow with the corpus, so they are never broadcast; the texts are read many times
    checkpoint_root(docs.sparkSession)
    path = scratch_folder(docs.sparkSession, "labelled")
    with frugal_steps(docs.sparkSession):
        texts.join(marks.hint("merge"), "id").select("text", "part", "label", F.xxhash64("id", F.lit(1)).alias("rank")).write.parquet(path)
    stored = docs.sparkSession.read.schema("text string, part int, label int, rank long").parquet(path)
    rows = stored.select("text", "part", "label")
    counts = _count(rows)
    held = stored.filter("part = 1").orderBy("rank").limit(CALIBRATION_ROWS).select("text", "label")
    half, ratio = log_ratio(counts[0]), log_ratio(counts.sum(axis=0))
    learned = _learn_runs(rows, [half, ratio])
    seen = _scored(held, half, learned.select("run", F.col("adds0").alias("adds")), "label").toArrow()
    learned = learned.select("run", F.col("adds1").alias("adds"))
    excess, label = seen["excess"].to_numpy(), seen["label"].to_numpy().astype(np.float64)
    if len(set(label)) < 2:
        return Model(ratio, learned, 0.0, -3.0)
    return Model(ratio, learned, *_logistic(np.log(excess + 0.01), label))
