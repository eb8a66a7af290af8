"""Whitening, vector codes and token counts against plain numpy and single library calls."""

import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from pitchside.llm import queries, token_counts, vector_codes, whitening
from pitchside.llm.tokens import vocabulary
from pitchside.llm.vectors import fixed_point
from pitchside.session import build_session


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("llm")
    return build_session("local[4]", shuffle_partitions=4, conf={
        "spark.checkpoint.dir": f"{folder}/checkpoints", "spark.sql.warehouse.dir": f"{folder}/warehouse"})


@pytest.fixture(scope="module")
def vectors():
    """Repeated and nearly equal rows in 12 dimensions, with ties and a dimension far from zero."""
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(700, 12)) * np.linspace(1, 4, 12) * 64) / 64
    x[:200] = x[0]
    x[:, 5] += 3000
    return x


def frame(spark, x):
    """Odd vectors of every kind stand between the given ones; column names clash with the operators' own."""
    nan, inf = float("nan"), float("inf")
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, 0, "a") for i, v in enumerate(x)]
    width = x.shape[1] if len(x) else 4
    odd = [None, [], [None] * width, [1.0] * (width - 1) + [nan], [inf] + [0.0] * (width - 1)]
    rows += [(-1 - i, v, 1, 0, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row int, error string").repartition(5)


def test_whitening_equals_numpy(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    points = fixed_point(frame(spark, vectors), "embedding", "x", 64, 1_000_000).drop("embedding")
    rows = whitening.whiten(points, "x", most=7).orderBy("vec_id", "component").collect()
    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    n, s = len(x), x.sum(axis=0)
    centred = x - s / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ directions / np.sqrt(values))[:, ::-1][:, :7]
    got = np.array([r.whitened for r in rows]).reshape(n, 7)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6) and {r.n for r in rows} == {n}
    assert np.allclose([r.explained for r in rows[:7]], values[::-1][:7] / values.sum())
    assert rows[0].identity_error < 1e-8 and {r.row for r in rows} == {0}
    assert [int(r.deviation) for r in rows[::7]] == ((n * x - s) ** 2).sum(axis=1).tolist()


def test_whitening_without_spread(spark):
    same = np.ones((5, 4))
    for x in (same, same[:1], same[:0]):
        points = fixed_point(frame(spark, x), "embedding", "x", 64)
        assert whitening.whiten(points.drop("embedding"), "x").count() == 0


def brute_codes(x, parts, entries, rounds):
    cut = x.reshape(len(x), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]
    for step in range(rounds + 1):
        away = [((cut[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)]
        codes = [a.argmin(axis=1) for a in away]
        if step < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    if (codes[p] == e).any():
                        books[p][e] = cut[codes[p] == e, p].sum(axis=0) // (codes[p] == e).sum()
    return np.stack(codes, axis=1), sum(a.min(axis=1) for a in away), np.stack(books)


@pytest.mark.parametrize("entries, grain", [(40, 64), (16, 1)])
def test_codes_equal_full_search(spark, vectors, entries, grain):
    vectors = vectors - 3000 * (np.arange(12) == 5)          # coarse grains make many ties
    points = fixed_point(frame(spark, vectors), "embedding", "x", grain).drop("embedding")
    coded, books = vector_codes.compress(points, "vec_id", "x", parts=3, entries=entries, rounds=4)
    rows = coded.orderBy("vec_id").collect()
    codes, error, want = brute_codes(np.floor(vectors * grain).astype(np.int64), 3, entries, 4)
    assert (books == want).all() and [r.error for r in rows] == error.tolist()
    assert [list(np.frombuffer(r.codes, "<u2")) for r in rows] == codes.tolist()


def test_codes_of_few_and_no_vectors(spark, vectors):
    for x in (vectors[:3], vectors[:0]):
        coded, books = vector_codes.compress(fixed_point(frame(spark, x), "embedding", "x", 64), "vec_id", "x", parts=2)
        assert coded.count() == books.shape[1] == len(x)
        assert all(r.error == 0 for r in coded.collect())


def test_embedding_jobs_cover_every_usable_vector(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ids = [r[0] for r in spark.read.parquet(f"{root}/embeddings.parquet").filter("embedding is not null").select("vec_id").collect()]
    coded = queries.embedding_codes(spark, root).collect()
    assert sorted(r.vec_id for r in coded) == sorted(ids) and {len(r.code) for r in coded} == {8}
    assert queries.whitened_embeddings(spark, root).count() == 32 * len(ids)


def test_spliced_counts_equal_one_call():
    path, rng = vocabulary("byte_bpe_50k.json"), random.Random(5)
    whole, count = Tokenizer.from_file(path), token_counts.Counter(vocabulary("byte_bpe_50k.json"), window=80, overlap=24)
    parts = list("ab'sre  \n\t\x85\xa0 .,!é漢1234<|>Éß") + ["'ll", "<|endoftext|>", "\r\n", "word", " " * 30, "x" * 90, "!?" * 60, " the"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(160)))
        assert count(text) == len(whole.encode(text, add_special_tokens=False)), text
    text = "".join(f"{w} " for w in rng.choices(["alpha", "beta's", "12", "<|endoftext|>"], k=40_000))
    assert token_counts.Counter(path)(text) == len(whole.encode(text, add_special_tokens=False))


def test_count_column(spark):
    df = spark.createDataFrame([("a b",), (None,), ("",), ("a b",)], "text string")
    counted = df.withColumn("text", token_counts.n_tokens("text", vocabulary("byte_bpe_50k.json")))
    assert [r.text for r in counted.collect()] == [2, 0, 0, 2]
    assert df.limit(0).select(token_counts.n_tokens("text", vocabulary("byte_bpe_50k.json"))).count() == 0
