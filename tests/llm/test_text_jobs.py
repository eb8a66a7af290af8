"""The text operators on small hand-made rows, against brute force, exact round trips and held-out rows."""

import base64
import hashlib
import os
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from pitchside.llm import (balanced_sharding, decontamination, harmonic_packing, html_text, ngram_join, order_minhash,
                           page_archive, private_data, token_files, toxicity)
from pitchside.llm.batches import BATCH_BYTES
from pitchside.llm.components import settled
from pitchside.llm.tagger import Tagger
from pitchside.llm.tokens import Encoder, vocabulary
from pitchside.session import build_session

LONG = " ".join(f"word{i % 700}" for i in range(30_000))


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("llm")
    return build_session("local[4]", shuffle_partitions=4, conf={
        "spark.checkpoint.dir": f"{folder}/checkpoints", "spark.sql.warehouse.dir": f"{folder}/warehouse"})


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, an empty and a very long text, repeated rows and column names the operators use themselves."""
    rows = [(1, "the cat sat on the mat today", "x"), (2, None, None), (3, "", "x"), (4, LONG, "x"),
            (5, "the cat sat on the mat today", "x"), (5, "the cat sat on the mat today", "x"), (None, "no id here", "x"),
            (7, "Ünïcode 漢字 text with\nlines, and commas.", None)]
    return spark.createDataFrame([(i, t, s, 0, 0) for i, t, s in rows],
                                 "doc_id long, text string, node string, spans int, row int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_fingerprints(docs, none):
    rows = order_minhash.compare_with_edits(docs).collect()
    assert len(rows) == docs.count() and order_minhash.compare_with_edits(none).count() == 0
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].fingerprint == by_id[5].fingerprint and by_id[2].fingerprint == by_id[3].fingerprint
    text, after = LONG, ""  # the next lower id holds the empty text
    assert by_id[4].edited_sha256 == hashlib.sha256((text[:len(text) - len(text) // 2] + after).encode()).hexdigest()
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_fingerprints_react_to_order_and_number_repeats(spark):
    words = [f"w{i}" for i in range(400)]
    blocks = [words[i:i + 20] for i in range(0, 400, 20)]
    texts = [words, sum(reversed(blocks), []), words * 2]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string")
    a, b, c = (r.s for r in order_minhash.add_signature(df, "text", "s").orderBy("i").collect())
    assert len(set(a) & set(b)) < 0.7 * len(a)   # nearly the same k-mers in another order
    assert a != c


def test_fingerprints_of_short_texts_and_of_texts_without_spaces(spark):
    words, signs = [f"w{i}" for i in range(40)], [chr(0x4E00 + 7 * i) for i in range(200)]
    moved = sum(([*words[i:i + 5]] for i in range(35, -1, -5)), [])
    texts = [" ".join(words), " ".join(moved), "".join(signs), "".join(signs[:150] + signs[:50])]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    a, b, c, d = (set(r.s) for r in order_minhash.add_signature(df, "text", "s").orderBy("i").collect())
    assert len(a) == len(b) == order_minhash.SLOTS and len(a & b) < 0.4 * len(a)
    assert len(c & d) > 0.3 * len(c)


def test_fingerprints_of_texts_in_two_scripts(spark):
    # made-up text; an edit that takes away the smaller part leaves a text in the other script alone
    words, signs = [f"w{i}" for i in range(400)], [chr(0x4E00 + 7 * i) for i in range(400)]
    texts = [" ".join(words + ["".join(signs[:100])]), " ".join(words), " ".join(["".join(signs)] + words[:100]), "".join(signs)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    a, b, c, d = (set(r.s) for r in order_minhash.add_signature(df, "text", "s").orderBy("i").collect())
    assert len(a & b) > 20 and len(c & d) > 20   # about 0.8 ** 2 of 64 slots


@pytest.mark.parametrize("candidates", [0, 1, 8])
def test_fingerprints_do_not_depend_on_how_many_kmers_a_slot_compares(spark, monkeypatch, candidates):
    # fingerprints are kept and compared later, so those of each kind of text stay as they are
    monkeypatch.setattr(order_minhash, "CANDIDATES", candidates)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "a", " ".join(words[:20]), " ".join(words[:100]), " ".join(words), "a b " * 90, "漢字" * 60]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    signed = order_minhash.add_signature(df, "text", "s").orderBy("i")
    assert [r.h for r in signed.select(F.xxhash64("s").alias("h")).collect()] == [
        2186435677357186448, 2186435677357186448, -1848820031866987372, 6146968693020863341,
        2387517418835640091, 4887238736571877221, -6087336608868633596, 7694006705683586016]


def test_encoder_equals_library():
    rng = random.Random(1)
    parts = list("ab'sre  \n\t\x1c\x85\xa0 .,!é́İΣσ漢1234<|>Éß") + ["'ll", "<|endoftext|>", "\r\n", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library, encode = Tokenizer.from_file(vocabulary(name)), Encoder(vocabulary(name), 500)
        for text, whole in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(encode(text), "<u4").tolist() == whole.ids


def test_the_new_words_of_a_batch_are_encoded_together():
    # made-up words and marks, with single and repeated white space of all kinds around them
    texts = ["", "flumberty (grobnick), Zwélfin's!", "\tqarplot\n\n\u00a0 vexomil\u3000 trunbop", "drelkin\nmoopsy***", "..flumberty"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encode, alone = Encoder(vocabulary(name)), []
        one = encode.known.compute
        encode.known.compute = lambda chunk: alone.append(chunk) or one(chunk)
        found = encode.encode_all(pa.array([None, *texts]).slice(1))
        whole = Tokenizer.from_file(vocabulary(name)).encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [w.ids for w in whole]
        assert encode.encode_all(pa.array([None, ""])) == [b"", b""]
        assert not {"flumberty", "grobnick", "drelkin", "moopsy"} & {chunk.strip() for chunk in alone}


def test_packing_keeps_every_id_once(docs, none):
    path = vocabulary("word_bpe_49k.json")
    pieces = harmonic_packing.pack(docs, path).collect()
    assert harmonic_packing.pack(none, path).count() == 0
    encode = Encoder(path)
    texts = sorted(encode(r.text or "") + (1).to_bytes(4, "little") for r in docs.collect())
    joined, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        if p.doc_id != 5:  # its two rows cannot be told apart
            joined[p.doc_id] = joined.get(p.doc_id, b"") + p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert set(joined.values()) <= set(texts) and len(joined) == 6
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and (end >= 1900 or end & (end - 1) == 0)


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for top in (1, 2, 300, 60_000, 2**32 - 1):
        for n in (0, 1, 127, 128, 129, 1000):
            ids = rng.integers(0, top, n).astype(np.uint32)
            assert np.array_equal(token_files.decode_blocks(token_files.encode_blocks(ids)), ids)


def test_token_files(spark, docs, none, tmp_path):
    path, encode = vocabulary("byte_bpe_50k.json"), Encoder(vocabulary("byte_bpe_50k.json"))
    token_files.write_token_files(docs, f"{tmp_path}/a", path)
    rows = token_files.read_token_files(spark, f"{tmp_path}/a").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, 7]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(bytes(r.ids) == encode(texts[r.doc_id]) + bytes(4) for r in rows)
    token_files.write_token_files(none, f"{tmp_path}/b", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_decontamination(spark, docs, none):
    item = " ".join(f"q{i}" for i in range(12))
    bench = spark.createDataFrame([(1, item), (2, "short one"), (2, "short one"), (None, "no id"), (4, None)],
                                  "item_id long, text string")
    text = "Intro. " + item.upper().replace("Q", "q, ").replace("q, ", "Q") + "; a SHORT, one! end"
    more = spark.createDataFrame([(9, text)], "doc_id long, text string")
    for size in (1 << 20, 30):  # one automaton, and one for each few items
        row = decontamination.find_benchmark(more, bench, block_bytes=size).first()
        assert row.bench_items == [1, 2] and row.bench_hits == [*range(1, 13), 14, 15] and row.bench_n_words == 17
    assert decontamination.spans(text, [14, 15]) == [(text.index("SHORT"), text.index("!"))]
    rows = {r.doc_id: r for r in decontamination.find_benchmark(docs, bench).collect()}
    assert rows[2].bench_n_words == 0 and rows[None].bench_hits == [0, 1] and rows[None].bench_items == []
    assert decontamination.find_benchmark(none, bench).count() == 0
    assert decontamination.find_benchmark(docs, bench.limit(0)).filter("size(bench_hits) > 0").count() == 0


def test_shards_are_balanced(spark, docs, none):
    texts = spark.createDataFrame([(i, "x" * (i * 37 % 900)) for i in range(3000)], "doc_id long, text string")
    rows = balanced_sharding.shard_documents(texts, bucket=100).toPandas()  # several levels
    sums = rows.groupby("shard")["size"].sum()
    assert len(sums) == 24 and sums.max() - sums.min() <= 0.01 * sums.mean()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert balanced_sharding.shard_documents(docs).count() == docs.count()
    assert balanced_sharding.shard_documents(none).count() == 0


def test_toxicity_on_held_out_rows(spark, docs, none):
    rng = random.Random(2)  # invented words stand for ordinary and toxic text
    plain, toxic = ["river", "stone", "garden", "letter", "window", "morning"], ["zorgul", "zorgish", "vexkrum"]
    rows = [(i, " ".join(rng.choice(plain + toxic * (i % 5 == 0)) for _ in range(60)), int(i % 5 == 0)) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(texts.filter("doc_id < 400"), texts.select("doc_id", "toxic"))
    scored = model.score(texts.filter("doc_id >= 400")).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored)
    assert {r.doc_id for r in model.keep_ordinary(texts).collect()} == {i for i in range(600) if i % 5}
    assert model.keep_ordinary(docs).columns == docs.columns and model.score(docs).count() == docs.count()
    assert toxicity.fit(none, texts).score(docs).filter("score >= 0.3").count() == 0


def test_toxicity_of_ordinary_words_in_toxic_runs_and_of_disguised_words(spark):
    # made up for the test: both classes use the same words, only "stone the river" is a threat
    rng, plain = random.Random(4), ["river", "stone", "garden", "letter", "window", "morning", "the"]
    rows = []
    for i in range(900):
        text = [rng.choice(plain) for _ in range(30)]
        text = " ".join(text).replace("stone the river", "stone the garden")
        kind = i % 6
        rows.append((i, text + {0: " and stone the river", 1: " and z0rg*l"}.get(kind, " and river the stone"), int(kind < 2)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(texts.filter("doc_id < 600"), texts.select("doc_id", "toxic"))
    scored = model.score(texts.filter("doc_id >= 600")).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 6 < 2) for r in scored]) > 0.97


def test_words_of_any_script():
    def n_same(a, b):
        return len(set(toxicity.words(a)[0]) & set(toxicity.words(b)[0]))
    assert n_same("Hello, (world)!", "hello world") == 2 and n_same("\u6f22\u5b57", "\u5b57") == 1
    assert n_same("\u043a\u043e\u0442", "\u0447\u043e\u0442") == 0 and not len(toxicity.words(" -- ")[0])


def _groups(rows, length, least):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= least * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {(r[0], len(s), rows[g][0]) for r, s, g in zip(rows, sets, root)}


@pytest.mark.parametrize("tile", [1000, 6])
def test_shingle_join_equals_brute_force(spark, tile):
    rng, rows = random.Random(3), []
    for group in range(12):
        base = [f"g{group}w{rng.randrange(500)}" for _ in range(rng.choice([3, 8, 40, 150]))]
        for _ in range(10):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, "")]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), length=4,
                                      similarity=(85, 100), tile=tile)
    assert {tuple(r) for r in found.collect()} == _groups(rows, 4, 85)


def test_a_common_passage_makes_no_candidates(spark):
    # made up for the test: every text holds the same 40 words, followed by 60 of its own
    passage = " ".join(f"common{i}" for i in range(40))
    rows = [(passage + " " + " ".join(f"w{n}x{i}" for i in range(60)),) for n in range(200)]
    rows.append((rows[7][0] + " end",))
    shared = ngram_join._shared_shingles(spark.createDataFrame(rows, "text string"), 4, (85, 100))
    assert shared.select("node").distinct().count() == 2


def test_rare_shingles_of_similar_sets_meet():
    random = np.random.default_rng(3)
    counts = random.integers(0, 5, ngram_join.COUNTERS).astype(np.int32)
    for n in [*range(1, 60), 400]:
        whole = np.unique(random.integers(0, 1 << 63, n, np.uint64))
        part = np.delete(whole, random.choice(n, n * 15 // 100, replace=False))  # just similar enough
        rare = [ngram_join.rare_shingles(s, counts, (85, 100)) for s in (whole, part)]
        assert np.intersect1d(*rare).size


def test_stored_steps_hand_python_little_text_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.lit(1 << 20)).alias("text"))
    before = spark.conf.get(BATCH_BYTES)
    found = [r.n for r in settled(texts.mapInArrow(sizes, "n long")).collect()]
    assert sum(found) == 40 and max(found) <= 8
    assert spark.conf.get(BATCH_BYTES) == before


def test_drop_similar(docs, none):
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns and ngram_join.drop_similar(none).count() == 0
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "4", "7", "None"]


def test_drop_similar_when_later_scans_are_split_differently(spark, tmp_path):
    rows = [(i, f"text number{i} has words{i} of its own{i}") for i in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12, "doc_id").write.parquet(f"{tmp_path}/docs")
    kept = ngram_join.drop_similar(spark.read.parquet(f"{tmp_path}/docs"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # as if executors had joined meanwhile
    try:
        assert sorted(r.doc_id for r in kept.collect()) == list(range(12))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_personal_data(spark, docs, none):
    # invented addresses and numbers
    text = "Mail a.b@mail.example.com or +1 (555) 555-0100 from 10.0.0.255, card 4111 1111 1111 1111, not 999.1.1.1"
    spans = [(text[a:b], private_data.KINDS[k]) for a, k, b in private_data.patterns(text)]
    assert spans == [("a.b@mail.example.com", "email"), ("+1 (555) 555-0100", "phone"), ("10.0.0.255", "ip"),
                     ("4111 1111 1111 1111", "card")]
    more = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    # the sample also holds numbers that are no personal data
    tagger = private_data.train(more.unionByName(docs.select("doc_id", "text")))
    masked = private_data.add_spans(more, tagger, mask=True).first().text
    assert "<EMAIL>" in masked and "4111" not in masked
    out = private_data.add_spans(docs, tagger, name="found")
    assert out.columns == [*docs.columns, "found"] and out.filter("size(found) > 0").count() == 0
    again = private_data.add_spans(docs, None)  # these rows already have a column called spans
    assert sorted(again.columns) == sorted(docs.columns) and again.filter("size(spans) > 0").count() == 0
    assert not private_data.train(none).trained and private_data.add_spans(none, None, name="found").count() == 0


def test_tagger_gradient():
    rng = np.random.default_rng(1)
    tagger, x, y = Tagger(5, 3, 4), rng.integers(0, 5, (3, 7)), rng.integers(0, 3, (3, 7))
    grad = tagger.gradient(x, y)[1]
    for name, w in tagger.weights.items():
        at, step = tuple(rng.integers(0, n) for n in w.shape), 1e-5
        w[at] += step
        up = tagger.gradient(x, y)[0]
        w[at] -= 2 * step
        assert abs((up - tagger.gradient(x, y)[0]) / (2 * step) - grad[name][at]) < 1e-5
        w[at] += step


def test_main_text():
    page = ("<body><header>Site</header><nav><a href=/>Home</a></nav><div class='side sidebar'>x</div><article><h1>T</h1>"
            "<p>a <i>b</i>c<p>d  &amp;\n e<ul><li>one<li>two</ul><section id=comments><p>Nice post, friend</section></article>"
            "<p class=notice>We use cookies</p><form>q</form><script>var a='<p>';</script></body>")
    assert html_text.main_text(page) == "T\na bc\nd & e\none\ntwo"
    assert [html_text.main_text(p) for p in (None, "", "plain", "<p>", "<a href=\"x")] == ["", "", "plain", "", ""]
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"


def test_names_of_layouts_do_not_hide_the_main_text():
    for name in ("content has-sidebar", "no-sidebar", "sidebar"):
        assert html_text.main_text(f"<div class='{name}'><article><p>All of it</article></div>") == "All of it"
    assert html_text.main_text("<nav><a href=/>Home</a></nav><div class=widget><p>Most of the text</div>") == "Most of the text"
    page = "<article><h1>T</h1><section id=search-methods><h2 id=related-work>Related</h2><p>Work</section></article>"
    assert html_text.main_text(page) == "T\nRelated\nWork"


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_every_section_of_an_article_is_kept(around):
    long, short = "word " * 59 + "words", "A short paragraph"
    page = (f"<body><{around}>Direct text<h1>T</h1><section>{f'<p>{long}</p>' * 4}</section>"
            f"<section><h2>S</h2><p>{short}</p></section></{around}><div><a href=/a>Home</a> <a href=/b>News</a></div></body>")
    assert html_text.main_text(page).split("\n") == ["Direct text", "T", *[long] * 4, "S", short]


# made-up page furniture around a short article
STORY = "<h1>Tide tables</h1><p>" + "The harbour falls dry twice a day. " * 5 + "</p><p>" + "Boats wait for the flood. " * 6 + "</p>"
TOLD = ["Tide tables", ("The harbour falls dry twice a day. " * 5).strip(), ("Boats wait for the flood. " * 6).strip()]


@pytest.mark.parametrize("page", [
    f"<header><h1>Harbour News</h1></header><article>{STORY}</article>",
    f"<article>{STORY}</article><aside><article><h2>Also new</h2><p>Ten ways to tie a knot</p></article></aside>",
    f"<article>{STORY}</article><div><article class='comment'><p>{'What a lovely read, thank you. ' * 20}</p></article></div>",
    f"<div>Harbour News, since 1904</div><div><div>{STORY}</div><div><h3>Weather</h3><p>Fair, some wind</p></div></div>"
    "<div>Copyright Harbour News</div>",
    f"<div>Harbour News</div><div>{STORY}</div><div>Call us any day from nine to five</div><div>Copyright 2026</div>",
    f"<div class=sidebar><p>{'About this paper and its people. ' * 30}</p></div><article>{STORY}</article>",
    f"<div>{STORY}</div><div class=comments><article><p>{'I was there too. ' * 80}</p></article></div>",
    f"<table><tr><td><a href=/>Home</a><a href=/n>News</a></td><td>{STORY}</td></tr></table>",
    f"<form><div>{STORY}</div></form><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>",
    f"{STORY}<div>Copyright Harbour News</div>",
])
def test_density_leaves_page_furniture_out(page):
    assert html_text.main_text(f"<html><body>{page}</body></html>").split("\n") == TOLD


def test_extracted_text_replaces_a_column_of_that_name(spark):
    pages = spark.createDataFrame([(1, "old", "<p>new"), (2, "old", None)], "page_id long, text string, html string")
    assert [tuple(r) for r in html_text.extract(pages).orderBy("page_id").collect()] == [(1, "new"), (2, "")]
    assert html_text.extract(pages.limit(0)).columns == ["page_id", "text"]


def test_archive_returns_exact_records(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "same"), (1, "u", "same"), (1, "u", "same"), (5, None, None), (None, "u", "é")],
                                  "page_id long, url string, html string")
    page_archive.write_archive(pages, f"{tmp_path}/a", "2026-01-05T00:00:00Z")
    assert page_archive.read_payloads(spark, f"{tmp_path}/a").count() == 3
    heads = page_archive.read_headers(spark, f"{tmp_path}/a").collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in heads) == [
        ("1", "response", None), ("1", "revisit", 1), ("3", "revisit", 1), ("5", "response", None), ("None", "response", None)]
    for r in page_archive.read_records(spark, f"{tmp_path}/a").collect():
        head, body = bytes(r.record)[:-4].split(b"\r\n\r\n", 1)
        digest = base64.b32encode(hashlib.sha1(r.payload).digest())
        assert b"sha1:" + digest in head and int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body)
        assert body == (b"" if b"Type: revisit" in head else r.payload)
    page_archive.write_archive(pages.limit(0), f"{tmp_path}/b", "2026-01-05T00:00:00Z")
    assert page_archive.read_records(spark, f"{tmp_path}/b").count() == 0


def test_copies_in_many_tasks_are_no_crowd(spark):
    texts = [" ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(1, 61))]
    copies = spark.createDataFrame([(t,) for t in texts * 40], "text string").repartition(40)
    shared = ngram_join._shared_shingles(copies, 4, (85, 100)).collect()
    assert shared and {r.n for r in shared} == {2} and len(shared) == 2 * len({r.key for r in shared})


def test_a_filter_of_several_parts_holds_all_of_them(spark):
    parts = [spark.range(a, a + 300).select((F.col("id") * 7919).alias("node")) for a in (0, 10_000)]
    seen = ngram_join.seen_filter(*parts)
    assert ngram_join.maybe_seen(np.array([r.node for p in parts for r in p.collect()]), seen).all()
    assert np.array_equal(seen, ngram_join.seen_filter(parts[0].union(parts[1])))
