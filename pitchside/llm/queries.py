"""Jobs that apply the text operators to a folder of corpus tables.

Each takes a session and the folder, covers every row of its table and returns
one row per document, page or piece.  Folders for written files are made under
the cluster's checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitchside.llm import (balanced_sharding, decontamination, harmonic_packing, html_text, ngram_join, order_minhash,
                           page_archive, private_data, token_counts, token_files, toxicity, vector_codes, whitening)
from pitchside.llm.batches import table
from pitchside.llm.tokens import vocabulary
from pitchside.llm.vectors import fixed_point
from pitchside.session import scratch_folder


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprints of all texts and of half-replaced versions of them, with their likeness."""
    return order_minhash.compare_with_edits(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = harmonic_packing.pack(table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.find_benchmark(table(spark, root, "documents").select("doc_id", "text"),
                                           table(spark, root, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("bench_items", lambda i: i.cast("string"))), ",")
    n_hit = F.size("bench_hits").cast("long")
    return found.select("doc_id", F.col("bench_n_words").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("bench_items").cast("long").alias("n_items"),
                        F.sha2(F.encode(items, "UTF-8"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, 24 in all, with nearly equal bytes in each."""
    placed = balanced_sharding.shard_documents(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the labels is kept for testing."""
    docs = table(spark, root, "documents")
    model = toxicity.fit(docs.filter(~_held_out(F.col("doc_id"))), table(spark, root, "labels"))
    return model.score(docs).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                                    (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return (html_text.extract(table(spark, root, "pages").select("page_id", "url", "html"))
            .withColumn("n_chars", F.length("text").cast("long")))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the token files of the corpus, read back from the files."""
    path = scratch_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word shingles."""
    return ngram_join.similar_groups(table(spark, root, "documents"), length=4, similarity=(85, 100))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of each document: counts and places."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = private_data.add_spans(docs, private_data.train(docs)).select("doc_id", "spans")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    counts = [count(kind) for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.encode(joined(base), "UTF-8"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """How each page is stored in a deduplicated archive, read back from it."""
    path = scratch_folder(spark, "page-archive")
    page_archive.write_archive(table(spark, root, "pages"), path, "2026-01-05T00:00:00Z")
    stored = page_archive.read_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        page_archive.base32(F.sha1("payload")).alias("payload_digest"))
    return page_archive.read_headers(spark, path).join(stored, "digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding on the 32 strongest components of all embeddings, scaled to variance one.

    ``deviation`` is null where it does not fit into 64 bits, which takes
    hundreds of millions of rows.
    """
    points = fixed_point(table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding", "x", 64, 1_000_000)
    return whitening.whiten(points.drop("embedding"), "x", most=32).withColumn("deviation", F.col("deviation").try_cast("long"))


def text_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 512 tokens."""
    counted = table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.n_tokens("text", vocabulary("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four bytes for each embedding, with its error and the error of all embeddings of its label."""
    points = fixed_point(table(spark, root, "embeddings").select("vec_id", "label", "embedding"), "embedding", "x", 1024)
    coded, books = vector_codes.compress(points.drop("embedding"), "vec_id", "x")
    entries = ",".join(map(str, books.ravel().tolist()))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    hexed = F.lower(F.hex("codes"))
    # every second byte: 256 entries leave the high byte of each code empty
    code = F.concat(*[F.substring(hexed, 4 * part + 1, 2) for part in range(vector_codes.PARTS)])
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))
