"""A content-addressed archive of WARC records.

Payload bytes are stored once per distinct content, under their SHA-256
digest.  Record headers are stored apart, exactly as they stand in a WARC file.
Reading joins the two, so a record comes back byte for byte.

Of the records with equal payloads the one with the smallest id is the
``response``; the others are ``revisit`` records that refer to it, as WARC 1.1
defines for identical payloads.  Payloads below ``least_bytes`` are never
revisited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a 40-digit hexadecimal digest."""
    # five hexadecimal digits are twenty bits, four characters
    def four(at):
        value = F.conv(F.substring(hexadecimal, at, 5), 16, 10).cast("int")
        return [F.substring(F.lit(BASE32), F.shiftright(value, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*[c for at in range(1, 41, 5) for c in four(at)])


def _record_id(page_id: Column) -> Column:
    """A URN that depends on the page id alone."""
    h = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit(""))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url",
                  payload: str = "html", least_bytes: int = 0) -> None:
    """Archive every row of ``pages`` under ``path``: ``headers`` and ``payloads``.

    ``date`` is the records' WARC-Date.  Null payloads count as empty.  Equal
    rows are separate records of which one responds.  Records are told apart by
    what they hold, never by their place in a scan, so the archive is complete
    however often Spark reads the pages anew.  Other columns are not read.
    """
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("payload"),
                        F.unhex(F.sha2(body, 256)).alias("digest"))
    place = F.xxhash64("page_id", "url").alias("place")
    narrow = (rows.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"),
                          F.sha1("payload").alias("sha1")).groupBy("page_id", "url", "digest", "bytes", "sha1").count())
    original = (narrow.groupBy("digest")
                .agg(F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")).alias("first"))
                .select("digest", F.col("first.page_id").alias("original"), F.col("first.url").alias("original_url")))
    # joined by page as well, so a content with very many copies is spread over all tasks
    (rows.select("digest", place, "payload")
     .join(original.select("digest", F.xxhash64("original", "original_url").alias("place")), ["digest", "place"], "left_semi")
     .dropDuplicates(["digest", "place"]).select("digest", "payload").write.parquet(f"{path}/payloads"))

    headers = (narrow.select("*", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy")).join(original, "digest"))
    first = (F.col("copy") == 1) & F.col("page_id").eqNullSafe(F.col("original")) & F.col("url").eqNullSafe(F.col("original_url"))
    revisit = ~first & (F.col("bytes") >= least_bytes)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.coalesce("url", F.lit(""))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 line("WARC-Refers-To", _record_id(F.col("original"))))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")), F.lit("\r\n"))
    (headers.select("page_id", "digest", header.alias("header"), F.when(revisit, F.col("original")).alias("refers_to"))
     .write.parquet(f"{path}/headers"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads as ``digest, payload``; one that no longer matches its digest fails the read."""
    sound = F.col("digest") == F.unhex(F.sha2("payload", 256))
    stored = spark.read.parquet(f"{path}/payloads")
    return stored.select("digest", F.when(sound, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")).alias("payload"))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, digest, refers_to, header`` of every record, and its type as the header states it."""
    return spark.read.parquet(f"{path}/headers").withColumn(
        "record_type", F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record``: each record's bytes as in a WARC file, and ``payload``, which revisits share."""
    joined = read_headers(spark, path).join(read_payloads(spark, path), "digest")
    own = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return joined.select("page_id", F.concat(F.encode("header", "UTF-8"), own, F.lit(b"\r\n\r\n")).alias("record"), "payload")
