"""Exact Jaccard self-join of documents on word shingles, and the groups its links form.

1. Documents with the same shingle set are one node, so copies never meet.
2. Shingles are put in one order, roughly from rare to common.  Two similar
   sets share one of the first few of each, so only nodes that share such a
   rare shingle are candidates, and what many texts have in common brings
   nobody together.  Up to ``FEW`` nodes with a shingle are taken pair by pair;
   more are joined into groups by chaining each to the first of them.
3. Candidates are compared twice.  First only hashed bitmaps travel, whose bit
   counts bound the overlap from above.  What still hangs together is settled
   by intersecting the sorted arrays.  Groups are compared in tiles of up to
   ``TILE`` nodes of nearby size.  A node already linked into a tile's group is
   not compared with its members again, so a tile returns fewer links than it
   has nodes.
4. The links' connected components are the groups.

No step drops a pair, and no group is expanded into all its pairs.  Sets are
compared by 64-bit hashes: among ten billion distinct sets about three pairs
would be taken for equal by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitchside.llm.batches import numbered_copy, slices, unused_name, utf8
from pitchside.llm.components import components, frugal_steps, settled
from pitchside.llm.shingles import mix, shingle_sets
from pitchside.session import checkpoint_root

LENGTH = 5
SIMILARITY = (80, 100)
TILE = 1000
FEW = 32
COUNTERS = 1 << 20
BITMAP_WORDS = 16
FILTER_BITS = 26
KEY_SHARES = 4


def node_of(members: np.ndarray) -> int:
    """A set's node id: a hash of its members and size."""
    return int(mix(mix(members).sum(keepdims=True) + np.uint64(len(members))).view(np.int64)[0])


def rare_shingles(members: np.ndarray, counts: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """So many of the rarest members that no similar set lacks all of its own and these.

    A similar set shares at least ``similarity`` of the members, so it cannot
    miss one more than the rest.
    """
    least, whole = similarity
    n = len(members) + least * len(members) // -whole + 1
    return members[np.argsort(counts[members % np.uint64(COUNTERS)], kind="stable")[:n]]


def bitmap(members: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    bits = np.zeros(words * 64, np.uint8)
    bits[members % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.uint64)


def long_bitmap(members: np.ndarray) -> np.ndarray:
    """A bitmap that grows with the set, so that most of its bits stay empty."""
    return bitmap(members, max(BITMAP_WORDS, 1 << (len(members) // 16).bit_length()))


def folded(bits: bytes, words: int) -> np.ndarray:
    """A longer bitmap as one of ``words`` words."""
    return np.bitwise_or.reduce(np.frombuffer(bits, np.uint64).reshape(-1, words), axis=0)


def maybe_similar(size_a: np.ndarray, size_b: np.ndarray, bits_a: list[bytes], bits_b: list[bytes],
                  similarity: tuple[int, int]) -> np.ndarray:
    """Whether the bitmaps of each pair of sets allow it to be similar."""
    least, whole = similarity
    out = np.zeros(len(size_a), bool)
    words = np.array([min(len(a), len(b)) // 8 for a, b in zip(bits_a, bits_b)], np.int64)
    for n in np.unique(words):
        at = np.flatnonzero(words == n)
        a, b = (np.stack([folded(bits[i], n) for i in at]) for bits in (bits_a, bits_b))
        bound = np.minimum(size_a[at] - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64),
                           size_b[at] - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
        out[at] = bound * (whole + least) >= least * (size_a[at] + size_b[at])
    return out


def tile_links(nodes: np.ndarray, size: np.ndarray, bits: np.ndarray, sets: list[np.ndarray] | None,
               similarity: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that join the nodes of a tile as all their similar pairs would.

    Without ``sets`` a pair counts as similar if its bitmaps allow it.
    """
    least, whole = similarity
    left, links = np.argsort(size, kind="stable"), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            p = reached.pop()
            total = size[p] + size[left]
            bound = np.minimum(size[p] - np.bitwise_count(bits[p] & ~bits[left]).sum(axis=1, dtype=np.int64),
                               size[left] - np.bitwise_count(bits[left] & ~bits[p]).sum(axis=1, dtype=np.int64))
            near = np.flatnonzero(bound * (whole + least) >= least * total)
            if not len(near):
                continue
            if sets is None:
                links += [(int(nodes[p]), int(nodes[i])) for i in left[near]]
                reached += left[near].tolist()
                left = np.delete(left, near)
                continue
            others = [sets[i] for i in left[near]]
            joined = np.concatenate(others)
            place = np.minimum(np.searchsorted(sets[p], joined), size[p] - 1)
            starts = np.concatenate([[0], np.cumsum([len(s) for s in others])[:-1]])
            common = np.add.reduceat((sets[p][place] == joined).astype(np.int64), starts)
            linked = near[common * (whole + least) >= least * total[near]]
            links += [(int(nodes[p]), int(nodes[i])) for i in left[linked]]
            reached += left[linked].tolist()
            left = np.delete(left, linked)
    return links


def document_nodes(docs: DataFrame, text: str, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` without its text, with ``n_shingles`` and ``node`` (null without words)."""
    kept = docs.select(F.col(text), *[F.col(c) for c in docs.columns if c != text])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:]),
                        "n_shingles long, node long"])

    def work(batches):
        for batch in slices(batches, 0, 1 << 20):
            sets = list(shingle_sets(*utf8(batch.column(0)), length))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([node_of(s) if len(s) else None for s in sets], pa.int64())],
                names=[*batch.schema.names[1:], "n_shingles", "node"])

    return kept.mapInArrow(work, schema)


def _distinct_sets(batches, length: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Nodes and sets of a task's texts, copies left out as far as one task sees them."""
    seen: set[int] = set()
    for batch in slices(batches, 0, 1 << 20):
        out = []
        for members in shingle_sets(*utf8(batch.column(0)), length):
            node = node_of(members) if len(members) else None
            if node is not None and node not in seen:
                seen.add(node)
                out.append((node, members))
        if len(seen) > 1_000_000:
            seen.clear()
        yield out


def _shingle_counts(texts: DataFrame, length: int) -> np.ndarray:
    """About how many texts hold a shingle, by its hash modulo ``COUNTERS``."""
    block = 1 << 10

    def work(batches):
        total, waiting, held = np.zeros(COUNTERS, np.int64), [], 0
        for found in _distinct_sets(batches, length):
            waiting += [s % np.uint64(COUNTERS) for _, s in found]
            held += sum(len(s) for _, s in found)
            if held > COUNTERS:
                total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
                waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTERS // block), pa.int64()),
                                              pa.array([t.tobytes() for t in total.astype(np.int32).reshape(-1, block)])],
                                             names=["block", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(block, np.int64)
        for counts in part.counts:
            total += np.frombuffer(counts, np.int32)
        return pd.DataFrame({"block": part.block[:1], "counts": [total.tobytes()]})

    with frugal_steps(texts.sparkSession):
        found = (texts.mapInArrow(work, "block long, counts binary").groupBy("block")
                 .applyInPandas(add, "block long, counts binary").toArrow())
    out = np.zeros((COUNTERS // block, block), np.int64)
    for i, counts in zip(*(c.to_pylist() for c in found.columns)):
        out[i] = np.frombuffer(counts, np.int64)
    return np.minimum(out.ravel(), (1 << 31) - 1).astype(np.int32)


def _shared_shingles(texts: DataFrame, length: int, similarity: tuple[int, int]) -> DataFrame:
    """``key, node, size, n, low``: the rare shingles that different nodes share, with their number and smallest node.

    Copies of a text that several tasks meet are one node here as well.
    Counted each, a few much copied texts would pass for a crowd.
    """
    counts = _shingle_counts(texts, length)
    schema = pa.schema([("node", pa.int64()), ("size", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def work(batches):
        for found in _distinct_sets(batches, length):
            keys = [rare_shingles(s, counts, similarity).view(np.int64) for _, s in found]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([len(s) for _, s in found], pa.int64()),
                                              pa.array(keys, pa.list_(pa.int64()))], schema=schema)

    def several(keys: DataFrame) -> DataFrame:
        return (keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
                .filter("low <> high").drop("high"))

    rare = settled(texts.mapInArrow(work, "node long, size long, keys array<long>"))
    # nearly all rare shingles belong to one node: these go before the join,
    # a share of the shingles at a time, as they would all lie on the disks at once
    every = rare.select(F.explode("keys").alias("key"), "node")
    shared = seen_filter(*[several(every.filter(F.pmod(F.shiftright("key", FILTER_BITS), F.lit(KEY_SHARES)) == share))
                           .select(F.col("key").alias("node")) for share in range(KEY_SHARES)])

    def keep(batches):
        for batch in batches:
            keys = batch.column(2).flatten().to_numpy()
            at = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
            kept = maybe_seen(keys, shared)
            at = pa.array(at[kept])
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), batch.column(0).take(at), batch.column(1).take(at)],
                                             names=["key", "node", "size"])

    keys = settled(rare.mapInArrow(keep, "key long, node long, size long").dropDuplicates(["key", "node"]))
    return settled(keys.join(several(keys), "key"))


def _pairs(shared: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Every two nodes ``a, b`` of nearby size that share a shingle which ``FEW`` have at most."""
    near = (shared.filter(F.col("n") <= FEW).groupBy("key")
            .agg(F.sort_array(F.collect_set(F.struct("size", "node"))).alias("near")).select("near").distinct())
    each = near.select("near", F.posexplode("near").alias("at", "x"))
    both = each.select("x", F.explode(F.slice("near", F.col("at") + 2, FEW)).alias("y"))
    return (both.filter(F.col("x.size") * similarity[1] >= F.col("y.size") * similarity[0])
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def seen_filter(*parts: DataFrame) -> np.ndarray:
    """A bit for each hash of a node in ``parts``: at most 2 ** 20 longs, however many nodes there are.

    The parts are worked out one after the other.
    """
    place = F.col("node").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for nodes in parts:
        with frugal_steps(nodes.sparkSession):
            words = nodes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        out[words["word"].to_numpy()] |= words["bits"].to_numpy()
    # a sparse filter is folded, as it goes out to every task
    while len(out) > 1024 and np.bitwise_count(out).sum() < len(out) / 4:
        out = out[:len(out) // 2] | out[len(out) // 2:]
    return out


def maybe_seen(nodes: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Whether each of ``nodes`` may be among those of a filter; never false for one that is."""
    at = nodes & (64 * len(seen) - 1)
    return ((seen[at >> 6] >> (at & 63)) & 1).astype(bool)


def _tiles(groups: DataFrame, similarity: tuple[int, int], tile: int) -> DataFrame:
    """The tiles (``node, unit``) in which each node of ``groups`` (node, root, size) is compared.

    A group of up to ``tile`` nodes is one tile.  A larger one is cut by size
    band and hash, and every two cuts that may hold a similar pair make a tile.
    """
    ratio = math.log(similarity[1] / similarity[0])
    banded = groups.withColumn("band", F.floor(F.log(F.col("size").cast("double")) / ratio + 1e-9))
    counts = banded.groupBy("root", "band").agg(F.count("*").alias("n"))
    whole = counts.groupBy("root").agg(F.sum("n").alias("all"), F.map_from_entries(
        F.collect_list(F.struct("band", F.ceil(F.col("n") / (tile // 2)).alias("cuts")))).alias("cuts"))
    cut = F.pmod(F.xxhash64("node"), F.element_at("cuts", F.col("band")))
    own = banded.join(whole, "root").withColumn("cut", cut)

    def pairs(shift):
        other = F.coalesce(F.try_element_at("cuts", F.col("band") + shift), F.lit(0))
        return F.when(other > 0, F.transform(F.sequence(F.lit(0).cast("long"), other - 1), lambda x: F.xxhash64(
            "root", *((F.least("cut", x), F.greatest("cut", x)) if shift == 0 else
                      ("cut", x) if shift > 0 else (x, F.col("cut"))),
            F.col("band") + min(shift, 0), F.lit(abs(shift)))))

    many = F.flatten(F.array_compact(F.array(*[pairs(s) for s in (-1, 0, 1)])))
    return own.select("node", F.explode(F.when(F.col("all") <= tile, F.array("root")).otherwise(many)).alias("unit"))


def _sets(texts: DataFrame, length: int, nodes: DataFrame, full: bool) -> DataFrame:
    """``node, size`` and the bitmap, or the ``full`` set, of the texts whose node may be in ``nodes``."""
    wanted = seen_filter(nodes)
    schema = pa.schema([("node", pa.int64()), ("size", pa.int64()), ("members", pa.binary())])

    def work(batches):
        for found in _distinct_sets(batches, length):
            found = [f for f, bit in zip(found, maybe_seen(np.array([n for n, _ in found], np.int64), wanted)) if bit]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([len(s) for _, s in found], pa.int64()),
                                              pa.array([(s if full else long_bitmap(s)).tobytes() for _, s in found], pa.binary())],
                                             schema=schema)

    return texts.mapInArrow(work, "node long, size long, members binary")


def _links(texts: DataFrame, length: int, similarity: tuple[int, int], tile: int) -> DataFrame:
    """Verified links between nodes that join all similar pairs."""
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("node").sort_values("node")
        sets = [np.frombuffer(m, np.uint64) for m in part.members]
        links = tile_links(part.node.to_numpy(), part["size"].to_numpy(), np.stack([bitmap(s) for s in sets]), sets, similarity)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def compare_bits(part: pd.DataFrame) -> pd.DataFrame:
        links = tile_links(part.node.to_numpy(), part["size"].to_numpy(),
                           np.stack([folded(m, BITMAP_WORDS) for m in part.members]), None, similarity)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def compare_pairs(batches):
        for batch in batches:
            a, b, size_a, size_b, bits_a, bits_b = batch.columns
            near = maybe_similar(size_a.to_numpy(), size_b.to_numpy(), bits_a.to_pylist(), bits_b.to_pylist(), similarity)
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(near))

    shared = _shared_shingles(texts, length, similarity)
    bits = settled(_sets(texts, length, shared, False).dropDuplicates(["node"]))
    ends = [bits.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("members").alias(f"bits_{x}")) for x in "ab"]
    pairs = (_pairs(shared, similarity).join(ends[0], "a").join(ends[1], "b")
             .select("a", "b", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(compare_pairs, "a long, b long"))
    groups = settled(components(shared.filter((F.col("n") > FEW) & (F.col("node") != F.col("low")))
                                .select(F.col("node").alias("a"), F.col("low").alias("b"))))
    grouped = settled(bits.join(groups, "node"))
    loose = pairs.unionByName(grouped.join(_tiles(grouped.select("node", "root", "size"), similarity, 2 * tile), "node")
                              .groupBy("unit").applyInPandas(compare_bits, "a long, b long"))
    groups = settled(components(loose).join(bits.select("node", "size"), "node"))
    return (_sets(texts, length, groups, True).join(_tiles(groups, similarity, tile), "node")
            .groupBy("unit").applyInPandas(compare, "a long, b long"))


def drop_similar(docs: DataFrame, text: str = "text", length: int = LENGTH,
                 similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """The first row of each group of similar texts, with all its columns.

    Rows without words stay.  Rows are told apart by a number of their own, so
    null and repeated ids do no harm.  ``docs`` is read once, into a numbered
    copy under the checkpoint folder: a second scan may be split differently
    and would number the rows anew.
    """
    row = unused_name(docs, "row")
    numbered = numbered_copy(docs, row)
    groups = similar_groups(numbered, row, text, length, similarity)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(row))
    return numbered.join(first, row, "left_semi").select(*docs.columns)


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   similarity: tuple[int, int] = SIMILARITY, tile: int = TILE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``similarity`` (a ratio of whole numbers).  ``component_id`` is
    the smallest id reachable over links, null ids aside.  A document without
    words, or null, has no shingles and stays alone.  Repeated rows are copies
    of each other.  Other columns of ``docs`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))
    rows = settled(document_nodes(texts, "text", length))
    roots = components(_links(texts.select("text"), length, similarity, tile))
    lowest = (rows.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("low"))
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = lowest.join(lowest.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
