"""Order MinHash fingerprints: signatures that react to the order of words, not only to their set.

A text's k-mers are runs of ``K`` space-separated words; the last ones are
shorter.  Words too long for one, as in scripts without spaces, are taken by
characters.  K-mers are numbered by occurrence, so a repeated one counts each time.  Every occurrence gets one hash, whose top bits
choose one of ``SLOTS`` slots.  Each slot ranks all k-mers: first those that chose
it, then the others by a hash of their own for that slot, which only short texts
need.  A slot keeps the ``KEEP`` first ones, puts them back into text order and
hashes that tuple.  Two texts agree in a slot only if the same k-mers were
smallest and stand in the same order, which falls with edit distance.

Everything is a column expression, so it runs inside the JVM.  Each step is a
column of its own that the next one reads more than once, which keeps the
optimiser from inlining it into a lambda that runs per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pitchside.llm.order import successors

K = 3
KEEP = 2
SLOTS = 64
PLACE_BITS = 28          # a k-mer's place in the text, kept beside its hash in one long
LONG_WORD = 16           # characters, above which a word is taken by characters
CANDIDATES = 8           # about how many k-mers a slot without enough of its own puts in order
LOWEST = -(1 << 63)


def _kmer(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _place(x: Column) -> Column:
    return x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _slot(x: Column) -> Column:
    return F.shiftright(x, 64 - (SLOTS.bit_length() - 1))


def add_signature(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: one long per slot (slot number above 26 bits of tuple hash), in slot order.

    Null counts as the empty text, which has one k-mer: the empty word.
    Equal texts get equal signatures.
    """
    w, s, o, t, u, b, c = (f"_{name}_{x}" for x in ("words", "sorted", "numbered", "least", "full", "bound", "open"))
    words, kmers, numbered, least, full, bound, unfilled = map(F.col, (w, s, o, t, u, b, c))

    def packed(word, i):
        following = [F.get(words, i + j) for j in range(1, K)]
        return F.shiftleft(F.xxhash64(word, *following), PLACE_BITS) + i

    def number_repeat(x, i):
        # equal k-mers stand side by side: count those before x by halving steps
        steps = F.transform(F.sequence(F.floor(F.log2(F.size(kmers))).cast("int"), F.lit(0), F.lit(-1)),
                            lambda e: F.call_function("shiftleft", F.lit(1), e))
        earlier = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
            _kmer(F.get(kmers, i - n - step)) == _kmer(x), n + step).otherwise(n))
        again = F.shiftleft(F.xxhash64(_kmer(x), earlier), PLACE_BITS) + _place(x)
        return F.when(_kmer(F.get(kmers, i - 1)) == _kmer(x), again).otherwise(x)

    def tuple_hash(slot, members):
        in_order = F.sort_array(F.transform(members, lambda y: F.struct(_place(y).alias("at"), _kmer(y).alias("kmer"))))
        value = F.xxhash64(F.transform(in_order, lambda y: y["kmer"])).bitwiseAND(F.lit((1 << 26) - 1))
        return F.pmod(slot, F.lit(SLOTS)) * (1 << 26) + value

    def full_slot(x, i):
        # the first of a slot's KEEP members speaks for it
        starts = ~_slot(F.get(least, i - 1)).eqNullSafe(_slot(x)) & _slot(F.get(least, i + KEEP - 1)).eqNullSafe(_slot(x))
        return F.when(starts, tuple_hash(_slot(x), F.slice(least, i + 1, KEEP)))

    def candidates(slot):
        return F.filter(numbered, lambda x: (F.xxhash64(_kmer(x), slot) < bound) | (_slot(x) == slot))

    def filled_slot(slot, low):
        # the first KEEP are among the candidates; where chance left too few of these, all k-mers are ranked
        ranked = F.sort_array(F.transform(F.when(F.size(low) >= KEEP, low).otherwise(numbered), lambda x: F.struct(
            (_slot(x) != slot).alias("other"),
            F.when(_slot(x) == slot, _kmer(x)).otherwise(F.xxhash64(_kmer(x), slot)).alias("rank"), x.alias("x"))))
        return tuple_hash(slot, F.transform(F.slice(ranked, 1, KEEP), lambda y: y["x"]))

    # hashes spread evenly over all longs: CANDIDATES of a text lie below its bound, or half of a short text
    n = F.size(numbered)
    low_hash = F.when(n > 2 * CANDIDATES, F.lit(LOWEST) + F.floor(F.lit(1 << 62) / n) * (4 * CANDIDATES)).otherwise(F.lit(0))
    every = F.sequence(F.lit(-SLOTS // 2).cast("long"), F.lit(SLOTS // 2 - 1).cast("long"))
    lacking = F.array_except(every, F.transform(full, lambda y: _slot(F.shiftleft(y, 32))))
    value = F.coalesce(F.col(text), F.lit(""))
    pieces = F.flatten(F.transform(F.split(value, " "), lambda word: F.when(
        F.length(word) > LONG_WORD, F.split(word, "")).otherwise(F.array(word))))
    return (df.withColumn(w, pieces)
            .withColumn(s, F.sort_array(F.transform(words, packed)))
            .withColumn(o, F.sort_array(F.transform(kmers, number_repeat)))
            .withColumn(t, F.filter(numbered, lambda x, i: ~_slot(F.get(numbered, i - KEEP)).eqNullSafe(_slot(x))))
            .withColumn(u, F.array_compact(F.transform(least, full_slot)))
            .withColumn(b, low_hash)
            .withColumn(c, F.transform(lacking, lambda v: F.struct(v.alias("slot"), candidates(v).alias("low"))))
            .withColumn(name, F.sort_array(F.concat(full, F.transform(unfilled, lambda y: filled_slot(y["slot"], y["low"])))))
            .drop(w, s, o, t, u, b, c))


def fingerprint(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits per slot."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the slots used by either signature in which both hold the same tuple (0 to 1)."""
    slots = [F.transform(x, lambda y: F.shiftright(y, 26)) for x in (a, b)]
    either = F.size(a) + F.size(b) - F.size(F.array_intersect(*slots))
    return F.size(F.array_intersect(a, b)) / either


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited form of it, and say how alike they are.

    The edited form keeps the first half and takes its second half from the
    start of the next document in descending id order (the first follows the
    last).  Rows with a null id come last in that order.  Where several rows
    share an id, the next document is the next *other* id, and the smallest
    of its texts by hash is the one spliced in.  Returns one row per input
    row: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Other columns of ``docs`` are not read.
    """
    own = (docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LOWEST)).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text")))
    order = successors(own.groupBy("key").agg(F.max(F.length("text")).alias("longest")), "key", "next_key")
    # each text is fingerprinted once, before the shuffle that both sides below read
    signed = add_signature(own, "text", "signature").repartition("key")
    wanted = order.select(F.col("next_key").alias("key"), F.col("key").alias("before"), "longest")
    follower = (signed.join(wanted, "key")
                .select("before", F.struct(F.xxhash64("text").alias("rank"),
                                           F.expr("left(text, cast(longest / 2 as int))").alias("start"),
                                           F.col("signature").alias("next_signature")).alias("next"))
                .groupBy("before").agg(F.min("next").alias("next")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = signed.join(follower, signed["key"] == follower["before"]).select(
        "key", "signature", n.cast("long").alias("n_chars"), F.col("next.next_signature").alias("next_signature"),
        F.concat(F.left(F.col("text"), n - half), F.left(F.col("next.start"), half)).alias("edited"))
    edited = add_signature(edited, "edited", "edited_signature")
    return edited.select(
        F.nullif(F.col("key"), F.lit(LOWEST)).alias("doc_id"), "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint(F.col("signature")).alias("fingerprint"),
        fingerprint(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))
