"""Texts whose sets of word n-grams overlap by a given Jaccard similarity.

Two sets can only be that similar if they share one of their first n-grams, whatever the
common order of all n-grams.  An inverted index of those first n-grams therefore finds
every pair; the order puts common n-grams last, so index lists stay short.  Relations
between sets save most of the work that is left:

* **Skipping within lists.** A list is cut into blocks by set size, and each entry knows its
  place in its set.  What follows that place bounds the overlap, so a set looks only at
  blocks, and in them at places, that can still reach the similarity.
* **Skipping by known answers.** Every set in a block is first compared with one of them,
  the hub, which has the fewest rare n-grams and so lies in the middle of its near copies.
  Sets that the hub answers for are in its group at once.  For any two others, their
  overlaps with the hub bound their own: many pairs are settled from these answers.  Small
  bitmaps of the sets rule out most of the others, and only the rest are compared in full.

Near copies meet at the hub, so a group of any size needs about one comparison for each
member, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfcast.llm.bitmaps import key_map, on_map
from shelfcast.llm.common import as_rows, stored
from shelfcast.llm.components import components
from shelfcast.llm.windows import window_hashes, word_hashes
from shelfcast.session import ship_package

#: N-grams in at least so many texts come later in the common order, the most frequent last.
LEVELS = (16, 128, 1024, 8192, 65536)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, in order; A-Z are lower-cased.

    A text with fewer words is one run; one without words has none.
    """
    words = (text or b"").translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = np.sort(window_hashes(hashes, min(size, max(len(hashes), 1))))
    return found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _bits(shingles: np.ndarray) -> bytes:
    """Whether each cell of a hash table holds an odd number of the members; a cell a member or more.

    Every cell in which two sets differ stands for a member that only one of them has.
    """
    cells = max(64, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _apart(a: bytes, b: bytes) -> int:
    """At least so many members are in only one of two sets, by their bits."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column(0).cast(pa.binary()).to_pylist()


def _frequent(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """N-grams that several texts here share; one met once cannot be very frequent."""
        for batch in batches:
            sets = [shingle_set(t, size) for t in _texts(batch)]
            keys, n = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.record_batch([keys[n > 1].view(np.int64), n[n > 1]], names=["key", "n"])

    return count


def _described(size: int, percent: int, levels):
    @F.arrow_udf("struct<set: bigint, size: bigint, first: array<bigint>, bits: binary>")
    def describe(texts: pa.Array) -> pa.Array:
        """Identity, size and bits of each text's set, and its first n-grams in the common order."""
        ids, sizes, first, bits = [], [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            found = shingle_set(text, size)
            n = len(found)
            level = np.sum([on_map(m, found) for m in levels.value], axis=0, dtype=np.uint8)
            ids.append(_set_id(found) if n else None)
            sizes.append(n)
            most = n - -(-percent * n // 100) + 1 if n else 0
            first.append(found[np.argsort(level, kind="stable")[:most]].view(np.int64))
            bits.append(_bits(found))
        ids = pa.array([None if i is None else i - (1 << 64) if i >> 63 else i for i in ids], pa.int64())
        return pa.StructArray.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(first, pa.list_(pa.int64())),
                                           pa.array(bits, pa.binary())], ["set", "size", "first", "bits"])

    return describe


def _entries(shared):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index entries of the n-grams that several sets have among their first."""
        for batch in batches:
            first = batch.column("first")
            length = np.diff(first.offsets.to_numpy())
            row = np.repeat(np.arange(len(length)), length)
            place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            keys = first.flatten().to_numpy()
            keep = on_map(shared.value, keys.view(np.uint64))
            yield pa.record_batch([keys[keep], *(batch.column(c).to_numpy()[row[keep]] for c in ("set", "size")),
                                   place[keep]], names=["key", "set", "size", "place"])

    return entries


def _members(size: int, needed):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The needed sets in full, each once in a batch."""
        for batch in batches:
            found = {}
            for text in _texts(batch):
                shingles = shingle_set(text, size)
                found.setdefault(_set_id(shingles), shingles)
            ids = np.fromiter(found, np.uint64, len(found))
            keep = np.flatnonzero(on_map(needed.value, ids))
            sets = list(found.values())
            yield pa.record_batch([ids[keep].view(np.int64), pa.array([sets[i].view(np.int64) for i in keep],
                                                                     pa.list_(pa.int64()))], names=["set", "shingles"])

    return members


@F.arrow_udf(LongType())
def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many members two ordered sets share."""
    def common(x: np.ndarray, y: np.ndarray) -> int:
        return len(np.intersect1d(x, y, assume_unique=True))

    return pa.array([common(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b, strict=True)], pa.int64())


def _similar(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether sets with so many members in all, counted apart, are similar enough at this overlap."""
    return (100 + percent) * overlap >= percent * sizes


@F.arrow_udf(LongType())
def _differences(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(_apart, a.to_pylist(), b.to_pylist()), pa.int64())


def _compared(texts: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b, sizes, overlap`` of those pairs of sets whose bits leave them a chance to be similar."""
    known = sets.select("set", "size", "bits")
    pairs = (pairs.join(known.toDF("a", "m", "x"), "a").join(known.toDF("b", "n", "y"), "b")
             .select("a", "b", (F.col("m") + F.col("n")).alias("sizes"), _differences("x", "y").alias("apart")))
    pairs = stored(pairs.filter(_similar(F.col("sizes") - F.col("apart"), 2 * F.col("sizes"), percent)), "near-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    needed = texts.sparkSession.sparkContext.broadcast(key_map(ids))
    whole = stored(texts.mapInArrow(_members(size, needed), "set bigint, shingles array<bigint>")
                   .groupBy("set").agg(F.first("shingles").alias("shingles")), "sets")
    return (pairs.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
            .select("a", "b", "sizes", _overlap("x", "y").alias("overlap")))


def similar_sets(texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the same sets as all pairs of similar sets do.

    ``sets`` holds each distinct ``set`` with its ``size``, ``bits`` and ``first`` n-grams.
    """
    share = texts.sparkSession.sparkContext.broadcast
    shared = (sets.select(F.explode("first").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("key"))
    shared = share(key_map(shared))
    entries = stored(sets.mapInArrow(_entries(shared), "key bigint, set bigint, size bigint, place bigint"), "entries")
    # Similar sets are at most one block apart; a little more room than needed makes up for rounding.
    block = F.floor(F.log("size") / log(100 / (percent - 1)))
    left = F.col("size") - F.col("place")
    # The smaller set of a pair has its first common n-gram early.
    hubs = (entries.filter(_similar(left, 2 * F.col("size"), percent)).groupBy("key", block.alias("block"))
            .agg(F.min(F.struct("place", F.col("set").alias("hub"), F.col("size").alias("hub_size"))).alias("h"))
            .select("key", "block", "h.*").withColumnRenamed("place", "hub_place"))
    seen = entries.withColumn("block", F.explode(F.array(block, block - 1))).join(hubs, ["key", "block"])
    seen = stored(seen, "blocks")
    near = _similar(F.least(left, F.col("hub_size") - F.col("hub_place")), F.col("size") + F.col("hub_size"), percent)
    pairs = stored(seen.filter((F.col("set") != F.col("hub")) & near)
                   .select(F.col("set").alias("a"), F.col("hub").alias("b")).distinct(), "hub-pairs")
    answers = stored(_compared(texts, sets, pairs, size, percent), "answers")
    links = answers.filter(_similar(F.col("overlap"), F.col("sizes"), percent)).select("a", "b")

    # What is left are pairs from different groups, of which at least one is not in the hub's.
    roots = components(links)
    of_set = roots.withColumnsRenamed({"node": "set", "root": "group"})
    of_hub = roots.withColumnsRenamed({"node": "hub", "root": "hub_group"})
    known = answers.select(F.col("a").alias("set"), F.col("b").alias("hub"), "overlap")
    seen = seen.join(of_set, "set", "left").join(of_hub, "hub", "left").join(known, ["set", "hub"], "left")
    seen = stored(seen.select("key", "block", "set", "size", left.alias("left"), "hub", "hub_size", "overlap",
                              F.coalesce("group", "set").alias("group"),
                              F.coalesce("hub_group", "hub").alias("hub_group")), "seen")
    other = seen.select("key", "block", *[
        F.col(c).alias(f"other_{c}") for c in ("set", "size", "left", "group", "overlap")])
    both = F.col("size") + F.col("other_size")
    apart = (seen.filter((F.col("group") != F.col("hub_group")) & (F.col("set") != F.col("hub")))
             .join(other, ["key", "block"])
             .filter((F.col("group") != F.col("other_group")) & (F.col("other_set") != F.col("hub"))
                     & _similar(F.least("left", "other_left"), both, percent)
                     & _similar(F.least("size", "other_size"), both, percent)))
    at_most = F.least("overlap", "other_overlap") + F.least(F.col("size") - F.col("overlap"),
                                                            F.col("other_size") - F.col("other_overlap"))
    at_least = F.col("overlap") + F.col("other_overlap") - F.col("hub_size")
    possible, sure = _similar(at_most, both, percent), _similar(at_least, both, percent)
    pairs = (apart.select(F.least("set", "other_set").alias("a"), F.greatest("set", "other_set").alias("b"),
                          F.coalesce(possible, F.lit(True)).alias("possible"),
                          F.coalesce(sure, F.lit(False)).alias("sure"))
             .groupBy("a", "b").agg(F.bool_and("possible").alias("possible"), F.bool_or("sure").alias("sure"))
             .filter("possible"))
    pairs = stored(pairs, "other-pairs")
    links = links.union(pairs.filter("sure").select("a", "b"))
    open_pairs = pairs.filter("NOT sure")
    if open_pairs.isEmpty():
        return links
    compared = _compared(texts, sets, open_pairs.select("a", "b"), size, percent)
    return links.union(compared.filter(_similar(F.col("overlap"), F.col("sizes"), percent)).select("a", "b"))


def similar_documents(docs: DataFrame, shingle: int, percent: int, doc_id: str = "doc_id", text: str = "text",
                      keep_columns: list[str] | None = None) -> DataFrame:
    """Group documents linked by sets of ``shingle`` words that are ``percent`` similar or more.

    The similarity is Jaccard's: shared members by all members.  A-Z are lower-cased; a text
    with fewer words than a shingle is one shingle.  Returns each row as ``doc`` with
    ``n_shingles``, the size of its set, and ``component_id``, the smallest id in its group.
    Null, blank and wordless texts have no shingles and no links.  Null ids come last, so
    ``component_id`` is null only where a whole group has none; repeated rows fall in one
    group.  Shingles and sets are told apart by 64-bit hashes.  ``keep_columns`` limits
    what ``doc`` carries to the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(text))
    frequent = stored(texts.mapInArrow(_frequent(shingle), "key bigint, n bigint").groupBy("key")
                      .agg(F.sum("n").alias("n")).filter(F.col("n") >= LEVELS[0]), "frequent-shingles")
    levels = spark.sparkContext.broadcast([key_map(frequent.filter(F.col("n") >= n), 25) for n in LEVELS])
    rows = as_rows(docs).withColumn("_s", _described(shingle, percent, levels)(F.col("doc")[text]))
    rows = rows.withColumn("_id", F.col("doc")[doc_id])
    if keep_columns is not None:
        rows = rows.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    rows = stored(rows.select("doc", "_id", "_s.*"), "described")
    least = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"))).alias("least")
    sets = stored(rows.filter(F.col("set").isNotNull()).groupBy("set")
                  .agg(*[F.first(c).alias(c) for c in ("size", "first", "bits")], least), "distinct-sets")
    roots = components(similar_sets(texts, sets, shingle, percent)).withColumnRenamed("node", "set")
    rooted = (sets.select("set", "least").join(roots, "set", "left")
              .select("set", "least", F.coalesce("root", "set").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("least").alias("least"))
    named = rooted.select("set", "root").join(groups, "root").select("set", "least")
    return (rows.join(named, "set", "left")
            .select("doc", F.col("size").alias("n_shingles"),
                    F.when(F.col("set").isNull(), F.col("_id")).otherwise(F.col("least.id")).alias("component_id")))
