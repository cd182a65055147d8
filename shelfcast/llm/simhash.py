"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint has 64 bits, each the majority vote of that bit over
the hashes of its word shingles, so similar texts get fingerprints that differ
in few bits.  The index finds all fingerprints within a few bits of each other:

* An upper node stands for the fingerprints that share a masked bit pattern.
  The masks cut the bits into one block more than bits may differ, so any two
  fingerprints to be linked meet in at least one node.
* A node with many fingerprints is cut again by blocks of its open bits.  After
  a few cuts so few bits are open that a node is small by construction, however
  many near copies the corpus holds.
* Within a node fingerprints are sorted by their rank in the Gray code.
  Neighbours then share most bits; runs of them form groups, and runs of groups
  form larger ones, each known by the bits that its members share.  Two groups
  whose shared bits already differ too often are dropped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import as_rows, stored
from shelfcast.llm.components import components
from shelfcast.session import ship_package

BITS = 64
#: Members of a group in the index.
GROUP = 16
#: A node with more fingerprints is cut again, unless it has so few open bits that it can't hold many more.
NODE_SIZE, OPEN_BITS = 2048, 14
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text, unsigned; 0 for a text without words.

    A-Z are lower-cased.  Texts shorter than a shingle count as one.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed)
                          for s in zip(*(words[i:] for i in range(size)))), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 8192):
        part = hashes[i:i + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a (signed) long."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _gray_rank(code: Column) -> Column:
    """Place of a code in the Gray sequence, as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _cut(mask: int, blocks: int) -> list[int]:
    """The mask widened by each of so many blocks of the bits it leaves open."""
    open_bits = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in part.tolist()) for part in np.array_split(open_bits, blocks)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _members(index: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each index its group's members, flat, and which entry of ``index`` each belongs to."""
    sizes = ends[index] - starts[index]
    owner = np.repeat(np.arange(len(index)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[index][owner], owner


def close_pairs(node: np.ndarray, codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the codes of one node that differ in at most ``distance`` bits.

    ``node`` numbers the nodes in order; codes are unsigned and in Gray order
    within a node.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), None, None)]
    owner, same, union = node, codes, codes
    while True:
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        starts = np.flatnonzero(place % GROUP == 0)
        same, union = np.bitwise_and.reduceat(same, starts), np.bitwise_or.reduceat(union, starts)
        levels.append((same, ~(same ^ union), starts, np.r_[starts[1:], len(owner)]))
        owner = owner[starts]
        if len(starts) == len(first):
            break

    def below(level: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        _, _, starts, ends = levels[level]
        pattern, mask = levels[level - 1][:2]
        for i in range(0, len(left), 4096):
            a, of = _members(left[i:i + 4096], starts, ends)
            b, row = _members(right[i:i + 4096][of], starts, ends)
            a = a[row]
            # Two members of one group meet once; a group above the codes also meets itself.
            ordered = a < b if level == 1 else a <= b
            a, b = a[ordered], b[ordered]
            near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= distance
            if level == 1:
                yield a[near], b[near]
            else:
                yield from below(level - 1, a[near], b[near])

    top = np.arange(len(owner))
    yield from below(len(levels) - 1, top, top)


def _stars(node: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same codes as all close pairs do, one per code at most."""
    root = np.arange(len(codes))
    for a, b in close_pairs(node, codes, distance):
        while True:
            x, y = root[a], root[b]
            if (x == y).all():
                break
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return codes[linked], codes[root[linked]]


def _match(distance: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link the codes of each node; rows come sorted by node and Gray rank."""
        rest = np.empty((3, 0), np.int64)

        def linked(part: np.ndarray) -> pa.RecordBatch:
            new = (part[:2, 1:] != part[:2, :-1]).any(axis=0)
            a, b = _stars(np.cumsum(np.r_[False, new]), part[2].view(np.uint64), distance)
            return pa.record_batch([a.view(np.int64), b.view(np.int64)], schema=schema)

        for batch in batches:
            rest = np.hstack([rest, np.stack([batch.column(i).to_numpy(zero_copy_only=False)
                                              for i in range(3)])])
            ends = np.flatnonzero((rest[:2, 1:] != rest[:2, :-1]).any(axis=0))
            if len(ends):
                yield linked(np.ascontiguousarray(rest[:, :ends[-1] + 1]))
                rest = rest[:, ends[-1] + 1:]
        if rest.shape[1]:
            yield linked(np.ascontiguousarray(rest))

    return match


def close_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``code`` values within ``distance`` bits of each other.

    Every pair of close codes is connected by links, though not every pair has
    a link of its own.
    """
    ship_package(codes.sparkSession)
    node = ["mask", "pattern"]
    masks, links, here = [0], [], codes.select("code", F.lit(0).cast("bigint").alias("mask"))
    while masks:
        cuts = {m: _cut(m, distance + 1) for m in masks}
        wider = F.create_map(*[x for m, c in cuts.items() for x in (
            F.lit(_signed(m)).cast("bigint"), F.array(*[F.lit(_signed(w)).cast("bigint") for w in c]))])
        here = (here.select("code", F.explode(wider[F.col("mask")]).alias("mask"))
                .withColumn("pattern", F.col("code").bitwiseAND(F.col("mask"))))
        shared = here.groupBy(*node).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        here = stored(here.join(shared, node), "nodes")
        masks = [w for c in cuts.values() for w in c if BITS - w.bit_count() > OPEN_BITS]
        small = ~F.col("mask").isin([_signed(m) for m in masks]) | (F.col("size") <= NODE_SIZE)
        links.append(here.filter(small).select(*node, "code").repartition(*node)
                     .sortWithinPartitions(*node, _gray_rank(F.col("code")))
                     .mapInArrow(_match(distance), "a bigint, b bigint"))
        here = here.filter(~small)
        if here.isEmpty():
            break
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def near_duplicates(docs: DataFrame, shingle: int, distance: int, doc_id: str = "doc_id", text: str = "text",
                    keep_columns: list[str] | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns each row as ``doc`` with its ``fingerprint`` (a signed long), its
    ``component_id`` (the smallest id in its group) and ``first``, true for one
    row of each group.  Null, blank and wordless texts have fingerprint 0 and
    are linked like any other.  Null ids come last, so ``component_id`` is null
    only where a whole group has none; repeated rows fall in one group.
    ``keep_columns`` limits what ``doc`` carries to the result.
    """
    ship_package(docs.sparkSession)
    rows = as_rows(docs).withColumn("fingerprint", fingerprints(F.col("doc")[text], shingle))
    rows = rows.withColumn("_id", F.col("doc")[doc_id])
    if keep_columns is not None:
        rows = rows.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    rows = stored(rows, "fingerprints", row_id="_row")
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row")))
    codes = stored(rows.groupBy(F.col("fingerprint").alias("code")).agg(first.alias("first")), "codes")
    roots = components(close_links(codes, distance))
    rooted = (codes.join(roots, F.col("code") == F.col("node"), "left")
              .select("code", "first", F.coalesce("root", "code").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("code", "root").join(groups, "root").select(
        F.col("code").alias("fingerprint"), F.col("first.id").alias("component_id"), F.col("first.row").alias("_first"))
    return (rows.join(named, "fingerprint")
            .select("doc", "fingerprint", "component_id", (F.col("_row") == F.col("_first")).alias("first")))
