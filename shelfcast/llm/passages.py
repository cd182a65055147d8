"""Removing passages that occur more than once in a corpus.

Every run of ``size`` words that also starts anywhere else is removed.  Grouping
all runs of all texts would move several times the corpus, so a count-min sketch
comes first:

1. Each text's runs ("windows") are counted by their anchors, which are far
   fewer.  Partition counts merge into the sketch, whose cells can only count too
   much, never too little.
2. A second pass over the texts gives the hashes of just those windows whose
   anchor is estimated to occur twice or more.  They are grouped exactly.
3. A last pass finds the places of the repeated windows.  A bitmap of them keeps
   most others from being moved; a join settles the rest.

The sketch grows with the corpus up to a fixed size.  Beyond that its estimates
get worse and more windows are grouped, but none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bitmaps import key_map, on_map
from shelfcast.llm.common import as_rows, stored
from shelfcast.llm.windows import FACTOR, anchors, window_hashes, word_hashes
from shelfcast.session import ship_package

#: A window that takes up more than one in so many of all repeated ones is dealt over the tasks.
MOST_HOT = 4096
#: Sketch rows, as odd factors that spread an anchor over the cells of a row.
ROWS = (1, int(FACTOR))


def _cells(anchor: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each anchor in every row of the sketch."""
    return np.concatenate([((anchor * np.uint64(f)) >> np.uint64(64 - bits)) + np.uint64(i << bits)
                           for i, f in enumerate(ROWS)]).astype(np.int64)


def _count_anchors(size: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(word_hashes(t.as_py()), size)[0] for t in batch.column(0)]
            if found:
                cells, n = np.unique(_cells(np.concatenate(found), bits), return_counts=True)
                yield pa.record_batch([cells, n], names=["cell", "n"])

    return count


def repeated_cells(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """The merged sketch, reduced to a bit per cell: set if it counts two or more."""
    cell = F.col("cell") + 1  # the bitmap functions count from 1
    maps = (texts.mapInArrow(_count_anchors(size, bits), "cell bigint, n bigint")
            .groupBy("cell").agg(F.sum("n").alias("n")).filter("n > 1")
            .groupBy(F.bitmap_bucket_number(cell).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")))
    sketch = np.zeros(max(len(ROWS) << bits >> 3, 4096), np.uint8)
    for row in maps.collect():
        at = (row["bucket"] - 1) * 4096
        sketch[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)[:len(sketch) - at]
    return sketch


def _suspected(size: int, bits: int, sketch,
               repeated=None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows whose anchor counts two or more in all rows of the sketch, and that ``repeated`` may hold."""
        counted = sketch.value
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes = word_hashes(text.as_py())
                anchor, first = anchors(hashes, size)
                cells = _cells(anchor, bits).reshape(len(ROWS), -1)
                twice = ((counted[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=0)
                if twice.any():
                    n = len(hashes) - size + 1
                    start = np.flatnonzero(np.repeat(twice, np.diff(np.r_[first, n])))
                    found = window_hashes(hashes, size)[start]
                    if repeated is not None:
                        marked = on_map(repeated.value, found)
                        found, start = found[marked], start[marked]
                    yield pa.record_batch([found.view(np.int64), np.full(len(start), key), start.astype(np.int32)],
                                          names=["window", "key", "start"])

    return windows


def _without(size: int):
    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        """Remove the words that the windows starting at ``starts`` cover."""
        n_words, n_removed, kept = [], [], []
        for text, start in zip(texts, starts, strict=True):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            covered = np.zeros(len(words) + 1, np.int64)
            if start.is_valid:
                at = start.values.to_numpy(zero_copy_only=False)
                covered[at] += 1
                np.subtract.at(covered, at + size, 1)
            gone = np.cumsum(covered[:-1]) > 0
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode("utf-8"))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                           pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    return cut


def remove_repeats(docs: DataFrame, size: int, doc_id: str = "doc_id", text: str = "text",
                   max_sketch_bits: int = 30, keep_columns: list[str] | None = None) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts anywhere else.

    Returns each row as ``doc`` with ``n_words``, ``n_removed`` and ``kept``, the
    words left, joined by one space.  Windows of one text count like those of
    others, and all are judged on the texts as given.  Repeated rows repeat each
    other's windows; null texts have no words; null ids do no harm.  Windows are
    compared by 64-bit hashes.  The sketch takes at most ``2 ** max_sketch_bits``
    cells in each row, a bit each once it is merged; the bitmap of repeated windows is
    half its size.  ``keep_columns`` limits what
    ``doc`` carries to the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = as_rows(docs).withColumns({"_text": F.col("doc")[text],
                                      "_key": F.xxhash64(F.col("doc")[doc_id], F.col("doc")[text])})
    if keep_columns is not None:
        rows = rows.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    # A text has about an anchor for every 70 bytes; a cell for every 16 keeps most of them apart.
    n_bytes = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    bits = min(max((n_bytes // 16).bit_length(), 12), max_sketch_bits)
    sketch = spark.sparkContext.broadcast(repeated_cells(rows.select("_text"), size, bits))
    texts, columns = rows.select("_key", "_text"), "window bigint, key bigint, start int"
    counts = stored(texts.mapInArrow(_suspected(size, bits, sketch), columns)
                    .groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "repeated-windows")
    repeated = spark.sparkContext.broadcast(key_map(counts.select(F.col("window").alias("key")), max(bits, 15)))
    total = counts.agg(F.sum("n")).first()[0] or 0
    # There can't be more than MOST_HOT of these.  They are known to repeat, so they need no partner in the join
    # and are spread by their text instead.
    hot = counts.filter(F.col("n") * MOST_HOT > total).select("window", F.lit(True).alias("hot"))
    windows = (texts.mapInArrow(_suspected(size, bits, sketch, repeated), columns)
               .join(F.broadcast(hot), "window", "left")
               .withColumn("window", F.when(F.col("hot"), F.col("key")).otherwise(F.col("window"))))
    covered = (windows.join(counts.select("window", F.lit(True).alias("found")), "window", "left")
               .filter("hot OR found").groupBy(F.col("key").alias("_key")).agg(F.collect_set("start").alias("_starts")))
    return (rows.join(covered, "_key", "left").withColumn("_cut", _without(size)("_text", "_starts"))
            .select("doc", "_cut.*"))
