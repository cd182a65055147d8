"""Packing documents into training sequences of fixed length.

Documents are turned into token ids; only those longer than a sequence are cut.
The pieces are then packed best fit first: each task packs its share of the
pieces, largest first, always into the fullest sequence that still has room.
Nearly full sequences are done.  The others are handed on as if they were pieces
themselves, to fewer tasks each round, and packed best fit again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import as_rows, stored
from shelfcast.llm.tokens import word_tokenizer
from shelfcast.session import ship_package

#: Pieces that one task packs at once, and how many tasks' rests meet in the next round.
PER_TASK, FAN_IN = 100_000, 8
#: A sequence this full is not packed further.
NEARLY_FULL = 0.98

PIECE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def pieces(text: Column, tokenizer_path: str, length: int, end_id: int = 0) -> Column:
    """Per text its pieces: ``start``, ``length`` and the CRC-32 of their ids.

    ``end_id`` follows the last token, so a null or empty text has one token.
    """
    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        encode = word_tokenizer(tokenizer_path).encode
        end = np.array([end_id], "<u4").tobytes()
        found = []
        for text in texts:
            ids = encode(text.as_py()) + end
            found.append([{"start": i // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                          for i in range(0, len(ids), 4 * length) for part in [ids[i:i + 4 * length]]])
        return pa.array(found, pa.list_(PIECE))

    return of(text)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; bins are named by the item that opened them.

    Items go largest first into the fullest bin with enough room.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            into = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, i
        bins[i], offsets[i] = into, capacity - room
        if room > size:
            open_bins[room - size].append(into)
            rooms |= 1 << (room - size)
    return bins, offsets


def _packer(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the bins of one task; each row is an item with its bin, offset and the bin's fill."""
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        item, old, offset, fill = (table.column(c).to_numpy() for c in ("item", "sequence", "offset", "fill"))
        names, first, row_bin = np.unique(old, return_index=True, return_inverse=True)
        fills = fill[first]
        into, moved = best_fit(fills, capacity)
        total = np.bincount(into, weights=fills, minlength=len(names)).astype(np.int64)
        yield pa.record_batch([item, names[into][row_bin], offset + moved[row_bin], total[into][row_bin]],
                              names=["item", "sequence", "offset", "fill"])

    return pack


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Place items ``(item, size)`` into sequences: ``(item, sequence, offset, fill)``.

    ``item`` is a unique long and ``size`` from 1 to ``capacity``.  Offsets leave
    no gaps.  Each task holds a bounded number of sequences: rounds end when the
    rest fits one task, or when fewer tasks would each get too much.
    """
    ship_package(items.sparkSession)
    left = items.select("item", F.col("item").alias("sequence"), F.lit(0).cast("bigint").alias("offset"),
                        F.col("size").cast("bigint").alias("fill"))
    tasks = max(1, math.ceil(items.count() / PER_TASK))
    done = None
    while True:
        packed = stored(left.repartition(tasks, "sequence")
                        .mapInArrow(_packer(capacity), "item bigint, sequence bigint, offset bigint, fill bigint"),
                        "packed")
        full = packed.filter(F.col("fill") >= NEARLY_FULL * capacity)
        left = packed.filter(F.col("fill") < NEARLY_FULL * capacity)
        fewer = max(math.ceil(tasks / FAN_IN), math.ceil(left.count() / PER_TASK))
        if tasks == 1 or fewer >= tasks:
            return packed if done is None else done.union(packed)
        done = full if done is None else done.union(full)
        tasks = fewer


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int, text: str = "text", end_id: int = 0,
                   keep_columns: list[str] | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Returns a row per piece: its ``doc``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` there.  A null or empty text is a piece of one token, repeated
    rows are packed one by one, and an empty table gives an empty result.
    ``keep_columns`` limits what ``doc`` carries to the result.
    """
    ship_package(docs.sparkSession)
    rows = as_rows(docs).withColumn("pieces", pieces(F.col("doc")[text], tokenizer_path, length, end_id))
    if keep_columns is not None:
        rows = rows.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    # Every text has a piece.  The outer form spares the check for none, which would tokenize each text twice.
    cut = stored(rows.select("doc", F.posexplode_outer("pieces").alias("piece", "at")), "pieces", row_id="item")
    placed = pack(cut.select("item", F.col("at.length").alias("size")), length)
    return cut.join(placed, "item").select("doc", "piece", "at.*", F.col("sequence").alias("sequence_id"), "offset")
