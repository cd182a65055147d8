"""Sets of 64-bit keys as bitmaps of a fixed size, to look them up on the workers.

Other keys may fall on a set bit, so a bitmap can only let too much through.  Use it where
that costs time but changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_map(keys: DataFrame, bits: int = 27) -> np.ndarray:
    """A bitmap of the column ``key`` by the first ``bits`` bits of each key; 16 MB by default."""
    cell = F.shiftrightunsigned("key", 64 - bits) + 1  # the bitmap functions count from 1
    parts = keys.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    found = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.toLocalIterator():
        found[(row["bucket"] - 1) * 4096:row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return found


def on_map(marked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned keys may be in the set."""
    cell = (keys >> np.uint64(64 - (len(marked) * 8).bit_length() + 1)).astype(np.int64)
    return (marked[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
