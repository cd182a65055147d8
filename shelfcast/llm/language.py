"""Language of a text by rank-order profiles.

A profile lists the most frequent letter sequences (of one to three characters,
word ends included) of a language in order.  A text gets such a list of its own,
and each of its sequences is charged with the number of places between its ranks
in the two lists, or with the length of the profile if the profile lacks it.  The
language with the least sum is the answer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import as_rows
from shelfcast.session import ship_package

UNKNOWN = "und"
#: Entries of a profile.
PROFILE = 400


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    return np.array([ord(low) if (c := chr(i)).isalpha() and len(low := c.lower()) == 1 else i if c.isalpha() else 32
                     for i in range(sys.maxunicode + 1)], np.int64)


def sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter sequences of a text and how often each occurs."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")]
    codes = np.r_[32, codes, 32]
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]  # single spaces
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    found = np.concatenate([codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:]])
    return np.unique(found, return_counts=True)


def _ranked(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent sequences in order; equally frequent ones by code."""
    return found[np.lexsort((found, -counts))[:PROFILE]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs.tolist()):
            parts = [sequences(batch.column(1)[i].as_py()) for i in np.flatnonzero(langs == lang).tolist()]
            found, of = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(of, np.concatenate([p[1] for p in parts]), len(found)).astype(np.int64)
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), found, counts],
                                  names=["lang", "sequence", "n"])


def learn_profiles(labelled: DataFrame, per_language: int = 5000, text: str = "text",
                   lang: str = "lang") -> dict[str, np.ndarray]:
    """Profiles by language from labelled texts; rows without text or language are left out.

    Profiles settle quickly, so about ``per_language`` texts of each language
    are read, chosen at random with a fixed seed.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna().withColumn("place", F.rand(7))
    # A number per language, like the profiles themselves; as a literal it spares a join that would move the texts.
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return {}
    size = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], r["count"])])[F.col("lang")]
    counts = (rows.filter(F.col("place") * size < per_language).select("lang", "text")
              .mapInArrow(_count, "lang string, sequence bigint, n bigint")
              .groupBy("lang", "sequence").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "sequence")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE).collect()
    profiles: dict[str, list] = {}
    for row in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["sequence"])
    return {name: np.array(found, np.int64) for name, found in profiles.items()}


class Identifier:
    """Compares texts with profiles."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.known = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        self.places = np.full((len(self.names), len(self.known)), -1)
        for i, name in enumerate(self.names):
            self.places[i, np.searchsorted(self.known, profiles[name])] = np.arange(len(profiles[name]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 less the distance as a share of the largest possible one."""
        mine = _ranked(*sequences(text))
        if not len(mine) or not self.names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.known, mine), len(self.known) - 1)
        places = np.where(self.known[at] == mine, self.places[:, at], -1)
        away = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(mine)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.names[best], 1 - float(away[best]) / (PROFILE * len(mine))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
             keep_columns: list[str] | None = None) -> DataFrame:
    """Each row as ``doc`` with its language ``lang_pred`` and a ``score`` from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if there are no profiles.  Equally near languages go by name.
    ``keep_columns`` limits what ``doc`` carries to the result.
    """
    ship_package(docs.sparkSession)
    identifier = Identifier(profiles)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        found = [identifier.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    rows = as_rows(docs).withColumn("_found", of(F.col("doc")[text]))
    if keep_columns is not None:
        rows = rows.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    return rows.select("doc", "_found.*")
