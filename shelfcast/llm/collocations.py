"""Phrases whose words belong together, found by best-first branch and bound.

A phrase scores high if it occurs about as often as its parts do.  Cut after its
first words, a phrase that occurs ``a`` times whose parts occur ``l`` and ``r`` times
scores ``a / (l + r)``; its worst cut counts.  Counting all phrases of a corpus would
move several times its size, so phrases grow word by word from the most promising ones:

* A phrase never occurs more often than its first words.  So nothing grown from a
  phrase ``p`` scores more than ``p / (first word + p)``, counts taken.  That bound
  orders the frontier.
* The best phrases of the frontier are expanded together: one pass over the texts
  counts all phrases that have one word more before or behind them.  Words before are
  needed too, since a phrase gives way to a longer one that occurs almost as often.
* A language is settled once nothing left can reach the last place of its list.
  Phrases that tie with the last place are settled too, so the order is exact.

Texts are read twice, to count the words and to write them as codes; the passes that
follow read only the codes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.bitmaps import key_map, on_map
from shelfcast.llm.common import stored
from shelfcast.llm.windows import window_hashes
from shelfcast.session import ship_package

#: Longest phrase, in words.
LONGEST = 4
#: Score of a phrase whose parts never occur without each other.
FULL = 1_000_000
#: Bytes that end a piece of text all become full stops; A-Z become a-z.
ENDS = b".,;:!?\n\x0b\x0c\r"
TABLE = bytes(ord(".") if b in ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Size of the bitmaps of words and phrases, 4 MB each.
MAP_BITS = 25
#: Words in one local count, and texts that are taken apart at once.
CHUNK, TEXTS = 1 << 18, 1000


def _tokens(text: bytes | None) -> list[bytes]:
    """The words of a text, with a full stop wherever a piece ends."""
    return (text or b"").translate(TABLE).replace(b".", b" . ").split()


def _small(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes | None]]:
    return zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True)


class _Numbers(dict):
    """Numbers the words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _key(lang: bytes, word: bytes) -> int:
    return xxhash.xxh64_intdigest(lang + b"\0" + word, 42)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches, 2 * TEXTS):
        counts: dict[str, Counter[bytes]] = {}
        for lang, text in _by_language(batch):
            counts.setdefault(lang, Counter()).update(_tokens(text))
        for lang, count in counts.items():
            del count[b"."]
            words = pa.array(list(count), pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.array([lang] * len(count), pa.string()), words,
                                   pa.array(list(count.values()), pa.int64())], names=["lang", "word", "n"])


def _encode(frequent):
    """Texts as codes of their frequent words; 0 for others and where a piece ends."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = frequent.value
        for batch in _small(batches, TEXTS):
            numbers: dict[str, _Numbers] = {}
            rows = []
            for lang, text in _by_language(batch):
                tokens, known = _tokens(text), numbers.setdefault(lang, _Numbers({b".": 0}))
                rows.append((lang, np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))))
            codes = {}
            for lang, known in numbers.items():
                keys = np.fromiter((_key(lang.encode(), w) for w in known), np.uint64, len(known))
                codes[lang] = np.where(on_map(marked, keys), keys, np.uint64(0)).view(np.int64)
                codes[lang][0] = 0
            coded = [np.r_[codes[lang][row], 0] for lang, row in rows]
            # One gap parts as well as several.
            yield pa.record_batch([pa.array([c[np.r_[True, (c[1:] != 0) | (c[:-1] != 0)]] for c in coded],
                                            pa.list_(pa.int64()))], names=["codes"])

    return encode


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each phrase, as the passes over the codes compute it."""
    for batch in batches:
        found = [int(window_hashes(np.array(p, np.int64).view(np.uint64), len(p))[0])
                 for p in batch.column(0).to_pylist()]
        yield pa.record_batch([pa.array(np.array(found, np.uint64).view(np.int64))], names=["key"])


def _count_phrases(expanded, wanted):
    """Count the phrases that add a word to an expanded one, and the wanted ones.

    Without ``expanded`` all pairs of frequent words are counted.
    """
    def counted(codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        whole = codes != 0
        keys = codes
        for size in range(2, LONGEST + 1):
            shorter, keys = keys, window_hashes(codes, size)
            if not len(keys):
                return
            whole = whole[:-1] & (codes[size - 1:] != 0)
            if (size == 2) != (expanded is None):
                continue
            at = np.flatnonzero(whole)
            if expanded is not None:
                grown = on_map(expanded.value, shorter)
                at = at[grown[at] | grown[at + 1] | on_map(wanted.value, keys[at])]
            _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
            first = at[first]
            words = [codes[first + i].view(np.int64) if i < size else np.zeros(len(first), np.int64)
                     for i in range(2 if expanded is None else LONGEST)]
            yield pa.record_batch([pa.array(n), *map(pa.array, words)], names=["n", *"abcd"[:len(words)]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            ends = rows.offsets.to_numpy()
            codes = rows.values.to_numpy().view(np.uint64)
            start = ends[0]
            while start < ends[-1]:
                end = ends[min(np.searchsorted(ends, start + CHUNK), len(ends) - 1)]
                yield from counted(codes[start:end])
                start = end

    return count


def _phrases(codes: DataFrame, min_count: int, expanded=None, wanted=None) -> DataFrame:
    """``phrase, n`` of what one pass over the codes counts at least ``min_count`` times."""
    words = [F.col(c) for c in ("ab" if expanded is None else "abcd")]
    counts = codes.mapInArrow(_count_phrases(expanded, wanted), "n bigint, a bigint, b bigint" + (
        "" if expanded is None else ", c bigint, d bigint"))
    return (counts.groupBy(*words).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
            .select(F.filter(F.array(*words), lambda w: w != 0).alias("phrase"), "n"))


def _quotient(n: str, whole: str) -> Column:
    """Twice ``FULL`` times ``n``, divided by ``whole`` and rounded down; exact beyond 64 bits."""
    return F.expr(f"CAST({n} AS DECIMAL(20, 0)) * {2 * FULL} DIV CAST({whole} AS DECIMAL(20, 0))")


def _scored(known: DataFrame) -> DataFrame:
    """Add each phrase's worst cut: ``score, l, r`` and ``missing``, parts not counted yet.

    While parts are missing, ``score`` may still sink.
    """
    cuts = known.filter(F.size("phrase") > 1).select("phrase", "n", F.explode(F.sequence(
        F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("head"),
                       F.slice("phrase", F.col("k") + 1, F.lit(LONGEST)).alias("tail"))
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select(F.col("phrase").alias(part), F.col("n").alias(count)), part, "left")
    # A part that was not counted yet occurs at least as often as the phrase.
    score = _quotient("n", "coalesce(l, n) + coalesce(r, n)")
    missing = F.array_compact(F.array(*[F.when(F.col(count).isNull(), F.col(part))
                                        for part, count in (("head", "l"), ("tail", "r"))]))
    return cuts.groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"),
                                      F.flatten(F.collect_list(missing)).alias("missing"))


def _absorbed(known: DataFrame, percent: int) -> DataFrame:
    """Phrases that mostly occur within one longer phrase.

    It is enough to look one word further: what lies between a phrase and a longer one
    occurs no less often than the longer one.
    """
    size = F.size("phrase")
    inner = F.explode(F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1)))
    longer = known.filter(size > 2).select(inner.alias("phrase"), F.col("n").alias("m"))
    most = longer.groupBy("phrase").agg(F.max("m").alias("m"))
    return most.join(known, "phrase").filter(100 * F.col("m") >= percent * F.col("n")).select("phrase")


def _nth(df: DataFrame, value: str, n: int) -> DataFrame:
    """``lang, nth``: the n-th largest value of each language that has so many."""
    order = Window.partitionBy("lang").orderBy(F.desc(value))
    return (df.select("lang", value, F.row_number().over(order).alias("place")).filter(F.col("place") <= n)
            .groupBy("lang").agg(F.min(value).alias("nth"), F.count(F.lit(1)).alias("size")).filter(F.col("size") == n)
            .select("lang", "nth"))


def mine_phrases(docs: DataFrame, top: int, min_count: int, absorb_percent: int = 80, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    A-Z are lower-cased.  Pieces end at ``. , ; : ! ?`` and line breaks, words at spaces and
    tabs; a phrase lies within one piece.  Phrases that occur fewer than ``min_count``
    times don't count, nor do those for which one longer phrase occurs ``absorb_percent``
    of their times or more.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase, of both its
    parts where the score is lowest (the first such cut), and of all words of the
    language.  Equal scores are ordered by ``a`` and then by phrase.  A null language
    is ``und``, null texts are empty, repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    share = spark.sparkContext.broadcast
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "lang string, word string, n bigint")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    key = F.xxhash64(F.concat("lang", F.lit("\0"), "word"))
    words = stored(counts.filter(F.col("n") >= min_count).withColumn("key", key), "frequent-words")
    codes = stored(texts.mapInArrow(_encode(share(key_map(words, MAP_BITS))), "codes array<bigint>"), "codes")

    first = words.select(F.col("key").alias("first"), "lang", F.col("n").alias("first_n"))
    singles = words.select(F.array("key").alias("phrase"), "n")
    known = stored(_phrases(codes, min_count).union(singles), "phrases")
    expanded = None
    batch = 5 * top
    while True:
        state = (known.filter(F.size("phrase") > 1).join(_scored(known), "phrase")
                 .join(_absorbed(known, absorb_percent).withColumn("absorbed", F.lit(True)), "phrase", "left")
                 .withColumn("first", F.element_at("phrase", 1)).join(first, "first")
                 .withColumn("bound", _quotient("n", "first_n + n")))
        grown = F.size("phrase") == LONGEST
        if expanded is not None:
            state = state.join(expanded.withColumn("expanded", F.lit(True)), "phrase", "left")
            grown = grown | F.col("expanded").isNotNull()
        state = stored(state.select("phrase", "lang", "n", "cut", "missing", "bound", F.col("absorbed").isNotNull()
                                    .alias("absorbed"), grown.alias("grown")), "frontier")
        settled = state.filter(F.col("grown") & ~F.col("absorbed") & (F.size("missing") == 0))
        last = _nth(settled.select("lang", F.col("cut.score").alias("score")), "score", top)
        open_ = (state.join(last, "lang", "left").withColumn("least", F.coalesce("nth", F.lit(0))).drop("nth"))
        frontier = open_.filter(~F.col("grown") & (F.col("bound") >= F.col("least")))
        best = _nth(frontier.select("lang", "bound"), "bound", batch)
        chosen = stored(frontier.join(best, "lang", "left").filter(F.col("bound") >= F.coalesce("nth", F.lit(0)))
                        .select("phrase"), "expanded")
        wanted = stored(open_.filter(~F.col("absorbed") & (F.col("cut.score") >= F.col("least")))
                        .select(F.explode("missing").alias("phrase")).distinct(), "wanted")
        if chosen.isEmpty() and wanted.isEmpty():
            break
        maps = [share(key_map(p.mapInArrow(_keys, "key bigint"), MAP_BITS)) for p in (chosen, wanted)]
        new = _phrases(codes, min_count, *maps).join(known.select("phrase"), "phrase", "left_anti")
        known = stored(known.union(new), "phrases")
        expanded = chosen if expanded is None else expanded.union(chosen)
        batch *= 4

    kept = settled.join(last, "lang", "left").filter(F.col("cut.score") >= F.coalesce("nth", F.lit(0)))
    spelled = (kept.select("phrase", F.posexplode("phrase").alias("i", "key")).join(words.select("key", "word"), "key")
               .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("w"))
               .select("phrase", F.array_join("w.word", " ").alias("words")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "words")
    return (kept.withColumnRenamed("n", "a").join(spelled, "phrase")
            .withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", "rank", F.col("words").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
