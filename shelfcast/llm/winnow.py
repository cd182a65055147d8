"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` consecutive hashes
the least is selected, the rightmost of equal ones.  Two texts that share a
passage of ``GRAM + WINDOW - 1`` words therefore share a selected hash, and the
selected positions say where.  In scripts written without spaces between words, such as
Chinese, Japanese or Thai, each character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import words

GRAM = 5
WINDOW = 8
#: Thai and Lao, Burmese, Khmer, kana, and Chinese characters.
UNSPACED = (r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}"
            r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")


def with_fingerprint(df: DataFrame, text: str, to: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``to``.

    It is a struct of two arrays in order of position: ``hashes`` and
    ``positions`` (words before the run).  A text of fewer than ``GRAM`` words is
    one run; a null, empty or blank text has an empty fingerprint.  Equal texts
    have equal fingerprints.
    """
    free = "_" * max(map(len, df.columns))  # longer than the names of the input with what follows
    word, low, keyed, chosen = (free + part for part in ("words", "low", "keyed", "chosen"))
    n = F.size(word)

    def gram(i: Column) -> Column:
        return F.xxhash64(*[F.get(word, i + j) for j in range(GRAM)])

    # A hash with its position in the low bits, counted from the right: the least is the rightmost of equal ones.
    runs = F.sequence(F.lit(0), F.greatest(n - GRAM, F.lit(0)))
    hashed = F.transform(runs, lambda i: gram(i).bitwiseAND(F.bitwise_not(F.col(low))).bitwiseOR(F.col(low) - i))
    df = (df.withColumn(word, words(F.regexp_replace(text, UNSPACED, " $0 ")))
          .withColumn(low, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(n))) - 1)
          .withColumn(keyed, F.when(n > 0, hashed).otherwise(F.array().cast("array<bigint>"))))

    steps = [1 << i for i in range(WINDOW.bit_length() - 1)]
    steps += [WINDOW - (1 << len(steps))] * (WINDOW != 1 << len(steps))
    for step in steps:  # least of 2, 4, 8, ... hashes from each on
        later = F.slice(keyed, step + 1, F.size(keyed))
        df = df.withColumn(keyed, F.zip_with(keyed, later, lambda x, y: F.least(x, y)))
    whole = F.slice(keyed, 1, F.greatest(F.size(keyed) - WINDOW + 1, F.lit(1)))
    df = df.withColumn(chosen, F.transform(F.array_distinct(whole),
                                           lambda x: (F.col(low) - x.bitwiseAND(F.col(low))).cast("int")))
    return (df.withColumn(to, F.struct(F.transform(chosen, gram).alias("hashes"), F.col(chosen).alias("positions")))
            .drop(word, low, keyed, chosen))


def digest(fingerprint: str) -> Column:
    """A fingerprint as a short string."""
    return F.md5(F.array_join(F.col(fingerprint)["hashes"].cast("array<string>"), " "))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of all hashes that two fingerprints have; 1 if both are empty."""
    shared, every = F.size(F.array_intersect(a["hashes"], b["hashes"])), F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(every == 0, 1.0).otherwise(shared / F.greatest(every, F.lit(1)))
