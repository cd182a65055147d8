from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfcast.llm import winnow
from tests.llm import made


def test_selection_and_guarantee(spark):
    docs = winnow.with_fingerprint(made.documents(spark), "text", "mark").withColumn(
        "every", F.expr("transform(sequence(0, greatest(size(split(text, ' ')) - 5, 0)), i -> "
                        "xxhash64(get(split(text, ' '), i), get(split(text, ' '), i + 1), get(split(text, ' '), i + 2), "
                        "get(split(text, ' '), i + 3), get(split(text, ' '), i + 4)))"))
    for r in docs.collect():
        n = len(made.words(r.text))
        assert len(r.mark.hashes) == len(r.mark.positions) == len(set(r.mark.positions))
        assert bool(r.mark.hashes) == (n > 0)
        runs = max(n - winnow.GRAM + 1, min(n, 1))
        places = sorted(r.mark.positions)
        # Every window of hashes has a selected one.
        assert all(any(i <= p < i + winnow.WINDOW for p in places) for i in range(runs - winnow.WINDOW + 1))
        if r.text and r.text == " ".join(made.words(r.text)):
            assert [r.every[p] for p in r.mark.positions] == r.mark.hashes
            # It is the least, the rightmost of equal ones; the low bits of a hash are not compared.
            low = (1 << n.bit_length()) - 1
            windows = [range(i, min(i + winnow.WINDOW, runs)) for i in range(max(runs - winnow.WINDOW + 1, 1))]
            assert set(places) == {min(w, key=lambda i: (r.every[i] & ~low, -i)) for w in windows}


def test_rightmost_of_equal_hashes_and_likeness(spark):
    rows = [("w " * 20, made.prose(1, 100)), ("", None), (made.prose(1, 100), made.prose(2, 50) + " " + made.prose(1, 100))]
    docs = winnow.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x")
    found = winnow.with_fingerprint(docs, "b", "y").withColumn("near", winnow.likeness(F.col("x"), F.col("y"))).collect()
    assert found[0].x.positions == list(range(7, 16))
    assert [r.near for r in found][:2] == [0.0, 1.0] and 0.5 < found[2].near < 0.8


def test_one_changed_character_in_text_without_spaces(spark):
    """Made-up characters in no order that means anything."""
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=3000)))
    rows = [(text, text[:-1] + "\u3042"), (text, text[::-1]), ("\u0e01\u0e02", "\u0e01\u0e03")]
    docs = spark.createDataFrame(rows, "a string, b string")
    docs = winnow.with_fingerprint(winnow.with_fingerprint(docs, "a", "x"), "b", "y")
    near = [r.near for r in docs.select(winnow.likeness(F.col("x"), F.col("y")).alias("near")).collect()]
    assert near[0] > 0.99 and near[1] < 0.05 and near[2] == 0


def test_empty_table_and_columns_of_any_name(spark):
    docs = spark.createDataFrame([("a b c", 1, 2)], "text string, _mark_words int, _words int")
    found = winnow.with_fingerprint(docs, "text", "mark")
    assert found.columns == [*docs.columns, "mark"] and tuple(found.first())[:3] == ("a b c", 1, 2)
    assert winnow.with_fingerprint(docs.limit(0), "text", "mark").count() == 0
