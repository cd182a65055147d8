"""Small documents for the tests, all made up, with every oddity the operators must stand."""

from __future__ import annotations

import random
import re

SCHEMA = ("doc_id bigint, text string, source string, lang string, kept string, n_words int, row int, item int, "
          "fingerprint string, doc string, size int, _text string")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    parts = ["".join(rng.choice(["ta", "ri", "mo", "el", "nu", "sha"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(parts).capitalize() + "."


def texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 400)
    near = long.split(" ")
    near[200] = "changed"
    passage = prose(2, 60)
    return [(1, long), (2, long), (3, " ".join(near)), (4, prose(3, 90) + "\n" + passage), (5, passage + " " + prose(4, 90)),
            (6, None), (7, ""), (8, " \n\t "), (9, "one"), (10, "One two"), (None, prose(5, 80)), (None, prose(6, 80)),
            (11, "spam " * 200), (12, "a b c " * 40), (13, prose(7, 100).upper()), (14, "é" * 300 + " ß ñandú"),
            (15, " ".join(w + "***" for w in prose(8, 100).split())), (2, long), (16, prose(9, 3000)),
            (17, "\x0bvertical\x0cfeeds and no\xa0break " + prose(10, 60)), (18, "same line\n" * 30)]


def documents(spark):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, [None, "b", "a", "Z"][n % 4], None, "x", 5, n, 1, "f", "d", 2, "t") for n, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
