from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfcast.llm import language
from tests.llm import made

# Made-up languages, each with its own syllables.
SYLLABLES = {"aa": ["tha", "ing", "wo", "er"], "bb": ["sch", "ung", "ei", "ät"], "cc": ["ción", "ñu", "os", "la"]}


def sentence(lang, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(30)) + " 12, 3!"


def ranking(texts):
    """The most frequent letter sequences of some texts, by counting plain strings."""
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in text or "").split()
        line = " " + " ".join("".join(c.lower() if len(c.lower()) == 1 else c for c in w) for w in words) + " "
        if words:
            counts.update(line[i:i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1))
    del counts[" "]
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:language.PROFILE]


def nearest(text, profiles):
    """Language and score by adding up how far each sequence is out of place."""
    mine = ranking([text])
    if not mine:
        return "und", 0.0
    away = {name: sum(abs(i - known.index(g)) if g in known else language.PROFILE for i, g in enumerate(mine))
            for name, known in profiles.items()}
    best = min(sorted(away), key=away.get)
    return best, 1 - away[best] / (language.PROFILE * len(mine))


def test_same_as_ranking_plain_strings(spark):
    labelled = [(sentence(lang, i), lang) for i in range(12) for lang in SYLLABLES]
    profiles = language.learn_profiles(spark.createDataFrame(labelled, "text string, lang string").repartition(3))
    want = {name: ranking([t for t, lang in labelled if lang == name]) for name in SYLLABLES}
    found = language.identify(made.documents(spark), profiles).collect()
    mixed = [(sentence("aa", i) + sentence("bb", i),) for i in range(40)]
    found += language.identify(spark.createDataFrame(mixed, "text string"), profiles).collect()
    for r in found:
        name, score = nearest(r.doc.text, want)
        assert (r.lang_pred, r.score) == (name, pytest.approx(score))


def test_held_out_accuracy(spark):
    rows = [(i, sentence(lang, i), lang) for i in range(300) for lang in [sorted(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame([*rows, (1, None, "aa"), (2, "text", None)], "doc_id int, text string, lang string")
    profiles = language.learn_profiles(docs.filter("doc_id % 4 != 2"))
    assert sorted(profiles) == sorted(SYLLABLES)
    found = language.identify(docs.filter("doc_id % 4 = 2 AND lang IS NOT NULL"), profiles).collect()
    assert all(r.lang_pred == r.doc.lang and 0 < r.score <= 1 for r in found) and len(found) == 75


def test_odd_documents(spark):
    profiles = language.learn_profiles(spark.createDataFrame([("abc", "x")], "text string, lang string"))
    found = language.identify(made.documents(spark), profiles).collect()
    assert len(found) == len(made.texts())
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.doc.text or "")) for r in found)
    assert language.identify(made.empty(spark), profiles).count() == 0
    nothing = language.learn_profiles(made.empty(spark))
    assert {r.lang_pred for r in language.identify(made.documents(spark), nothing).collect()} == {"und"}
