from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm import collocations
from tests.llm import made

LOWER = {c: c + 32 for c in range(65, 91)}


def all_phrases(rows, top, min_count, percent=80):
    """The phrases of each language, by counting all of them."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        good = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in good.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in good.items():
            if 100 * inside[p] >= percent * a:
                continue
            score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def random_texts(seed, n):
    rng = random.Random(seed)
    stock = [[f"w{rng.randint(0, 60)}" for _ in range(rng.randint(2, 7))] for _ in range(40)]
    rows = []
    for _ in range(n):
        text = ""
        for _ in range(rng.randint(0, 12)):
            words = rng.choice(stock) if rng.random() < 0.6 else [f"W{rng.randint(0, 60)}" for _ in range(rng.randint(1, 6))]
            text += rng.choice([" ", "\t", "  ", ", ", ".", "\n"]).join([" ".join(words), ""])
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows


@pytest.mark.parametrize("top,min_count", [(5, 3), (40, 3), (10000, 2)])
def test_same_as_counting_all_phrases(spark, top, min_count):
    rows = random_texts(top, 250)
    found = collocations.mine_phrases(spark.createDataFrame(rows, "lang string, text string"), top, min_count)
    assert sorted(tuple(r) for r in found.collect()) == all_phrases(rows, top, min_count)


def test_odd_documents(spark):
    docs = made.documents(spark)
    found = collocations.mine_phrases(docs, top=50, min_count=2)
    assert sorted(tuple(r) for r in found.collect()) == all_phrases([(None, t) for _, t in made.texts()], 50, 2)
    assert collocations.mine_phrases(made.empty(spark), top=5, min_count=2).count() == 0
