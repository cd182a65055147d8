from __future__ import annotations

import random

import pytest

from shelfcast.llm import set_join
from tests.llm import made
from tests.llm.test_simhash import LOWER


def shingles(text, size):
    words = made.words((text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def groups(sets, percent):
    """Smallest index of each set's group, by comparing all with all."""
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def near_copies(seed, n):
    """Texts with some words changed, chains of them, and texts that share a long passage."""
    rng = random.Random(seed)
    texts = [made.prose(seed + i, rng.choice([3, 12, 60, 200])).split() for i in range(6)]
    shared = made.prose(seed, 40).split()
    while len(texts) < n:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"new{rng.randrange(5)}"
        texts.append(words if rng.random() < 0.8 else shared + [f"own{rng.random()}" for _ in range(rng.randint(1, 8))])
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("size,percent", [(4, 85), (2, 60)])
def test_groups_of_near_copies(spark, size, percent):
    texts = near_copies(size, 300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc.doc_id: r for r in set_join.similar_documents(docs, size, percent).collect()}
    sets = [shingles(t, size) for t in texts]
    want = groups(sets, percent)
    assert [found[i].component_id for i in range(len(texts))] == want
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert 5 < len(set(want)) < 200


def test_odd_documents(spark):
    found = set_join.similar_documents(made.documents(spark), 4, 85).collect()
    assert len(found) == len(made.texts())
    ordered = sorted(found, key=lambda r: (r.doc.doc_id is None, r.doc.doc_id or 0))
    sets = [shingles(r.doc.text, 4) for r in ordered]
    assert [r.component_id for r in ordered] == [ordered[w].doc.doc_id for w in groups(sets, 85)]
    assert set_join.similar_documents(made.empty(spark), 4, 85).count() == 0
