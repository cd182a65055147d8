from __future__ import annotations

from collections import Counter

import pytest

from shelfcast.llm import passages
from tests.llm import made


def without_repeats(texts, size):
    """The words left, by counting every window."""
    split = [made.words(t) for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    kept = []
    for w in split:
        gone = {i + j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(size)}
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return kept


@pytest.mark.parametrize("size,bits,hot", [(35, 30, 4096), (5, 12, 4096), (5, 12, 20), (5, 12, 1)])
def test_same_as_counting_all_windows(spark, monkeypatch, size, bits, hot):
    """From the second case on there are far more windows than the sketch has cells; then few or none are hot."""
    monkeypatch.setattr(passages, "MOST_HOT", hot)
    found = passages.remove_repeats(made.documents(spark), size=size, max_sketch_bits=bits).collect()
    assert len(found) == len(made.texts())
    want = without_repeats([r.doc.text for r in found], size)
    for r, kept in zip(found, want, strict=True):
        assert r.kept == " ".join(kept)
        assert (r.n_words, r.n_removed) == (len(made.words(r.doc.text)), len(made.words(r.doc.text)) - len(kept))


def test_empty_table(spark):
    assert passages.remove_repeats(made.empty(spark), size=35).count() == 0
