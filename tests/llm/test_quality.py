from __future__ import annotations

import re
from collections import Counter

from shelfcast.llm import quality
from tests.llm import made


def counts(text):
    """The counts, word by word."""
    w, t = made.words(text), text or ""
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    seen = Counter(windows)
    repeated = {i + j for i, x in enumerate(windows) if seen[x] > 1 for j in range(3)}
    lines = [x for x in t.split("\n") if made.words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    rated = quality.rate_documents(made.documents(spark)).collect()
    assert len(rated) == len(made.texts())
    for r in rated:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == counts(r.doc.text)
        assert r.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
    kept = {r.doc.doc_id for r in rated if r.kept}
    assert {1, 2, 3, 4, 5, None, 16} <= kept
    assert not kept & {6, 7, 8, 9, 10, 11, 12, 13, 15, 18}


def test_empty_table(spark):
    assert quality.rate_documents(made.empty(spark)).count() == 0
