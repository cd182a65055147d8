from __future__ import annotations

import pytest

from shelfcast.llm import mixing
from tests.llm import made


def targets(sizes, weights, share, most):
    """Targets by handing the excess on until no source is above its limit."""
    left, free, found = share * sum(sizes), set(range(len(sizes))), {}
    while free:
        level = left / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] >= most * sizes[i]}
        for i in full or free:
            found[i] = min(most * sizes[i], level * weights[i])
        left -= sum(found[i] for i in full)
        free = free - full if full else set()
    return [found[i] for i in range(len(sizes))]


def test_odd_documents(spark):
    docs = made.documents(spark)
    found = mixing.mix(docs, weights=[3, 1, 2], share=1.5).collect()
    assert len(found) == len(made.texts())
    names = sorted({r.doc.source for r in found}, key=lambda s: (s is None, s or ""))
    own = {s: [r for r in found if r.doc.source == s] for s in names}
    sizes = [sum(len(made.words(r.doc.text)) for r in own[s]) for s in names]
    want = dict(zip(names, targets(sizes, [3, 1, 2, 3], 1.5, 2.0), strict=True))
    for s, size in zip(names, sizes, strict=True):
        assert {r.source_size for r in own[s]} == {size}
        assert own[s][0].target == pytest.approx(want[s])
        assert all(r.copies in (int(want[s] / size), int(want[s] / size) + 1) and r.copies <= 2 for r in own[s])
    again = mixing.mix(docs.repartition(2), weights=[3, 1, 2], share=1.5).collect()
    assert sorted((r.doc.row, r.copies) for r in again) == sorted((r.doc.row, r.copies) for r in found)
    assert mixing.mix(made.empty(spark), weights=[1], share=1.5).count() == 0


def test_taken_words_come_near_the_targets(spark):
    rows = [(i, "w " * (1 + i * i % 97), "hot" if i % 3 else f"s{i % 4}") for i in range(3000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), [1, 2], share=0.7).collect()
    taken = {}
    for r in found:
        taken[r.doc.source, r.target] = taken.get((r.doc.source, r.target), 0) + r.copies * r["size"]
    assert all(abs(n - target) < 100 for (_, target), n in taken.items())
