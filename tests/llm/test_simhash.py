from __future__ import annotations

import numpy as np
import xxhash

from shelfcast.llm import simhash
from shelfcast.llm.components import components
from tests.llm import made

LOWER = {c: c + 32 for c in range(65, 91)}


def fingerprint(text):
    w = made.words((text or "").translate(LOWER))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, distance):
    """Smallest index of each code's group, by comparing all with all."""
    root = list(range(len(codes)))
    for i, x in enumerate(codes):
        for j, y in enumerate(codes[:i]):
            if (x ^ y).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_of_odd_documents(spark):
    found = simhash.near_duplicates(made.documents(spark), shingle=3, distance=2).collect()
    assert len(found) == len(made.texts())
    ordered = sorted(found, key=lambda r: (r.doc.doc_id is None, r.doc.doc_id or 0))
    codes = [fingerprint(r.doc.text) for r in ordered]
    assert [r.fingerprint % (1 << 64) for r in ordered] == codes
    want = groups(codes, 2)
    assert [r.component_id for r in ordered] == [ordered[w].doc.doc_id for w in want]
    assert sum(r["first"] for r in found) == len(set(want))
    assert simhash.near_duplicates(made.empty(spark), shingle=3, distance=2).count() == 0


def test_crowded_nodes_are_cut_again(spark, monkeypatch):
    """Many codes around one centre: nodes over the limit must lose no link."""
    monkeypatch.setattr(simhash, "NODE_SIZE", 20)
    rng = np.random.default_rng(3)
    codes = {0x5DEECE66D5DEECE6 ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))
             for _ in range(300)}
    codes = sorted(codes | {int(x) for x in rng.integers(0, 1 << 62, 100)})
    table = spark.createDataFrame([(simhash._signed(c),) for c in codes], "code bigint")
    roots = {r["node"]: r["root"] for r in components(simhash.close_links(table, 2)).collect()}
    found = [roots.get(simhash._signed(c), simhash._signed(c)) for c in codes]
    want = groups(codes, 2)
    assert len(set(zip(found, want, strict=True))) == len(set(found)) == len(set(want))
    assert len(set(want)) < len(codes) - 50


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100}
