from __future__ import annotations

import random

import pytest

from shelfcast.llm import periodic_runs
from shelfcast.llm.windows import word_hashes
from tests.llm import made


def all_runs(words, min_length, min_periods):
    """Every run, by trying each period at each place."""
    found = []
    for q in range(1, len(words)):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start:end + q]
            if end > start and len(run) >= max(min_length, min_periods * q) and not any(
                    run[r:] == run[:-r] for r in range(1, q)):
                found.append((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("min_length,min_periods", [(6, 4), (2, 2), (5, 3)])
def test_runs_of_random_repetitions(min_length, min_periods):
    rng = random.Random(min_length)
    for _ in range(500):
        words, kinds = [], rng.choice("1 12 123 12345".split())
        for _ in range(rng.randint(0, 8)):
            words += rng.choices(kinds, k=rng.randint(1, 6)) * rng.choice([1, 1, 2, 3, 4, 5, 9])
        found = periodic_runs.runs(word_hashes(" ".join(words)), min_length, min_periods)
        assert found == all_runs(words, min_length, min_periods)


def test_odd_documents(spark):
    found = periodic_runs.collapse_runs(made.documents(spark)).collect()
    assert len(found) == len(made.texts())
    for r in found:
        words = made.words(r.doc.text)
        want = all_runs(words, 6, 4) if len(words) < 1000 else []
        assert [tuple(run) for run in r.runs] == want
        assert r.kept == collapsed(words, want)
    assert periodic_runs.collapse_runs(made.empty(spark)).count() == 0


def test_long_runs_take_time_in_proportion():
    """A run of one word 100,000 times, and one with a long period."""
    unit = made.prose(3, 20000)
    assert periodic_runs.runs(word_hashes("x " * 100000)) == [(0, 100000, 1)]
    assert periodic_runs.runs(word_hashes(f"{unit} " * 5)) == [(0, 100000, 20000)]
