"""Stretches of a text in which the same words come round again and again.

A *run* is a stretch of consecutive words whose smallest period is ``q`` (words
``q`` apart are equal) and that no neighbouring word extends with that period.
Runs are read off a suffix automaton of the text:

1. The links of the automaton form a tree in which the path from a prefix's state
   to the root holds all suffixes of that prefix.  Each state is coloured with the
   place where its strings ended last.
2. Appending a word recolours the path of the new prefix, by the access operation of
   a link-cut tree.  The path falls into segments of one old colour each.  A segment
   that ended ``d`` words ago and is at least ``d`` words long is a square: the last
   ``2 d`` words repeat with period ``d``.
3. The segment's length says how far the square reaches back, and it is kept where the
   next word breaks the period, so each run is found once, at its end.

Most prose never repeats itself at once.  A pass over the hashes of short grams first
finds the parts of a text that can hold a run at all; only those get an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import as_rows
from shelfcast.llm.windows import window_hashes, word_hashes
from shelfcast.session import ship_package


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Of every state its link and its longest length; of every prefix its state."""
    steps, link, longest, prefixes = [{}], [-1], [0], []
    last = 0
    for size, word in enumerate(words, 1):
        state = len(steps)
        steps.append({})
        link.append(0)
        longest.append(size)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if longest[target] > longest[at] + 1:
                # The shorter strings of the target end in more places now and get their own state.
                part = len(steps)
                steps.append(steps[target].copy())
                link.append(link[target])
                longest.append(longest[at] + 1)
                link[target] = part
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = part
                    at = link[at]
                target = part
            link[state] = target
        prefixes.append(state)
        last = state
    return link, longest, prefixes


def _recoloured(link: list[int], longest: list[int], prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(end, distance, length)`` of each segment that a prefix recolours.

    The longest ``length`` words before ``end`` that also ended ``distance`` words
    earlier, and not since.  Segments are kept as splay trees ordered by depth; the root
    of each holds its colour, and its ``up`` leads to the segment above.
    """
    up, left, right, colour = list(link), [-1] * len(link), [-1] * len(link), [-1] * len(link)

    def rotate(node: int, parent: int) -> None:
        above = up[parent]
        if left[parent] == node:
            inner = left[parent] = right[node]
            right[node] = parent
        else:
            inner = right[parent] = left[node]
            left[node] = parent
        if inner >= 0:
            up[inner] = parent
        up[parent], up[node] = node, above
        if above >= 0:
            if left[above] == parent:
                left[above] = node
            elif right[above] == parent:
                right[above] = node

    def to_root(node: int) -> None:
        while (parent := up[node]) >= 0 and (left[parent] == node or right[parent] == node):
            above = up[parent]
            if above >= 0 and (left[above] == parent or right[above] == parent):
                rotate(*((parent, above) if (left[above] == parent) == (left[parent] == node) else (node, parent)))
                rotate(node, up[node])
                colour[node] = colour[above]
            else:
                rotate(node, parent)
                colour[node] = colour[parent]

    for end, prefix in enumerate(prefixes):
        node, below = prefix, -1
        while node >= 0:
            to_root(node)
            seen = colour[node]
            if seen >= 0 and longest[node]:
                yield end, end - seen, longest[node]
            if right[node] >= 0:
                colour[right[node]] = seen
            right[node] = below
            node, below = up[node], node
        colour[below] = end


def _parts(hashes: np.ndarray, min_length: int, min_periods: int) -> Iterator[tuple[int, int]]:
    """Separate parts ``[start, end)`` of a text that together hold all its runs.

    All but the first period of a run lies in grams that occurred at most one period
    before.  So the run's period is bounded by how many such grams follow each other.
    """
    gram = min(max(min_length - q, (min_periods - 1) * q) for q in range(1, min_length + 1))
    grams = window_hashes(hashes, gram)
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    gap = np.zeros(len(grams), np.int64)
    gap[order[again + 1]] = order[again + 1] - order[again]
    places = np.flatnonzero(gap)
    for _ in range(8):  # each round only leaves out more
        if not len(places):
            return
        first = np.flatnonzero(np.r_[True, np.diff(places) > 1])
        size = np.diff(np.r_[first, len(places)])
        period = (size + gram - 1) // (min_periods - 1)
        possible = gap[places] <= np.repeat(period, size)
        if possible.all():
            break
        places = places[possible]
    first = np.flatnonzero(np.r_[True, np.diff(places) > 1])
    size = np.diff(np.r_[first, len(places)])
    starts = np.maximum(places[first] - (size + gram - 1) // (min_periods - 1), 0)
    start = end = 0
    for a, b in sorted(zip(starts.tolist(), (places[first] + size + gram - 1).tolist(), strict=True)):
        if a > end:
            if end:
                yield start, end
            start = a
        end = max(end, b)
    yield start, end


def runs(hashes: np.ndarray, min_length: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of a word sequence, in order.

    Counted are runs of at least ``min_length`` words and ``min_periods`` (two or more)
    periods.
    """
    found = []
    for start, end in _parts(hashes, min_length, min_periods) if len(hashes) >= min_length else ():
        words = hashes[start:end].tolist()
        for last, period, length in _recoloured(*suffix_automaton(words)):
            if length + period < max(min_length, min_periods * period):
                continue
            a, b = start + last - length - period + 1, start + last + 1
            # The part may end, or begin, within a run that another part holds whole.
            if (b == len(hashes) or hashes[b] != hashes[b - period]) and (
                    a == 0 or hashes[a - 1] != hashes[a - 1 + period]):
                found.append((a, b - a, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(min_length: int, min_periods: int):
    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        """The runs of each text, and its words without the repetitions."""
        all_runs, kept = [], []
        for text in texts:
            value = text.as_py()
            here = runs(word_hashes(value), min_length, min_periods)
            words = (value or "").encode("utf-8", "replace").split()
            if here:
                start, length, period = np.array(here).T
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, start + period, 1)
                np.subtract.at(covered, start + length, 1)
                words = [w for w, c in zip(words, np.cumsum(covered[:-1]).tolist(), strict=True) if not c]
            all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in here])
            kept.append(b" ".join(words).decode("utf-8"))
        return pa.StructArray.from_arrays([pa.array(all_runs, RUNS), pa.array(kept, pa.string())], ["runs", "kept"])

    return collapse


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = 6, min_periods: int = 4,
                  keep_columns: list[str] | None = None) -> DataFrame:
    """Find the runs of every text and leave only the first period of each.

    Returns each row as ``doc`` with ``runs``, an array of ``start`` (a word number from
    0), ``length`` and ``period`` in words, ordered by start and period, and ``kept``, the
    words left, joined by one space.  A word goes if any run contains it after that
    run's first period.  Null, blank and short texts have no runs; repeated rows give
    repeated results.  Words are compared by 64-bit hashes.  Each text is judged on its
    own, in memory that grows with its length.  ``keep_columns`` limits what ``doc`` carries.
    """
    ship_package(docs.sparkSession)
    rows = as_rows(docs).withColumn("_found", _collapse(min_length, min_periods)(F.col("doc")[text]))
    if keep_columns is not None:
        rows = rows.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    return rows.select("doc", "_found.*")
