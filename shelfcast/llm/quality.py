"""Quality filtering by weak supervision.

Simple rules look at a document's counts and vote good, vote bad or abstain.
No rule is trusted outright: expectation-maximisation estimates from the
votes alone how each rule votes on good and on bad documents, and a document
is kept if its posterior probability of being good is high enough.

The estimation needs only how often each combination of votes occurs, a
table of at most ``3 ** len(rules)`` rows whatever the size of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import as_rows, stored, words


@dataclass(frozen=True)
class Rule:
    """Votes good or bad where the condition over the counts holds, else abstains."""

    name: str
    good: Column
    bad: Column


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents and, per rule, how often good and bad documents get each vote.

    The shares stand in the order bad, no vote, good.
    """

    good_share: float
    on_good: tuple[tuple[float, float, float], ...]
    on_bad: tuple[tuple[float, float, float], ...]


def default_rules() -> list[Rule]:
    """One rule per defect, one on word length, and one that vouches for clean prose."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    never = F.lit(False)
    symbols, repetition = share("n_symbols", "n_words"), share("n_repeat_words", "n_words")
    capitals, lines = share("n_capitals", "word_chars"), share("n_dup_lines", "n_lines")
    length = share("word_chars", "n_words")
    return [Rule("symbols", never, symbols > 0.1),
            Rule("repetition", never, repetition > 0.25),
            Rule("capitals", never, capitals > 0.3),
            Rule("lines", never, lines > 0.3),
            Rule("word_length", length.between(4, 6), ~length.between(3, 7)),
            Rule("clean", (symbols <= 0.05) & (repetition <= 0.2) & (capitals <= 0.2) & (lines <= 0.25), never)]


def _repeated_words(n: Column) -> tuple[Column, Column, Column]:
    """Expressions for the words that lie in repeated three-word windows.

    Each window becomes one long: its hash with the window's position in the
    low bits.  After sorting, equal windows are neighbours.  The position takes
    only as many bits as the text needs, so at least 43 hash bits remain for
    texts of up to a million words.
    """
    low = F.col("_low")
    word = F.col("_words")
    windows = F.transform(
        F.slice(word, 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2))
        .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint")))
    ordered = F.col("_windows")

    def same(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y).between(F.lit(0), low)

    repeated = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1)))
    starts = F.sort_array(F.transform(F.col("_repeated"), lambda x: x.bitwiseAND(low)))
    start = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate(
        starts, start,
        lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n")),
        lambda a: a["n"])
    return F.sort_array(windows), repeated, covered


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each input row as ``doc`` with the counts that the rules read.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (``#*$%&|<>``), ``n_capitals``, ``n_lines`` (with a word), ``n_dup_lines``
    (of those, equal to an earlier one) and ``n_repeat_words`` (words in
    three-word windows that occur twice or more, the first included).  A null
    text counts as empty.
    """
    content = F.coalesce(F.col("doc")[text], F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("_words")
    windows, repeated, covered = _repeated_words(n)
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(n))) - 1
    return (as_rows(docs)
            .withColumns({"_words": words(content), "_lines": lines,
                          "n_symbols": F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("bigint"),
                          "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")).cast("bigint")})
            .withColumns({"_low": low, "n_words": n.cast("bigint"),
                          "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
                          "n_lines": F.size("_lines").cast("bigint"),
                          "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")})
            .withColumn("_windows", windows)
            .withColumn("_repeated", repeated)
            .withColumn("n_repeat_words", covered)
            .drop("_words", "_lines", "_low", "_windows", "_repeated"))


def with_votes(counted: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``votes``: per rule 1 for good, -1 for bad, 0 for no vote."""
    return counted.withColumn("votes", F.array(*[
        F.when(r.bad, -1).when(r.good, 1).otherwise(0).cast("tinyint") for r in rules]))


def good_probability(model: VoteModel, votes: Column) -> Column:
    """Posterior probability that a document with these votes is good."""
    log_odds = F.lit(math.log(model.good_share / (1 - model.good_share)))
    for i, (good, bad) in enumerate(zip(model.on_good, model.on_bad, strict=True)):
        log_odds = log_odds + F.element_at(F.array(*[F.lit(math.log(g / b)) for g, b in zip(good, bad, strict=True)]),
                                           votes[i].cast("int") + 2)
    return 1 / (1 + F.exp(-log_odds))


def fit(voted: DataFrame, n_rules: int, steps: int = 25, tolerance: float = 1e-3) -> VoteModel:
    """Estimate the vote model by expectation-maximisation.

    Starts from eight good documents in ten and from rules that mostly
    abstain and are seldom wrong.  An empty table leaves this start as it is.
    """
    patterns = stored(voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).coalesce(1), "votes")
    model = VoteModel(0.8, ((0.02, 0.38, 0.6),) * n_rules, ((0.3, 0.6, 0.1),) * n_rules)
    good = F.col("n") * F.col("p")
    sums = [F.sum(F.when(F.col("votes")[i] == v, x)).alias(f"{name}{i}{v}")
            for i in range(n_rules) for v in (-1, 0, 1) for name, x in (("good", good), ("bad", F.col("n") - good))]

    for _ in range(steps):
        seen = patterns.withColumn("p", good_probability(model, F.col("votes"))).agg(*sums).first()

        def shares(name: str, i: int, before: tuple[float, float, float]) -> tuple[float, ...]:
            # The former shares weigh as much as one document.
            counts = [(seen[f"{name}{i}{v}"] or 0.0) + b for v, b in zip((-1, 0, 1), before, strict=True)]
            return tuple(c / sum(counts) for c in counts)

        n_good, n_bad = (sum(seen[f"{name}0{v}"] or 0.0 for v in (-1, 0, 1)) for name in ("good", "bad"))
        new = VoteModel((n_good + model.good_share) / (n_good + n_bad + 1),
                        tuple(shares("good", i, s) for i, s in enumerate(model.on_good)),
                        tuple(shares("bad", i, s) for i, s in enumerate(model.on_bad)))
        moved = max(abs(x - y) for a, b in zip(new.on_good + new.on_bad, model.on_good + model.on_bad, strict=True)
                    for x, y in zip(a, b, strict=True))
        model = new
        if moved < tolerance:
            break
    return model


def rate_documents(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None,
                   min_probability: float = 0.5, keep_columns: list[str] | None = None) -> DataFrame:
    """Judge every row: ``doc``, its counts, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated windows; they are never kept.  Null and blank texts have
    no words and fail it.  Equal texts get equal verdicts, repeated rows are
    judged one by one, and an empty table gives an empty result.
    ``keep_columns`` limits what ``doc`` carries to the result.
    """
    rules = default_rules() if rules is None else rules
    voted = with_votes(with_counts(docs, text), rules)
    if keep_columns is not None:
        voted = voted.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]))
    voted = stored(voted, "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    model = fit(voted, len(rules))
    return (voted.withColumns({"base_failed": failed, "p_good": good_probability(model, F.col("votes"))})
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)))
