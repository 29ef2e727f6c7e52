"""Quality filter by weak supervision: rules vote or abstain, and votes are weighed.

Every rule votes good (1), bad (-1) or abstains (0).  Expectation-maximisation
estimates from how the rules agree over all documents, without labels, how often
each rule passes good documents and how often it catches bad ones; a document's
posterior probability of being good decides.  The two rates differ: most bad
documents break one or two rules only, so a pass says less than a catch.  Votes are counted by pattern first, so the estimate works on at most
``3 ** rules`` counts however many documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.tables import WORD, read
from chunkwise.plans.store import RunStore

#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 8
#: A word of letters, in brackets or quotes perhaps, with two marks after it at most.
#: Scripts without spaces have whole sentences as words, so their marks may stand inside.
PLAIN_WORD = r"""(?<!\S)["'(\u00ab\u201c]?\p{L}[\p{L}\p{M}'\u2019\u3001-\u301f\uff01-\uff1f-]*+(?:[.,;:?!]?["')\u00bb\u201d]?|["')\u00bb\u201d][.,;:?!])(?!\S)"""


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text holds twice or more."""
    def among(hashes: Column) -> Column:
        marked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = lambda a: F.array_sort(F.transform(
            F.filter(a, lambda s, k: (s["h"] == F.get(a, k - 1)["h"]) | (s["h"] == F.get(a, k + 1)["h"])),
            lambda s: s["i"]))
        covered = lambda at: F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"])
        # transform over a one-element array names the sorted array, so it is made once.
        return F.element_at(F.transform(F.array(marked), lambda a: covered(repeats(a))), 1)

    def within(word_hashes: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(word_hashes) - (window - 1)),
                             lambda i: F.xxhash64(F.slice(word_hashes, i, window)))
        return F.element_at(F.transform(F.array(hashes), lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), among(h)).otherwise(F.lit(0))), 1)

    return F.when(F.size(words) > window, F.element_at(F.transform(
        F.array(F.transform(words, lambda w: F.xxhash64(w))), within), 1)).otherwise(F.lit(0))


def measured(documents: DataFrame) -> DataFrame:
    """doc_id with the counts that the rules look at; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    first = documents.select(
        "doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit(r"[!?]{2}|!(?=\s)")).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
        F.transform(F.array(lines), lambda a: F.struct(
            F.size(a).cast("long").alias("n"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("dup")))[0]
        .alias("lines"))
    return first.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.col("lines.dup").alias("n_dup_lines"), repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        "n_upper", "n_shouts", "n_plain_words", F.col("lines.n").alias("n_lines"))


def _vote(value: Column, good_to: float, bad_from: float) -> Column:
    return F.when(value >= bad_from, -1).when(value <= good_to, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """The votes, from the columns of ``measured``: each says from where on a share is bad."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    chars = F.greatest(F.col("word_chars"), F.lit(1)).cast("double")
    length = F.col("word_chars") / words
    return {
        "symbols": _vote(F.col("n_symbols") / words, 0.05, 0.3),
        "repeated_lines": _vote(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.3),
        "repeated_words": _vote(F.col("n_repeat_words") / words, 0.1, 0.25),
        "capitals": _vote(F.col("n_upper") / chars, 0.15, 0.4),
        "shouting": _vote(F.col("n_shouts") / words, 0.03, 0.2),
        "marks": _vote(1 - F.col("n_plain_words") / words, 0.15, 0.4),
        "word_length": F.when((length < 2) | (length > 20), -1).when(length.between(3, 12), 1).otherwise(0),
    }


def fit_votes(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 100, prior: float = 0.85,
              passes: float = 0.9, catches: float = 0.25) -> tuple[float, list[tuple[float, float]]]:
    """The share of good documents and how often each rule is right, from counted vote patterns.

    A rule's two rates are the share of good documents that it passes and of bad
    ones that it catches, where it votes.  ``prior``, ``passes`` and ``catches``
    are the first guesses.  Rules pass 0.6 of the good documents at least, and
    more of them than of the bad ones, which fixes which class is the good one.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    rates, total = [(passes, catches)] * n_rules, sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        good = 0.0
        passed, of_good, caught, of_bad = ([x] * n_rules for x in (1.0, 1 / passes, 1.0, 1 / catches))
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-log_odds(votes, prior, rates)))
            good += n * p
            for k, v in enumerate(votes):
                if v:
                    of_good[k] += n * p
                    of_bad[k] += n * (1 - p)
                    passed[k] += n * p * (v > 0)
                    caught[k] += n * (1 - p) * (v < 0)
        prior = min(0.98, max(0.02, good / total))
        right = [min(0.999, max(0.6, a / b)) for a, b in zip(passed, of_good, strict=True)]
        rates = [(r, min(0.99, max(1.01 - r, a / b))) for r, a, b in zip(right, caught, of_bad, strict=True)]
    return prior, rates


def log_odds(votes, prior: float, rates: Sequence[tuple[float, float]]):
    """Log odds of a good document, from vote numbers or from vote columns."""
    odds = math.log(prior / (1 - prior))
    for vote, (passes, catches) in zip(votes, rates, strict=True):
        up, down = math.log(passes / (1 - catches)), math.log((1 - passes) / catches)
        odds = vote * vote * ((up + down) / 2) + vote * ((up - down) / 2) + odds  # up for 1, down for -1
    return odds


def judge_quality(documents: DataFrame, rules: dict[str, Column] | None = None,
                  keep_from: float = 0.5) -> DataFrame:
    """Every document with its counts, ``base_failed``, the posterior ``quality`` and ``kept``.

    Documents of fewer than 20 words, or with over 30% of their words in repeated
    windows, fail outright.  An empty table gives an empty result.
    """
    rules = rules or default_rules()
    voted = RunStore(documents.sparkSession, "votes").write(
        measured(documents).withColumn("votes", F.array(*rules.values())), "votes")
    counted = voted.groupBy("votes").count().collect()  # at most 3 ** rules rows
    prior, rates = fit_votes([(r["votes"], r["count"]) for r in sorted(counted)])
    odds = log_odds([F.col("votes")[k] for k in range(len(rules))], prior, rates or [(0.5, 0.5)] * len(rules))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (voted.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the default rules on every document."""
    return judge_quality(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
