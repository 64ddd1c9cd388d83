"""Quality rules that vote, weighed by how far they can be trusted.

Each rule looks at one trait of a text and votes for it, against it, or
abstains.  No rule has to be passed: a mild objection is outweighed by votes for
the text.  Expectation-maximisation estimates,
without labels, how often each rule's votes are right: texts are weighed by
their probability of being good, votes by how far they agree with those
weights, until both settle.  The votes then give every text a posterior
probability of being good.

All of it is DataFrame work.  Votes of all texts shrink to one row for each
pattern of votes (at most 3 to the power of the number of rules) before the
estimation starts.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = string.ascii_uppercase
MARKS = string.punctuation + string.digits
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# How often votes are believed to be right at first.  Clear defects are seldom
# found in good texts; mild ones (a repeated heading, many figures) often are.
CLEAR, MILD, IN_FAVOUR = 0.9, 0.6, 0.7
# For each trait: the value up to which its rule votes for a text (None: never),
# the value from which it votes against, and how far that vote is believed.  Bad
# texts tend to have one defect and no other, so only traits that differ
# between good and bad texts in general can speak for a text.
RULES = {
    "symbols_per_word": (None, 0.1, CLEAR),
    "repeat_share": (None, 0.15, MILD),
    "capital_share": (None, 0.3, CLEAR),
    "shouts_per_word": (None, 0.2, CLEAR),
    "dup_line_share": (None, 0.2, MILD),
    "word_length": (None, 12.0, CLEAR),
    "sameness": (0.7, 0.85, CLEAR),
    "mark_share": (0.08, 0.12, MILD),
}
VOTES = (-1, 1)
# The share that the first beliefs keep in every estimate.  A fixed number of
# texts instead would fade in a large corpus.
BELIEF = 0.7
HIGHEST_ACCURACY = 0.98
MAX_ROUNDS = 30


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_traits(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at, for whole texts (null: no words)."""
    text = F.col("text")
    windows = F.expr(f"transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW})))")
    # Places of windows that occur twice or more, in text order; each covers the
    # words up to the next such place, eight at most.
    repeated = F.expr("""
        transform(filter(transform(sequence(0, size(sorted) - 1), i -> named_struct(
            'at', sorted[i].at,
            'twice', coalesce(get(sorted, i - 1).hash = sorted[i].hash, false)
                  or coalesce(get(sorted, i + 1).hash = sorted[i].hash, false))), w -> w.twice), w -> w.at)""")
    covered = F.expr(f"""
        aggregate(places, named_struct('n', 0L, 'end', 0), (s, at) -> named_struct(
            'n', s.n + at + {WINDOW} - greatest(at, s.end), 'end', at + {WINDOW}), s -> s.n)""")
    return (
        docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
        .select("doc_id", "text", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
                F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
        .select("doc_id", "words",
                F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                _occurrences(text, SYMBOLS).cast("long").alias("n_symbols"),
                _occurrences(text, CAPITALS).cast("long").alias("n_capitals"),
                _occurrences(text, "!").cast("long").alias("n_shouts"),
                _occurrences(text, MARKS).cast("long").alias("n_marks"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"))
        .withColumn("windows", F.when(F.size("words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
        .drop("words")
        .withColumn("sorted", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .drop("windows")
        .withColumn("places", F.when(F.col("sorted").isNotNull(), F.sort_array(repeated)))
        .drop("sorted")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .drop("places")
    )


def with_votes(traits: DataFrame) -> DataFrame:
    """Adds ``votes``: 1 for, -1 against, 0 abstains, in the order of ``RULES``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    values = {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "shouts_per_word": F.col("n_shouts") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "word_length": F.col("word_chars") / words,
        "sameness": 1 - F.col("n_distinct_words") / words,
        "mark_share": F.col("n_marks") / F.greatest(F.col("word_chars"), F.lit(1)),
    }
    return traits.withColumn("votes", F.array(*[
        F.when(values[name] >= bad, -1).when(F.lit(good is not None) & (values[name] <= F.lit(good)), 1).otherwise(0)
        for name, (good, bad, _) in RULES.items()]))


def posterior(accuracies: list[dict[int, float]]) -> Column:
    """Probability that a text with these ``votes`` is good; one half if no rule votes."""
    odds = F.lit(0.0)
    for i, accuracy in enumerate(accuracies):
        for vote, right in accuracy.items():
            odds = odds + F.when(F.col("votes")[i] == vote, vote * math.log(right / (1 - right))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(voted: DataFrame) -> list[dict[int, float]]:
    """How often each rule is right when it votes for a text, and when it votes against one.

    Votes are taken to be no worse than a guess.  Only the mix of votes counts,
    not the number of texts.
    """
    patterns = stored(voted.groupBy("votes").count(), "vote-patterns")
    first = [{-1: against, 1: IN_FAVOUR} for _, _, against in RULES.values()]
    accuracies = first
    for _ in range(MAX_ROUNDS):
        agreeing = {1: F.col("good"), -1: 1 - F.col("good")}
        sums = patterns.withColumn("good", posterior(accuracies)).agg(*[
            F.coalesce(F.sum(F.when(F.col("votes")[i] == v, F.col("count") * weight)), F.lit(0.0)).alias(f"{name}_{i}_{v}")
            for i in range(len(RULES)) for v in VOTES
            for name, weight in (("right", agreeing[v]), ("cast", F.lit(1.0)))]).first()
        updated = [{v: min(HIGHEST_ACCURACY, max(0.5, BELIEF * first[i][v] + (1 - BELIEF)
                                                 * sums[f"right_{i}_{v}"] / sums[f"cast_{i}_{v}"]))
                    if sums[f"cast_{i}_{v}"] else first[i][v] for v in VOTES}
                   for i in range(len(RULES))]
        moved = max(abs(a[v] - b[v]) for a, b in zip(updated, accuracies) for v in VOTES)
        accuracies = updated
        if moved < 1e-3:
            break
    return accuracies


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, verdict and posterior quality of every document.

    ``base_failed`` marks texts that are too short or repeat themselves; they
    are never ``kept``.  Of the others those are kept whose posterior
    probability of being good is at least one half.  Null texts have no
    words.  One row comes out for each row that goes in.
    """
    voted = stored(with_votes(text_traits(docs)), "votes")
    accuracies = estimate_accuracies(voted.where(F.col("n_words") >= MIN_WORDS))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (
        voted.withColumn("base_failed", failed).withColumn("posterior", posterior(accuracies))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (F.col("posterior") >= 0.5)).alias("kept"), "posterior")
    )
