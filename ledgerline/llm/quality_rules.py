"""Text quality from rules that vote, weighted by what their agreement says about them.

Every rule calls a text good or bad or abstains. No labels are needed: texts are
grouped by their votes, and expectation-maximisation over these few groups
estimates how often each rule is right when it votes. A text's probability of
being good follows from its votes. Rules that look for one fault say nothing
about texts without it, so one fault is not outvoted by the absence of others.
All work on texts is done with built-in Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import cut_lineage
from ledgerline.llm.text_stats import bind, repeated_lines, repeated_words, words

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Votes bad if ``bad`` holds, else good if ``good`` holds, else abstains; SQL conditions on the statistics."""

    name: str
    bad: str = "false"
    good: str = "false"


RULES = [
    Rule("symbols", bad="n_symbols * 5 > n_words"),
    Rule("word_length", bad="NOT word_chars BETWEEN 2 * n_words AND 14 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines * 3 > n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words * 2 > n_words"),
    Rule("shouting", bad="n_shouted * 5 > n_words"),
    Rule("plain_prose", good="n_symbols * 50 <= n_words AND n_repeat_words * 4 <= n_words AND n_shouted * 20 <= n_words"),
    Rule("long_prose", good="n_words >= 200 AND n_symbols * 20 <= n_words AND n_repeat_words * 10 <= n_words"),
]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts that the rules use, of every row; NULL texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    of_words = bind(
        words(text),
        lambda held: F.struct(
            F.size(held).cast("long").alias("n_words"),
            F.length(F.array_join(held, "")).cast("long").alias("word_chars"),
            repeated_words(held).alias("n_repeat_words"),
        ),
    )
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        of_words.alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}{3,}")).cast("long").alias("n_shouted"),
        (F.regexp_count(text, F.lit("\n")) + 1).cast("long").alias("n_lines"),
        repeated_lines(text).alias("n_dup_lines"),
    ).select("doc_id", "w.*", "n_symbols", "n_shouted", "n_lines", "n_dup_lines")


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 for an abstention."""
    return F.when(F.expr(rule.bad), -1).when(F.expr(rule.good), 1).otherwise(0)


FIRST_GUESS = 0.8


def log_odds(accuracy: Sequence[float], votes: Sequence[int]) -> float:
    """Log odds that a text with these votes is good; good and bad texts are equally likely before any vote."""
    return sum(v * math.log(a / (1 - a)) for a, v in zip(accuracy, votes))


def fit_votes(groups: Sequence[tuple[Sequence[int], int]], rules: int, trust: float = 0.1, steps: int = 200) -> list[float]:
    """How often each rule is right when it votes, from vote groups ``(votes, texts)``.

    The first guess counts as ``trust`` times the votes a rule has cast, whatever the size of the corpus, and a rule is
    taken to be right in more than half the cases; both settle which texts "good" means. A rule that never votes keeps
    the first guess.
    """
    accuracy = [FIRST_GUESS] * rules
    for _ in range(steps):
        right, cast = [0.0] * rules, [0.0] * rules
        for votes, n in groups:
            good = 1 / (1 + math.exp(-log_odds(accuracy, votes)))
            for j, v in enumerate(votes):
                if v:
                    right[j] += n * (good if v > 0 else 1 - good)
                    cast[j] += n
        new = [
            max(0.55, (r + trust * n * FIRST_GUESS) / (n + trust * n)) if n else FIRST_GUESS for r, n in zip(right, cast)
        ]
        done = max(abs(a - b) for a, b in zip(new, accuracy)) < 1e-7
        accuracy = new
        if done:
            break
    return accuracy


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    keep_from: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row ``doc_id``, the statistics, ``base_failed``, ``good_probability`` and ``kept``.

    ``base_failed`` holds for texts of fewer than 50 words or with over half their words in repeated runs; they are
    never kept. Others are kept from a probability of ``keep_from``. NULL texts count as empty; repeated rows and NULL
    ids are judged like any other; other columns are ignored; an empty table gives no rows.
    """
    voted = cut_lineage(
        text_statistics(docs, id_col, text_col).select("*", F.array(*(vote(r) for r in rules)).alias("votes"))
    )
    # At most 3 ** len(rules) groups, whatever the number of texts.
    groups = [(r["votes"], r["n"]) for r in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()]
    score = F.lit(0.0)
    for i, accuracy in enumerate(fit_votes(groups, len(rules))):
        score = score + F.lit(math.log(accuracy / (1 - accuracy))) * F.col("votes")[i]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("good_probability", 1 / (1 + F.exp(-score)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= keep_from))
        .drop("votes")
    )
