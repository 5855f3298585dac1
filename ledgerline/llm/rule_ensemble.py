"""A quality classifier made of rules.

Shallow trees are grown on text statistics of labelled examples. Every path in
them is a rule, a conjunction of threshold conditions; a logistic regression
with an L1 penalty gives most rules no weight, and the rest become one Spark
column expression. Scoring needs no model library and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import cut_lineage
from ledgerline.llm.text_stats import bind, repeated_lines, words

_CONDITION = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
Condition = tuple[str, str, float]


def features(text: Column) -> dict[str, Column]:
    """Statistics of a text that do not depend on its language; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    return {
        "log_chars": F.log(size.cast("double")),
        "symbols": count("[#*$%&|<>@^~=_]"),
        "capitals": count(r"\p{Lu}"),
        "digits": count("[0-9]"),
        "marks": count("[!?;:]"),
        "stutter": bind(
            words(text),
            lambda held: F.size(F.filter(held, lambda w, i: F.coalesce(w == F.get(held, i - 1), F.lit(False))))
            / F.greatest(F.size(held), F.lit(1)),
        ),
        "word_chars": size / (F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]+")) + 1),
        "old_lines": repeated_lines(text) / (F.regexp_count(text, F.lit("\n")) + 1),
    }


def paths(tree: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path of a tree, to inner nodes too, from its printed form. The tightest threshold per side is kept."""
    found: set[tuple[Condition, ...]] = set()
    above: list[Condition] = []
    depths: list[int] = []
    for line in tree.splitlines():
        m = _CONDITION.match(line)
        if not m:
            continue
        depth = len(m[1])
        while depths and depths[-1] >= depth:
            depths.pop()
            above.pop()
        depths.append(depth)
        above.append((names[int(m[3])], m[4], float(m[5])))
        tight: dict[tuple[str, str], float] = {}
        for name, side, limit in above:
            pick = min if side == "<=" else max
            tight[name, side] = pick(limit, tight.get((name, side), limit))
        found.add(tuple(sorted((name, side, limit) for (name, side), limit in tight.items())))
    return found


def holds(rule: tuple[Condition, ...], value: Column | None = None) -> Column:
    """Whether a rule's conditions all hold, on columns or on the fields of ``value``."""
    out = F.lit(True)
    for name, side, limit in rule:
        x = F.col(name) if value is None else value[name]
        out = out & ((x <= limit) if side == "<=" else (x > limit))
    return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self, text: Column) -> Column:
        """The score of a text column, with every statistic computed once."""
        held = F.struct(*(c.cast("double").alias(n) for n, c in features(text).items()))

        def total(value: Column) -> Column:
            out = F.lit(self.intercept)
            for weight, rule in self.rules:
                out = out + F.when(holds(rule, value), F.lit(weight)).otherwise(F.lit(0.0))
            return 1 / (1 + F.exp(-out))

        return bind(held, total)


def fit_rule_ensemble(
    examples: DataFrame, text_col: str = "text", label_col: str = "label", trees: int = 20, depth: int = 3,
    penalty: float = 0.001, seed: int = 7,
) -> RuleEnsemble:
    """Learn rules and weights from examples labelled 0 or 1.

    Rows without a label are left out. Without examples of both labels there are no rules, and every text gets the
    share of label 1 (one half without any example), a little inside 0 and 1.
    """
    table = features(F.col(text_col))
    names = list(table)
    rows = cut_lineage(
        examples.where(F.col(label_col).isNotNull()).select(
            F.col(label_col).cast("double").alias("label"), *(c.cast("double").alias(n) for n, c in table.items())
        )
    )
    total, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, total):
        share = (ones + 1) / (total + 2)
        return RuleEnsemble(math.log(share / (1 - share)), [])
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="3", seed=seed, minInstancesPerNode=5
    ).fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = sorted(set().union(*(paths(t.toDebugString, names) for t in forest.trees)))
    if not rules:
        share = (ones + 1) / (total + 2)
        return RuleEnsemble(math.log(share / (1 - share)), [])
    fired = rows.select("label", *(holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    vectors = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(fired)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, standardization=False).fit(
        cut_lineage(vectors.select("label", "features"))
    )
    weights = fitted.coefficients.toArray()
    return RuleEnsemble(float(fitted.intercept), [(float(w), r) for w, r in zip(weights, rules) if w])


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, most: int = 20_000, held_out: int = 2
) -> DataFrame:
    """Texts and labels to learn from: at most ``most`` rows, drawn by a hash of the id.

    Ids whose CRC-32 leaves ``held_out`` when divided by 4 are kept for measuring.
    """
    learn = labels.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) != held_out)
    drawn = learn.where(F.col(label_col).isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    picked = drawn.select(F.col("doc_id").alias("_id"), F.col(label_col).alias("label"))
    # The bound above keeps the broadcast small, and documents are read once without a shuffle.
    return docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "label")
