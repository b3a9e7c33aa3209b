"""Quality classifier: a sparse ensemble of rules over statistics of a text.

A random forest of shallow trees is fitted to labelled texts. Every path from a
root is a rule, the conjunction of its splits. A lasso logistic regression over
the rules keeps the few that matter, and these are compiled into one Spark column
expression, so scoring a corpus needs no model object and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored, whole_text

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


def statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a whole text; all are 0 for the empty text."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda others: F.length(F.regexp_replace(text, others, "")) / size
    words = F.split(F.btrim(text), r"\s+")
    n_words = F.size(words)
    return {
        "log_chars": F.log1p(F.length(text).cast("double")),
        "symbol_share": share(r"[\p{L}\p{N}\s.,;:'\"()-]+"),
        "upper_share": share(r"[^\p{Lu}]+"),
        "digit_share": share(r"[^0-9]+"),
        "line_share": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))) / size,
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "log_words": F.log1p(n_words.cast("double")),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability that a text is good."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self, columns: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions, columns), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(conditions: tuple[Condition, ...], columns: dict[str, Column]) -> Column:
    holds = F.lit(True)
    for name, side, threshold in conditions:
        holds = holds & (columns[name] <= threshold if side == "<=" else columns[name] > threshold)
    return holds


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path from a root in a Spark forest's description, as a rule with one bound per statistic and side."""
    rules, path = {}, []
    for line in description.splitlines():
        split = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if re.match(r" *Tree \d+", line):
            path = []
        elif split:
            depth = len(split[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(split[2])], split[3], float(split[4])))]
            tightest = {}
            for _, (name, side, threshold) in path:
                best = min if side == "<=" else max
                tightest[name, side] = best(threshold, tightest.get((name, side), threshold))
            rules[tuple(sorted((n, s, t) for (n, s), t in tightest.items()))] = None
    return list(rules)


def fit_rules(
    labelled: DataFrame, label: str, names: list[str], trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> RuleEnsemble:
    """The ensemble for rows of ``names`` (doubles) and a 0/1 ``label``.

    With rows of one class only, or none, every text scores that class's share
    of the rows (smoothed; one half without rows).
    """
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)))
    rows = VectorAssembler(inputCols=names, outputCol="_statistics").transform(labelled)
    forest = RandomForestClassifier(
        featuresCol="_statistics", labelCol=label, numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=5,
        featureSubsetStrategy="onethird", seed=seed,
    ).fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)))
    held = [_holds(r, {n: F.col(n) for n in names}).cast("double").alias(f"r{i}") for i, r in enumerate(rules)]
    hits = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="_rules").transform(
        labelled.select(label, *held)
    )
    lasso = LogisticRegression(
        featuresCol="_rules", labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100
    ).fit(hits)
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(lasso.intercept, tuple((r, w) for r, w in zip(rules, weights) if w))


def training_sample(docs: DataFrame, labels: DataFrame, doc_id: str, max_rows: int) -> DataFrame:
    """``docs`` joined to at most ``max_rows`` rows of ``labels``, chosen by a hash of their ids."""
    chosen = labels.orderBy(F.xxhash64(doc_id), doc_id).limit(max_rows)
    return docs.join(F.broadcast(chosen), doc_id)  # bounded by max_rows


def score_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    threshold: float = 0.7, max_training_rows: int = 20_000,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted``, 1 from ``threshold`` on.

    Learns from the rows of ``labels`` (``doc_id`` and a 0/1 ``label``; NULL
    labels are left out), at most ``max_training_rows`` of them. NULL texts are
    scored as empty ones. An empty table gives an empty result; columns named
    ``score`` and ``predicted`` are replaced.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(doc_id, F.col(label).cast("double").alias("_label"))
    names = list(statistics(F.lit("")))
    sample = training_sample(docs.select(doc_id, text), known, doc_id, max_training_rows)
    described = sample.select("_label", *(c.cast("double").alias(n) for n, c in statistics(whole_text(text)).items()))
    rules = fit_rules(stored(described, "quality-sample"), "_label", names)
    # Generated columns: a filter on the result stays above them, so each statistic is computed once per text.
    columns = {n: F.col(f"_stat_{n}") for n in names}
    described = F.struct(*(c.cast("double").alias(f"_stat_{n}") for n, c in statistics(whole_text(text)).items()))
    return (
        docs.drop("score", "predicted")
        .select("*", F.inline(F.array(described)))
        .withColumn("score", rules.score(columns))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        .drop(*(f"_stat_{n}" for n in names))
    )
