"""Text quality as a sparse ensemble of rules over text statistics.

Shallow trees, fitted on labelled texts, propose conjunctions such as "few distinct words and many capitals".
A logistic model with an L1 penalty keeps and weighs the useful ones. The result is one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.sampling import last_drawn
from shopflow.llm.storage import stored

SAMPLE = 20_000  # labelled texts to learn from, about
TREES, DEPTH = 20, 3
PENALTY = 0.0005

#: Characters whose share of a text's bytes is a statistic.
CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#$%&*+<=>@[]^_`{}~\\",
    "exclamations": b"!",
    "bars": b"|",
    "breaks": b"\n",
    "stops": b".,;:?",
}
STATISTICS = [*CHARACTERS, "words", "letters_a_word", "distinct_words", "repeated_words"]


def statistics(text: str | None) -> list[float]:
    """The STATISTICS of a whole text; all are 0 for a null text and for one without words."""
    text = text or ""
    words = text.lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = [float(seen[list(c)].sum()) / len(raw) for c in CHARACTERS.values()]
    n = len(words)
    return [*shares, float(n), len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n]


def text_statistics(text: Column) -> Column:
    """A struct of the STATISTICS of a text column."""

    @F.pandas_udf(", ".join(f"{n} double" for n in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS, dtype=float)

    return measure(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds: (statistic, whether at most or above, bound)."""

    bounds: tuple[tuple[str, str, float], ...]

    def column(self, statistics: Column) -> Column:
        out = F.lit(True)
        for name, side, bound in self.bounds:
            out = out & (statistics[name] <= bound if side == "<=" else statistics[name] > bound)
        return out.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: Column) -> Column:
        """The score as an expression over a struct of ``text_statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + rule.column(statistics) * weight
        return 1 / (1 + F.exp(-total))


def _paths(tree: str, names: list[str]) -> list[Rule]:
    """Every path from the root of a tree, written by Spark as indented text, to a node below it."""
    rules, path = [], []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (.+)\)", line):
            depth = len(found[1])
            path = [(d, b) for d, b in path if d < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.append(Rule(tuple(sorted({b for _, b in path}))))
    return rules


def fit_quality(labelled: DataFrame, sample: int = SAMPLE) -> RuleEnsemble:
    """Learn from ``labelled(doc_id, text, quality)``: rows of quality 0 or 1; others teach nothing.

    About ``sample`` whole texts are read, chosen by a hash of doc_id, or of the text where that is null. If all have one label, every score is near that label;
    without labels nothing speaks against a text, and every score is near 1.
    """
    labelled = labelled.where("quality in (0, 1)")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(5))).otherwise(F.xxhash64("doc_id", F.lit(5)))
    draw = key <= last_drawn(sample, labelled.count())
    rows = stored(
        labelled.where(draw).select(F.col("quality").cast("double").alias("label"), text_statistics(F.col("text")).alias("s"))
        .select("label", "s.*"),
        "quality-sample",
    ).coalesce(4)
    mean = rows.agg(F.avg("label")).first()[0]
    if mean in (None, 0.0, 1.0):
        return RuleEnsemble(10.0 if mean is None else 20 * mean - 10, ())
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows).select("label", "features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=1).fit(vectors)
    rules = list(dict.fromkeys(r for t in forest.trees for r in _paths(t.toDebugString, STATISTICS)))
    if not rules:
        return RuleEnsemble(20 * mean - 10, ())
    tested = rows.select("label", array_to_vector(F.array(*[r.column(F.struct(*STATISTICS)) for r in rules])).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(tested)
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(model.intercept, tuple((r, w) for r, w in zip(rules, weights) if w))


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``documents(text, ...)`` with the column ``score``; null and empty texts are scored like any other."""
    measured = documents.withColumn("_statistics", text_statistics(F.col("text")))
    return measured.withColumn("score", model.score(F.col("_statistics"))).drop("_statistics")
