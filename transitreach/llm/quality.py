"""Text quality from a sparse ensemble of rules over text statistics.

Shallow trees propose rules: every path from a root is a conjunction of thresholds. A logistic
regression with a lasso penalty keeps the few that matter (Friedman and Popescu, "Predictive
Learning via Rule Ensembles", 2008). The fitted model is one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.llm.grouping import written
from transitreach.llm.word_codes import SPACED, word_slices

STATISTICS = ("n_words", "word_bytes", "upper", "digits", "marks", "wide", "lines", "distinct_words", "most_frequent",
              "repeated_neighbours", "distinct_pairs", "single_marks")

#: Labelled texts that training uses.
MOST_TEXTS = 20_000

_KINDS = {"upper": range(65, 91), "digits": range(48, 58), "wide": range(128, 256), "lines": [10],
          "marks": [b for b in range(33, 127) if not chr(b).isalnum()]}


def _statistics(texts: pa.Array) -> pa.Array:
    """Shares and means that describe each text; all are 0 for a text without words."""
    parts = []
    for _, _, words in word_slices(texts, SPACED):
        ends = words.texts[1:]
        rows = len(ends)
        out = {name: np.zeros(rows) for name in STATISTICS}
        size = np.maximum(1, np.diff(words.texts))
        for name, kind in _KINDS.items():
            member = np.zeros(256, bool)
            member[list(kind)] = True
            sums = np.append(0, np.cumsum(member[words.data]))
            out[name] = (sums[ends] - sums[words.texts[:-1]]) / size
        codes, count = words.codes(), np.diff(words.bounds)
        length = words.ends - words.starts
        lengths = np.append(0, np.cumsum(length))
        alone = np.append(0, np.cumsum((length == 1) & _marks()[words.data[words.starts]]))
        out["n_words"] = count.astype(float)
        out["word_bytes"] = (lengths[words.bounds[1:]] - lengths[words.bounds[:-1]]) / np.maximum(1, count)
        out["single_marks"] = (alone[words.bounds[1:]] - alone[words.bounds[:-1]]) / np.maximum(1, count)
        for t in np.flatnonzero(count):
            own = codes[words.bounds[t]: words.bounds[t + 1]]
            times = np.unique(own, return_counts=True)[1]
            out["distinct_words"][t] = len(times) / len(own)
            out["most_frequent"][t] = times.max() / len(own)
            if len(own) > 1:
                out["repeated_neighbours"][t] = (own[1:] == own[:-1]).mean()
                out["distinct_pairs"][t] = len(np.unique(own[1:] * np.uint64(3) + own[:-1])) / (len(own) - 1)
        parts.append(np.stack([out[name] for name in STATISTICS], 1))
    table = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(STATISTICS))


def _marks() -> np.ndarray:
    """Which bytes are ASCII punctuation or symbols."""
    member = np.zeros(256, bool)
    member[_KINDS["marks"]] = True
    return member


def text_statistics(text: Column) -> Column:
    """A struct of the statistics of a text. Null and empty texts have zeros."""
    return F.arrow_udf(_statistics, ", ".join(f"{name} double" for name in STATISTICS))(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, "<=" or ">", threshold)."""

    terms: tuple[tuple[str, str, float], ...]

    def column(self, statistics: Column) -> Column:
        holds = F.lit(True)
        for name, side, limit in self.terms:
            holds &= statistics[name] <= limit if side == "<=" else statistics[name] > limit
        return holds


def tree_rules(description: str) -> list[Rule]:
    """Every path, inner ones included, of the trees in a forest's debug string, without repeats."""
    rules, path = {}, []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if found := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line):
            path = [p for p in path if p[0] < depth]
            path.append((depth, (STATISTICS[int(found[1])], found[2], float(found[3]))))
            rules[Rule(tuple(term for _, term in path))] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules whose sum is the log-odds of good quality."""

    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: Column) -> Column:
        """Chance of good quality, 0 to 1, as one expression over a struct of statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total += F.when(rule.column(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def learn_quality(labelled: DataFrame, text_column: str = "text", label_column: str = "quality", trees: int = 20,
                  depth: int = 3, lasso: float = 0.001, most_texts: int = MOST_TEXTS) -> RuleEnsemble:
    """Fit rules on texts labelled 1 (good) or 0 (poor).

    About ``most_texts`` texts are used, chosen by a hash of the text. Rows without a label or a
    text teach nothing. If only one label occurs, every text gets that label's score.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("double").alias("label")) \
        .filter("text is not null and label in (0, 1)")
    total, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        return RuleEnsemble(10.0 if good or not total else -10.0, ())
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * min(1.0, most_texts / total))
    described = written(sample.select("label", text_statistics(F.col("text")).alias("s")).select("label", "s.*"),
                        "quality-sample")
    weighted = described.withColumn("weight", F.when(F.col("label") == 1, total / (2 * good))
                                    .otherwise(total / (2 * (total - good))))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(weighted)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, weightCol="weight").fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(float(np.log(good / (total - good))), ())
    statistics = F.struct(*STATISTICS)
    held = described.select("label", *[rule.column(statistics).cast("double").alias(f"rule_{i}")
                                       for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(held)
    return RuleEnsemble(float(model.intercept), tuple(
        (rule, float(weight)) for rule, weight in zip(rules, model.coefficients.toArray()) if weight))


def with_quality(documents: DataFrame, model: RuleEnsemble, text_column: str = "text",
                 result_column: str = "quality_score") -> DataFrame:
    """Add the score of every text. All rows and columns stay; a column of that name is replaced."""
    described = documents.withColumn("_text_statistics", text_statistics(F.col(text_column)))
    return described.withColumn(result_column, model.score(F.col("_text_statistics"))).drop("_text_statistics")
