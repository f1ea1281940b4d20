"""A text-quality classifier made of sparse rules.

Shallow trees over text statistics are cut into their paths; each path from the
root to a node is a rule, a conjunction of thresholds. A logistic regression
with a lasso penalty keeps the few rules that matter, and those compile into one
Spark column expression, so that scoring needs no model object.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlake.llm.tables import stored
from ledgerlake.llm.words import text_buffers, text_slices, word_hashes

TREES = 24
DEPTH = 3
PENALTY = 0.002
THRESHOLD = 0.7  # a score from which a document counts as good

BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "exclamation": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "line": b"\n",
}
STATISTICS = ["log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_words", *(f"{x}_share" for x in BYTE_CLASSES), "long_words"]

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, above, threshold), all of which must hold


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Each text's statistics, from all of its bytes and words; all 0 for an empty text."""
    data, starts = text_buffers(column)
    size = np.maximum(np.diff(starts), 1)
    found = {"log_bytes": np.log1p(np.diff(starts))}
    for name, characters in BYTE_CLASSES.items():
        known = np.zeros(256, bool)
        known[list(characters)] = True
        total = np.concatenate(([0], np.cumsum(known[data], dtype=np.int64)))
        found[f"{name}_share"] = np.diff(total[starts]) / size
    hashes, first = word_hashes(column)
    words = np.diff(first)
    some = np.maximum(words, 1)
    found["log_words"] = np.log1p(words)
    found["word_bytes"] = np.diff(starts) / some
    again = np.concatenate(([False], hashes[1:] == hashes[:-1])) if len(hashes) else np.zeros(0, bool)
    again[first[:-1][words > 0]] = False  # a text's first word repeats nothing
    found["repeated_words"] = np.diff(np.concatenate(([0], np.cumsum(again)))[first]) / some
    found["distinct_words"] = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], float) / np.sqrt(some)
    found["long_words"] = (found["word_bytes"] > 12).astype(float)
    return found


def with_statistics(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, beside the statistics of its whole text (null counts as empty)."""

    def run(batches):
        for batch in batches:
            for rows in text_slices(batch.column("row").field("text")):
                some = batch.column("row")[rows]
                found = text_statistics(some.field("text"))
                yield pa.RecordBatch.from_arrays([some, *(pa.array(found[x], pa.float64()) for x in STATISTICS)], ["row", *STATISTICS])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, StructType([*rows.schema, *(StructField(name, DoubleType()) for name in STATISTICS)]))


def tree_rules(description: str) -> set[Rule]:
    """The rules of all trees in a forest's debug string: the path to every node below a root."""
    rules, path = set(), []
    for line in description.splitlines():
        if line.strip().startswith("Tree "):
            path = []
        if m := re.match(r"(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [x for x in path if x[0] < depth] + [(depth, STATISTICS[int(m[3])], m[4] == ">", float(m[5]))]
            tightest: dict[tuple[str, bool], float] = {}
            for _, name, above, value in path:
                known = tightest.get((name, above), value)
                tightest[name, above] = max(known, value) if above else min(known, value)
            rules.add(tuple(sorted((name, above, value) for (name, above), value in tightest.items())))
    return rules


def rule_column(rule: Rule) -> Column:
    """1.0 where all of a rule's conditions hold, else 0.0."""
    return reduce(Column.__and__, [F.col(name) > value if above else F.col(name) <= value for name, above, value in rule]).cast("double")


def fit_rules(labelled: DataFrame, seed: int = 11) -> tuple[float, dict[Rule, float]]:
    """The intercept and the rules with a weight other than 0, from statistics and a column ``label`` (0 or 1).

    Without rows of both labels there are no rules, and the intercept stands for
    the smoothed share of label 1.
    """
    counts = {int(label): n for label, n in labelled.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return float(np.log((good + 1) / (bad + 1))), {}
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled).select("features", "label", *STATISTICS)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, minInstancesPerNode=5, featureSubsetStrategy="onethird").fit(rows.select("features", "label"))
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return float(np.log(good / bad)), {}
    tested = labelled.select(F.array(*map(rule_column, rules)).alias("held"), "label")
    from pyspark.ml.functions import array_to_vector

    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(tested.select(array_to_vector("held").alias("features"), "label"))
    weights = fitted.coefficients.toArray()
    return float(fitted.intercept), {rule: float(w) for rule, w in zip(rules, weights) if abs(w) > 1e-6}


def score_column(intercept: float, rules: dict[Rule, float]) -> Column:
    """The chance of label 1 as one expression over the statistics."""
    total = reduce(Column.__add__, [rule_column(rule) * weight for rule, weight in rules.items()], F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def _fit(table: DataFrame, labels: DataFrame) -> tuple[float, dict[Rule, float]]:
    """Rules from the statistics of labelled documents; null labels are left out and of repeated ones the largest counts."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    return fit_rules(stored(table.join(known, "doc_id").select("label", *STATISTICS), "labelled-statistics"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns, learned from all labelled documents.

    Null and empty texts are scored by their statistics like any other; repeated
    rows share their fate.
    """
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = _fit(with_statistics(labelled).select("row.doc_id", *STATISTICS), labels)
    return with_statistics(docs).where(score_column(*model) >= least).select("row.*")


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Every document's quality score, learned from the labelled documents that are not held out.

    ``held_out`` is a boolean expression over doc_id. ``labels`` has doc_id and
    quality; null labels are left out and of repeated ones the largest counts.
    Repeated documents have a row each, an empty text is scored by its statistics
    like any other, and an empty table gives no rows. Columns: doc_id, held_out,
    score, predicted.
    """
    table = with_statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).select("row.doc_id", *STATISTICS)
    table = stored(table, "text-statistics").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = _fit(table.where(~F.col("held_out")), labels)
    return table.withColumn("score", score_column(*model)).select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
