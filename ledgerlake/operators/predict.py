"""Category suggestions for descriptions no rule or answer covers, learned from categorized history.

A multinomial naive Bayes model over description words, trained and
applied with joins and aggregates. Training is one aggregation of word
counts per category over the labelled ledger rows. Scoring joins each
description's words to those counts and adds log-probabilities per
category:

    score(q, c) = log P(c) - m_q * log(total_c + a * V)
                  + sum over q's words seen with c of log(n(w, c) + a)
                  + (m_q - hits(q, c)) * log(a)

where m_q counts the query's words known to the model, so words never seen
with a category still get the smoothed zero count. When the whole
normalized description occurs in the history, its most frequent category
wins.

Normalization lower-cases, keeps letters only (dropping store numbers and
order codes) and collapses spaces, so case and spacing never change a
suggestion.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import reliable_checkpoint, dimension_rows

# Additive smoothing of word counts.
SMOOTHING = 1.0


def description_key(description) -> F.Column:
    """Lower case, letters only, single spaces."""
    lowered = F.lower(F.coalesce(description, F.lit("")))
    letters = F.regexp_replace(lowered, r"[^\p{L}]+", " ")
    return F.trim(F.regexp_replace(letters, r"\s+", " "))


def _words(df: DataFrame) -> DataFrame:
    return df.withColumn("word", F.explode(F.array_distinct(F.split(F.col("key"), " ")))).where(F.col("word") != "")


def train(labelled: DataFrame, materialize: bool = True) -> dict[str, DataFrame]:
    """Model tables from rows with a ``description`` and a known ``category``.

    With ``materialize`` (the default) the word counts, per-category counts
    and exact-description table are written once to the shared checkpoint
    folder, so scoring reads them instead of re-aggregating the history.
    """
    rows = labelled.select(description_key(F.col("description")).alias("key"), "category")
    words = _words(rows).groupBy("word", "category").agg(F.count(F.lit(1)).alias("n"))
    vocab = words.select("word").distinct().agg(F.count(F.lit(1)).alias("v"))
    per_category = (
        rows.groupBy("category").agg(F.count(F.lit(1)).alias("docs"))
        .join(words.groupBy("category").agg(F.sum("n").alias("total")), "category", "left")
    )
    exact = (
        rows.where(F.col("key") != "")
        .groupBy("key", "category").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key").agg(F.max_by("category", F.struct("n", "category")).alias("exact_category"))
    )
    if materialize:
        words = reliable_checkpoint(words, "model-words")
        vocab = words.select("word").distinct().agg(F.count(F.lit(1)).alias("v"))
        per_category = reliable_checkpoint(per_category, "model-categories")
        exact = reliable_checkpoint(exact, "model-exact")
    return {"words": words, "vocab": vocab, "categories": per_category, "exact": exact}


def predict(model: dict[str, DataFrame], queries: DataFrame) -> DataFrame:
    """``queries`` with ``suggested``: the best-scoring category (never NULL if the model knows any)."""
    q = queries.withColumn("key", description_key(F.col("description")))
    keys = q.select("key").distinct().withColumn("_qid", F.col("key"))
    qwords = _words(keys).select("_qid", "word")
    known = qwords.join(model["words"].select("word").distinct(), "word", "left_semi")
    m = known.groupBy("_qid").agg(F.count(F.lit(1)).alias("m"))
    hits = known.join(model["words"], "word").groupBy("_qid", "category").agg(
        F.sum(F.log(F.col("n") + F.lit(SMOOTHING))).alias("hit"), F.count(F.lit(1)).alias("hits")
    )
    # Per-category constants: one row per known category, a small bounded table.
    v = model["vocab"].first()["v"] or 0
    stats = dimension_rows(model["categories"])
    log_docs, log_denominator = [], []
    for r in stats:
        log_docs += [F.lit(r["category"]), F.lit(math.log(r["docs"]))]
        log_denominator += [F.lit(r["category"]), F.lit(math.log((r["total"] or 0) + SMOOTHING * v))]
    if not stats:
        return queries.withColumn("suggested", F.lit(None).cast("string"))
    grid = keys.select("_qid").join(m, "_qid", "left").withColumn("m", F.coalesce(F.col("m"), F.lit(0)))
    grid = grid.withColumn("category", F.explode(F.array(*[F.lit(r["category"]) for r in stats])))
    grid = grid.withColumn("log_docs", F.element_at(F.create_map(*log_docs), F.col("category"))).withColumn(
        "log_denominator", F.element_at(F.create_map(*log_denominator), F.col("category"))
    )
    scored = grid.join(hits, ["_qid", "category"], "left").select(
        "_qid",
        "category",
        (
            F.col("log_docs")
            - F.col("m") * F.col("log_denominator")
            + F.coalesce(F.col("hit"), F.lit(0.0))
            + (F.col("m") - F.coalesce(F.col("hits"), F.lit(0))) * F.log(F.lit(SMOOTHING))
        ).alias("score"),
    )
    best = scored.groupBy("_qid").agg(F.max_by("category", F.struct("score", "category")).alias("nb_category"))
    best = best.withColumnRenamed("_qid", "key")
    out = q.join(best, "key", "left").join(model["exact"], "key", "left")
    return out.withColumn("suggested", F.coalesce(F.col("exact_category"), F.col("nb_category"))).drop(
        "key", "nb_category", "exact_category"
    )


def labelled_rows(ledger: DataFrame, known) -> DataFrame:
    """Ledger rows usable as training labels: a description and a category in the dimension."""
    return ledger.where(known(F.col("category"))).select("id", "description", "category")


def holdout_accuracy(labelled: DataFrame, modulus: int = 10) -> DataFrame:
    """Share of rows with id divisible by ``modulus`` labelled correctly by a model trained on the rest."""
    model = train(labelled.where(F.col("id") % modulus != 0))
    held = labelled.where(F.col("id") % modulus == 0)
    scored = predict(model, held)
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("suggested") == F.col("category")).cast("double")).alias("accuracy"),
    )
