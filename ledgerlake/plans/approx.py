"""Approximate statistics and category suggestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import approx, categorize, predict
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.sources.tables import Tables


def approx_category_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly spending percentiles per category across households."""
    t = Tables(spark, data_dir)
    return approx.approx_category_percentiles(t.ledger, t.categories)


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct merchants per household and year."""
    return approx.approx_distinct_vendors(Tables(spark, data_dir).ledger)


def approx_overall_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate P90 of transaction size per household and month."""
    return approx.approx_overall_percentile(Tables(spark, data_dir).ledger)


def _labelled(t: Tables) -> DataFrame:
    dim = CategoryDimension.from_frame(t.categories)
    return predict.labelled_rows(t.ledger, dim.is_known)


def predict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested category for each description in the review queue."""
    t = Tables(spark, data_dir)
    model = predict.train(_labelled(t))
    queue = categorize.review_queue(t.card_lines, t.bank_lines, t.rules, t.overrides)
    return predict.predict(model, queue).select("household_id", "description", "suggested")


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy: trained without ledger rows whose id is divisible by 10, tested on them."""
    return predict.holdout_accuracy(_labelled(Tables(spark, data_dir)))
