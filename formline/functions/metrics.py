"""Column expressions for classification metrics."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default decision threshold: a score above it predicts label 1.
DEFAULT_THRESHOLD = 0.5

# Probabilities are clipped to this minimum so that log loss stays finite for confident wrong predictions.
MIN_PROBABILITY = 1e-15

ROW_METRICS = ("accuracy", "precision", "recall", "f1_score")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the harmonic mean of precision and recall."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def confusion_counts(predicted: Column, label: Column) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``fn`` and ``tn``. Rows with a null prediction or label are excluded."""
    return [
        F.count_if(predicted & (label == 1)).alias("tp"),
        F.count_if(predicted & (label == 0)).alias("fp"),
        F.count_if(~predicted & (label == 1)).alias("fn"),
        F.count_if(~predicted & (label == 0)).alias("tn"),
    ]


@cache
def row_metrics() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from a row's ``tp``, ``fp``, ``fn`` and ``tn`` columns."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1_score": f1_score(tp, fp, fn),
    }


def negative_log_likelihood(probability: Column) -> Column:
    """Compute the log loss from the probability assigned to the observed outcome."""
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))


def log_loss(score: Column, label: Column) -> Column:
    """Compute the binary log loss per row."""
    return negative_log_likelihood(F.when(label == 1, score).otherwise(1 - score))


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))
