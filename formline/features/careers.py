"""Incremental horse history: join new rows to career aggregates without rescanning past results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.features.history import CAREER
from formline.operators.joins import lookup, semi_join
from formline.workspace import materialize


def prepare_incremental_history(
    new_rows: DataFrame, totals: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the inputs for ``with_history``: ``new_rows`` with their ``CAREER`` column, and the results to replay.

    ``totals`` are the ``career_totals`` of ``results``. They replace a horse's full history when all its new rows come
    after its last result. Only horses with late-arriving rows are replayed; if there are none, ``results`` is not read.
    """
    matched = materialize(
        new_rows.groupBy("horse")
        .agg(F.min("race_date").alias("first_date"))
        .join(totals, "horse")
    )
    is_late = F.col("first_date") <= F.col("last_date")
    horses_to_replay = matched.where(is_late).select("horse")
    results_to_replay = (
        results.where("false")
        if horses_to_replay.isEmpty()
        else semi_join(results, horses_to_replay)
    )
    return (
        lookup(new_rows, matched.where(~is_late).select("horse", CAREER), ["horse"]),
        results_to_replay,
    )
