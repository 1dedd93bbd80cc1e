"""Backtested betting returns for a forecaster's picks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.evaluation.predictions import BY_MODEL
from formline.features.runners import RUNNER_KEY, get_latest_entries
from formline.functions import text
from formline.functions.times import utc_date
from formline.operators.joins import lookup, semi_join


def monthly_win_returns(picks: DataFrame, raw_entries: DataFrame) -> DataFrame:
    """Compute each model's monthly and cumulative returns from a one-unit win bet on every pick.

    A pick counts as a bet when its runner's latest raw entry has odds above 0. Raw entries are used because cleaning
    drops non-finishers, which still count as losing bets. A dead heat pays in full.
    """
    latest_entries = get_latest_entries(
        semi_join(raw_entries, picks.select(*RUNNER_KEY)), "odds", "finish"
    )
    results = latest_entries.withColumns(
        {
            "odds": text.to_decimal(F.col("odds")),
            "finish": text.to_int(text.normalize_digits(F.col("finish"))),
        }
    )
    is_bet = F.col("odds") > 0
    month = F.trunc(utc_date(F.col("scored_at")), "month").alias("bet_month")
    is_win = is_bet & (F.col("finish") == 1)
    monthly_totals = (
        lookup(picks, results, RUNNER_KEY)
        .groupBy(*BY_MODEL, month)
        .agg(
            F.count("*").alias("picks"),
            F.count_if(is_bet).alias("bets"),
            F.count_if(is_win).alias("wins"),
            F.sum(F.when(is_win, F.col("odds")).otherwise(0.0)).alias("payout"),
        )
    )
    window = Window.partitionBy(*BY_MODEL).orderBy("bet_month")
    return monthly_totals.withColumns(
        {
            "return_rate": F.try_divide("payout", "bets"),
            "running_return_rate": F.try_divide(
                F.sum("payout").over(window), F.sum("bets").over(window)
            ),
        }
    )
