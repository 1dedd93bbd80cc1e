"""Test streaming jobs with out-of-order input split across three files, including a restart that replays a batch."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from formline.features.cleaning import clean_entries
from formline.models.boosting import BoostingSettings
from formline.plans import training
from formline.queries import streams
from formline.sources import race_pages
from formline.sources.tables import read_table, create_local_dataframe, stream_table
from formline.sources.versions import get_latest_version_path
from formline.streaming.cards import CardScoresJob
from formline.streaming.collection import RaceResultsJob
from formline.streaming.entries import CleanEntriesJob
from tests.support import append_to_table, assert_same_rows, run_sql, read_arrow_table


@pytest.fixture
def deliver(tiny_dir, tmp_path, output):
    def run_with_replay(table_name, catch_up):
        input_dir = tmp_path / "inbox"
        arrow_table = read_arrow_table(tiny_dir, table_name)
        first_chunk, *remaining_chunks = np.array_split(
            np.random.default_rng(9).permutation(arrow_table.num_rows), 3
        )
        append_to_table(input_dir, table_name, arrow_table.take(first_chunk))
        catch_up(str(input_dir))
        # Delete the commit log entry so Spark treats the batch as interrupted and replays it.
        commits = list(Path(output).glob("checkpoints/*/commits/*0*"))
        assert commits
        for commit in commits:
            commit.unlink()
        for chunk in remaining_chunks:
            append_to_table(input_dir, table_name, arrow_table.take(chunk))
        return catch_up(str(input_dir))

    return run_with_replay


@pytest.mark.parametrize(
    ("query", "source", "statement"),
    [
        (streams.stream_horse_state, "race_entries", "horse_state"),
        (streams.stream_latest_odds, "odds_snapshots", "odds_board"),
        (streams.stream_daily_metrics, "predictions", "daily_metrics"),
    ],
)
def test_stream_matches_batch_sql(
    spark, tiny_dir, output, deliver, query, source, statement
):
    assert_same_rows(
        deliver(source, lambda input_dir: query(spark, input_dir, output)),
        run_sql(statement, tiny_dir),
    )


def test_each_entry_is_routed_to_clean_or_dropped_output(
    spark, tiny_dir, output, deliver
):
    job = CleanEntriesJob(spark, output)
    clean_df = deliver(
        "race_entries",
        lambda input_dir: job.catch_up(
            stream_table(spark, input_dir, "race_entries", 1)
        ),
    )

    assert_same_rows(clean_df, run_sql("entries_clean", tiny_dir))
    expected_dropped = [
        row
        for row in run_sql("entry_reasons", tiny_dir).to_pylist()
        if row["reason"] != "kept"
    ]
    assert_same_rows(job.read_dropped().select("entry_id", "reason"), expected_dropped)


def test_streamed_results_match_latest_pages(spark, tiny_dir, output, deliver):
    results_df = deliver(
        "race_pages",
        lambda input_dir: streams.stream_race_results(spark, input_dir, output),
    )

    latest_pages_df = race_pages.get_latest_pages(
        race_pages.parse_pages(read_table(spark, tiny_dir, "race_pages"))
    )
    assert_same_rows(
        results_df, race_pages.result_rows(latest_pages_df).select(*results_df.columns)
    )
    assert_same_rows(
        RaceResultsJob(spark, output).read_failures(),
        race_pages.get_failed_pages(latest_pages_df),
    )


def test_stale_pages_write_no_results_and_state_store_excludes_runners(
    spark, tiny_dir, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    pages_df = read_table(spark, tiny_dir, "race_pages")
    append_to_table(input_dir, "race_pages", pages_df)
    initial_results_df = streams.stream_race_results(spark, str(input_dir), output)
    backdated_columns = {
        "fetch_id": F.col("fetch_id") - 10**12,
        "fetched_at": F.expr("fetched_at - INTERVAL 1 DAY"),
    }
    append_to_table(input_dir, "race_pages", pages_df.withColumns(backdated_columns))

    assert not initial_results_df.isEmpty()
    assert_same_rows(
        streams.stream_race_results(spark, str(input_dir), output), initial_results_df
    )
    assert spark.read.parquet(
        f"{get_latest_version_path(spark, f'{output}/results')}/rows"
    ).isEmpty()
    state_df = spark.read.format("statestore").load(f"{output}/checkpoints/results")
    assert "array" not in state_df.schema["value"].simpleString()


def test_fetch_ranking_handles_null_timestamps_ties_and_failures_across_batches(
    spark, tmp_path, output
):
    # Synthetic fetches: race 1 has null timestamps, race 2 has tied timestamps, and races 3 and 4 each have a failure.
    early = datetime(2022, 1, 1, tzinfo=UTC)
    late = datetime(2022, 1, 2, tzinfo=UTC)
    batches = [
        [(1, 1, None, 200), (9, 2, early, 200), (3, 3, late, None), (4, 4, early, 200)],
        [(5, 1, None, 200), (6, 2, early, 200), (7, 3, early, 200), (8, 4, late, 404)],
    ]
    for batch in batches:
        fetches_df = create_local_dataframe(
            spark,
            batch,
            "fetch_id bigint, race_id bigint, fetched_at timestamp, http_status int",
        )
        append_to_table(
            tmp_path / "inbox",
            "race_pages",
            fetches_df.withColumn("html", F.lit("<p>No results yet</p>")),
        )
        streams.stream_race_results(spark, str(tmp_path / "inbox"), output)

    failures_df = (
        RaceResultsJob(spark, output).read_failures().select("race_id", "fetch_id")
    )
    assert sorted(failures_df.collect()) == [(1, 5), (2, 9), (3, 7), (4, 4)]


def test_streamed_card_scores_match_batch_scores_from_same_model(
    spark, tiny_dir, output, deliver
):
    raw_df = read_table(spark, tiny_dir, "race_entries")

    def catch_up(input_dir):
        job = CardScoresJob(spark, output)
        job.prepare(raw_df, settings=BoostingSettings(iterations=4))
        return job.catch_up(stream_table(spark, input_dir, "race_cards"))

    streamed_df = deliver("race_cards", catch_up)

    model_dir = CardScoresJob(spark, output).basis
    assert get_latest_version_path(spark, model_dir).endswith("v00000001")
    assert_same_rows(
        streamed_df.drop("score"),
        run_sql("race_card_features", tiny_dir).select(streamed_df.columns[:-1]),
    )
    cards_df = read_table(spark, tiny_dir, "race_cards")
    batch_df = training.score_cards(
        training.load_model(spark, model_dir),
        cards_df,
        clean_entries(raw_df),
        f"{output}/at_once",
    )
    assert_same_rows(
        streamed_df.select("card_id", "score"),
        batch_df.select("card_id", "score"),
        tolerance=0,
    )


def test_stream_table_rejects_glob_characters_to_prevent_duplicate_reads(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="pattern characters"):
        stream_table(spark, str(tmp_path / "in[box]"), "race_cards")
