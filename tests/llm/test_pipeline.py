"""Corpus pipeline tests. The toxic texts use a made-up insult."""

import corpus_pipeline
from formline.sources.tables import read_table, create_local_dataframe
from formline.workspace import materialize
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import append_to_table


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [f"Accept our cookies\n{generate_text(seed)}" for seed in range(100)]
    toxic = [f"{generate_text(seed)} you gribble" for seed in range(100, 140)]
    low_quality = [
        None,
        "too short",
        "again and " * 60,
        "Accept our cookies\n" * 3 + generate_text("thin", 10),
    ]
    duplicates = [clean[0], f"{generate_text(1)} and one more"]
    append_to_table(
        tmp_path,
        "documents",
        with_conflicting_columns(
            documents(spark, clean + toxic + low_quality + duplicates)
        ),
    )
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(10, 130)]
    append_to_table(
        tmp_path,
        "labels",
        create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
    )

    df = input_df = read_table(spark, str(tmp_path), "documents")
    removed_ids_by_stage = (range(100, 140), range(140, 144), range(144, 146))
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=False
    ):
        ids_before = ids(df)
        df = materialize(stage(spark, df, str(tmp_path)))
        assert ids_before - ids(df) == set(removed_ids)
        assert df.dtypes == input_df.dtypes

    assert df.where("text LIKE '%cookies%'").isEmpty()
    assert ids(corpus_pipeline.STAGES[-1][1](spark, df, str(tmp_path))) == set(
        range(100)
    )


def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, tmp_path
):
    for name, df, expected_ids in (
        ("odd", odd_documents, {13}),
        ("empty", no_documents, set()),
    ):
        append_to_table(tmp_path / name, "documents", df)
        append_to_table(
            tmp_path / name,
            "labels",
            create_local_dataframe(spark, [], "doc_id bigint, toxic int"),
        )

        assert ids(corpus_pipeline.run(spark, str(tmp_path / name))) == expected_ids
