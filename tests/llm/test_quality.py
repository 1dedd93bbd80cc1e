from formline.llm import quality, queries
from formline.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    read_arrow_table,
)


def test_verdicts_match_reference_sql(spark, corpus_dir):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)

    assert_same_rows(
        verdicts_df,
        run_sql("quality_verdicts", read_arrow_table(corpus_dir, "documents")),
    )
    assert not any(
        keyword in get_executed_plan(verdicts_df) for keyword in ("Python", "Arrow")
    )


def test_metrics_match_hand_computed_values(spark):
    texts = ["a b c x a b c", "a a a a", "é😀 x <b>\n \n \né😀 x <b>", "a b a b", None]
    actual = (
        evaluate_quality(documents(spark, texts))
        .orderBy("doc_id")
        .select(*METRIC_COLUMNS)
        .collect()
    )

    assert actual == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (4, 14, 4, 1, 0),
        (4, 4, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality, "_POSITION_BITS", 62)

    assert collect_column(
        evaluate_quality(documents(spark, [f"x y z {generate_text(1)} x y z"])),
        "n_repeat_words",
        "doc_id",
    ) == [6]


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    menu = generate_text("menu", 60)
    rows = [
        (i, f"Page {i} of  9\n{generate_text(i)}\n\n{menu}", "shop") for i in range(6)
    ]
    rows += [
        (6, f"PAGE 70 OF 71\n{menu}\n{generate_text(6, 15)}", "shop"),
        (7, f"Page 1 of 9\n{menu}", "blog"),
    ]
    rows += [(i, generate_text("copied"), "shop") for i in range(8, 20)]
    df = with_conflicting_columns(
        make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    evaluated_df = evaluate_quality(df)
    filtered_df = filter_by_quality(df)

    assert (
        collect_column(evaluated_df, "removed_lines", "doc_id")
        == [[0, 3]] * 6 + [[0, 1]] + [[]] * 13
    )
    assert collect_column(
        evaluated_df.where("NOT kept AND NOT base_failed"), "doc_id", "doc_id"
    ) == [6]
    assert filtered_df.dtypes == df.dtypes
    assert filtered_df.orderBy("doc_id").select(
        "text", "n_chars", "kept"
    ).collect() == [
        *[(f"{generate_text(i)}\n", 400, "mine") for i in range(6)],
        *[(text, -1, "mine") for _, text, _ in rows[7:]],
    ]


def test_line_is_removed_only_above_max_line_share(spark):
    df = documents(
        spark,
        [f"{generate_text(i)}\n{'a quote' * (i < 10)}" for i in range(100)],
        source=None,
    )

    for max_share, expected_count in ((0.09, 10), (0.1, 0)):
        evaluated_df = evaluate_quality(df, QualityRules(max_line_share=max_share))
        assert evaluated_df.where("n_removed_words = 2").count() == expected_count


def test_removes_line_in_over_1000_documents_regardless_of_host_size(spark):
    suffix_expr = f"CASE WHEN id <= 1000 THEN '{generate_text('footer', 60)}' WHEN id <= 2000 THEN '{generate_text('quote', 60)}' END"
    text_expr = f"concat_ws('\\n', translate(string(id), '0123456789', 'abcdefghij'), {suffix_expr})"
    df = spark.range(110_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "'large' AS source"
    )
    evaluated_df = (
        evaluate_quality(df)
        .where("n_removed_words > 0")
        .select("doc_id", "n_removed_words", "kept")
    )
    sql_result = (
        run_sql("quality_verdicts", df.toArrow())
        .to_pandas()
        .query("n_removed_words > 0")[evaluated_df.columns]
    )

    expected = [(doc_id, 60, False) for doc_id in range(1001)]
    assert sorted(evaluated_df.collect()) == expected
    assert sorted(sql_result.itertuples(index=False)) == expected


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents, no_documents):
    rules = QualityRules(min_words=0, max_repeat_percent=100)
    assert_same_rows(filter_by_quality(odd_documents, rules), odd_documents)
    assert (
        evaluate_quality(odd_documents).where("base_failed AND word = 'mine'").count()
        == len(make_edge_case_rows()) - 1
    )
    assert filter_by_quality(no_documents).collect() == []

    null_id_df = make_documents_df(
        spark, [(None, f"footer\n{generate_text(seed)}", None) for seed in range(6)] * 2
    )
    assert (
        collect_column(evaluate_quality(null_id_df), "n_removed_words", "doc_id")
        == [1] * 12
    )
