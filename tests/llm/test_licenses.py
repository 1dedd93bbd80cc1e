"""License scanner tests. The notices are embedded in synthetic test data and do not license anything."""

import re

import pytest

from formline.llm import queries
from formline.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from formline.llm.licenses import scan_licenses
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import (
    append_to_table,
    assert_same_rows,
    collect_column,
    get_executed_plan,
    read_arrow_table,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def mentions_by_brute_force(row):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), row["text"] or "")
    )
    mentions = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_base": len(mentions),
        "first_word": min(mentions, default=[None])[0],
        "last_word": max(mentions, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in mentions})),
    }


def test_mentions_match_brute_force_search(spark, corpus_dir, tmp_path):
    edge_case_texts = [
        "CC BY-NC cc_by\nnc CC cc by by nc " * 40,
        "under the MIT licensed, under the MİT license, under the mit license, under the mit",
        f"Apache-License/Version:2 {generate_text(1, 100_000)} UNDER THE MIT LICENSE",
        "license version 2, by nc",
    ]
    df = documents(
        spark,
        read_arrow_table(corpus_dir, "documents")["text"].to_pylist() + edge_case_texts,
    )
    append_to_table(tmp_path, "documents", df)
    scan_df = queries.license_scan(spark, str(tmp_path))

    assert_same_rows(
        scan_df.drop("labels", "score"),
        list(map(mentions_by_brute_force, df.toArrow().to_pylist())),
    )
    for row in scan_df.select("base_labels", "labels", "score").distinct().collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert (0 < row.score <= 1) if row.labels else row.score == 0
    assert not any(
        keyword in get_executed_plan(scan_df) for keyword in ("Python", "Arrow")
    )


def test_each_template_notice_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(1, 7)} {' '.join(template.words).upper()}."
        for template in TEMPLATES
    ]

    for i, matches in enumerate(
        collect_column(scan_licenses(documents(spark, texts)), "matches", "doc_id")
    ):
        assert (
            7 + TEMPLATES[i].key_phrases[0][0],
            i,
            TEMPLATES[i].label,
            1.0,
        ) in matches
        assert {match.label for match in matches} == {TEMPLATES[i].label}


def test_requires_all_key_phrases_verbatim_within_position_tolerance(spark):
    template = Template.parse(
        "demo", "you may [freely copy] this work [without any fee]"
    )
    texts = [
        "You may freely copy this work without any fee.",
        "Anyone can freely copy all of the present work without any fee.",
        "You may freely copy this work without a fee.",
        f"You may freely copy {generate_text(1, 40)} without any fee.",
        "You may copy freely this work without any fee.",
    ]
    exact, reworded, *unmatched = collect_column(
        scan_licenses(documents(spark, texts), [template], slack=4), "matches", "doc_id"
    )

    assert exact == [(2, 0, "demo", 1.0)]
    assert [match.word for match in reworded] == [2] and 0.5 < reworded[0].score < 1
    assert unmatched == [[]] * 3


def test_scan_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents
):
    null_id_df = documents(spark, ["CC BY-NC"] * 2).selectExpr("NULL AS doc_id", "text")

    assert scan_licenses(odd_documents).where("size(matches) = 0").count() == len(
        make_edge_case_rows()
    )
    assert (
        scan_licenses(null_id_df).select("matches.label").collect()
        == [(["cc-by-nc"],)] * 2
    )
    assert scan_licenses(no_documents).collect() == []


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        Template.parse("demo", "nothing is marked []")
