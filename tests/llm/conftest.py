import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import append_to_table, read_arrow_table


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(spark, small_dir, tmp_path_factory):
    """Create a data directory containing the sample documents and the edge-case texts."""
    data_dir = tmp_path_factory.mktemp("corpus")
    append_to_table(
        data_dir,
        "documents",
        read_arrow_table(small_dir, "documents").select(["doc_id", "text", "source"]),
    )
    append_to_table(
        data_dir,
        "documents",
        make_documents_df(
            spark, [(-1 - i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
        ),
    )
    return str(data_dir)
