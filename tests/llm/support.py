"""Small test corpora and helpers. All texts are synthetic."""

import random
from functools import cache

import duckdb
import tokenizers
from pyspark.sql import functions as F

from formline.llm.plain_sql import plain_sql
from formline.llm.tokenizer import resolve_tokenizer_path
from formline.sources.tables import create_local_dataframe

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "score Predicted kept n_words class_id content bucket block slot word words lines line host document file shard "
    "row offset piece start position others decoded _carried_0 odd.name"
).split()


def generate_text(seed, n_words=100):
    """Generate deterministic random text. In practice, different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}"
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "one two",
    "It's  they'RE don't 'll\n\n  indented\ttab \r\n end  ",
    "x\x00y \x1c\x0b z\x85   nbsp  em 　wide  ",
    "ÉCOLE İstanbul ΟΔΟΣ Straße ǅ K é ́x",
    "日本語の文章、句読点。 😀👍🏽 русский текст",
    "3.14 1,000 ²½ a1b2 #*$%&|<> --- ...!?",
    "before <|endoftext|> and<|startoftext|>after",
    "ab" * 20_000,
    generate_text("long", 300_000),
]


def documents(spark, texts, source="host"):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents_df(
        spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def make_documents_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )


def make_edge_case_rows():
    """Return rows covering the edge-case texts, a duplicate row, an ID with two texts, a null ID and a null source."""
    duplicate_id_rows = [(50, "twice the same", "a")] * 2 + [
        (51, "one text", "a"),
        (51, "another text", "a"),
    ]
    rows_with_nulls = [(None, "no id here", "a"), (-7, "no source here", None)]
    return (
        [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
        + duplicate_id_rows
        + rows_with_nulls
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def get_reference_token_ids(file_name, text, eos_token_id):
    """Encode the full text with the ``tokenizers`` library and append the EOS token ID."""
    return [
        *library(file_name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


@cache
def library(file_name):
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def run_sql(query_name, table):
    """Run the named reference SQL query in DuckDB against an Arrow table of documents."""
    with duckdb.connect() as connection:
        connection.from_arrow(table).create("documents")
        return connection.sql(plain_sql(query_name)).to_arrow_table()
