"""Queries that run the corpus operators on the tables in a data directory, using production settings.

When an operator produces large output, such as token ids, its query reports lengths and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.byte_bpe import ByteBpe
from formline.llm.language_model import score_within_corpus
from formline.llm.license_templates import MENTIONS
from formline.llm.licenses import scan_licenses
from formline.llm.near_duplicates import cluster_near_duplicates
from formline.llm.neighbours import VectorIndex
from formline.llm.presets import (
    is_held_out,
    build_packing_plan,
    read_documents,
    train_toxicity_model,
)
from formline.llm.quality import METRIC_COLUMNS, evaluate_quality
from formline.llm.token_store import TokenStore
from formline.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from formline.sources.tables import read_table
from formline.workspace import new_scratch_path


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative kept from each cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "kept", F.col("doc_id") == F.col("class_id")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout split."""
    documents = read_documents(spark, data_dir)
    scored = train_toxicity_model(documents, data_dir).score(
        documents.select("doc_id", "text")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe.from_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = tokenizer.encode(read_documents(spark, data_dir)).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256),
        }
    )
    return (
        tokenizer.decode(encoded)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses. The ``base`` columns cover only the three ``MENTIONS`` templates."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter("matches", lambda match: match["template"] < len(MENTIONS))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["word"]).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards, read them back, and report each document's offset and checksum."""
    tokenizer = DocumentTokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), 2
    )
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        output or new_scratch_path(spark, "tokens"),
    )
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, among all embeddings, for each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, heuristically minimizing the number of sequences."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate line count and whether it passes the quality filter."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    n_removed_lines = F.size("removed_lines").cast("bigint").alias("n_removed_lines")
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        n_removed_lines,
        "n_removed_words"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model that uses stupid backoff."""
    scores = score_within_corpus(read_documents(spark, data_dir))
    count_cols = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    return scores.withColumns(
        {name: F.col("n_by_order")[order] for order, name in enumerate(count_cols)}
    ).drop("n_by_order")
