"""From raw documents to packed training sequences: toxicity, quality rules, near duplicates, packing.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized as
Parquet, so earlier stages are never recomputed, even after executor loss.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from formline.llm.near_duplicates import drop_near_duplicates
from formline.llm.presets import (
    build_packing_plan,
    read_documents,
    train_toxicity_model,
)
from formline.llm.quality import filter_by_quality
from formline.session import build_session
from formline.sources.versions import publish
from formline.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table in ``sf_dir`` and drop documents predicted to be toxic."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or lose too much content."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write the packed pieces to")
    options = parser.parse_args()
    publish(run(build_session(), options.data), options.output, "pieces")
