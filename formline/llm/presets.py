"""Data loading helpers and default settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.packing import tokenize_and_split, pack_pieces
from formline.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from formline.llm.toxicity import ToxicityModel, fit_toxicity
from formline.sources import files
from formline.sources.tables import read_table

# Spark does not split a table with fewer than this many bytes per core.
_SMALLEST_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is too small for Spark to split."""
    documents = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.get_total_bytes(spark, f"{data_dir}/documents.parquet")
        < num_cores * _SMALLEST_SPLIT_BYTES
    )
    return documents.repartition(num_cores, "doc_id") if is_small else documents


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the holdout split."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~is_held_out()),
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2048-token sequence, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        documents,
        DocumentTokenizer.from_file(
            resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), 0
        ),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
