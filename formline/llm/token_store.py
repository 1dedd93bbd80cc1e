"""Storage for a tokenized corpus as a single token stream, ordered by ascending ``doc_id``, in wavelet-matrix shards.

Each task attempt writes shard files under unique names. Only files from successful attempts are listed in the manifest,
a Parquet table committed by Spark, so readers never see partial output from a lost executor. Tasks access the directory
through PyArrow file systems, so it can be a mounted path, HDFS or an object store.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.frames import select_ids_and_texts, total_text_bytes
from formline.llm.ragged import Ragged
from formline.llm.tokenizer import BLOCK_BYTES, DocumentTokenizer
from formline.llm.wavelet import Shard, write_shard
from formline.operators.running import running_sum, with_running_aggregates
from formline.operators.segments import plan_ordered_groups
from formline.sources.files import resolve_arrow_path, qualify_path
from formline.sources.versions import get_latest_version_path, new_version
from formline.workspace import materialize

SHARD_TOKENS = 1 << 24

# Leave headroom: range partitions vary in size, and one slightly larger than a block would tokenize many words twice.
_TEXT_BYTES_PER_TASK = BLOCK_BYTES * 7 // 8
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A sharded token stream. ``manifest`` lists each shard's ``path``, ``n_documents``, ``n_tokens`` and ``start``."""

    manifest: DataFrame

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        tokenizer: DocumentTokenizer,
        store_dir: str,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize the documents and write them as a new version under ``store_dir``.

        Null or empty text is stored as just the end-of-document token. Shards roll over at a document boundary shortly
        after reaching ``shard_tokens``. Every row is stored: null ids sort first, and duplicate ids are ordered by text
        hash. Other columns are ignored, and empty input produces a store with no shards.
        """
        spark = documents.sparkSession
        texts = select_ids_and_texts(documents)
        sort_keys = ["doc_id", F.xxhash64("text")]
        num_partitions = max(
            math.ceil(total_text_bytes(documents) / _TEXT_BYTES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        texts = texts.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        with new_version(spark, store_dir) as version_path:
            written = _write_shards(
                texts,
                tokenizer,
                f"{qualify_path(spark, version_path)}/shards",
                shard_tokens,
            )
            shards = materialize(
                written.withColumns(
                    {"stream": F.lit(0), "place": F.monotonically_increasing_id()}
                )
            )
            ordering = plan_ordered_groups(shards, ["stream"], ["place"])
            manifest = with_running_aggregates(
                shards, ordering, start=running_sum(F.col("n_tokens"))
            )
            manifest.drop("stream", "place").write.parquet(f"{version_path}/manifest")
        return cls.open(spark, store_dir)

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> "TokenStore":
        """Open the latest version in ``store_dir``, which may have been moved since it was written."""
        version_path = get_latest_version_path(spark, store_dir)
        shard_path = F.concat(
            F.lit(f"{qualify_path(spark, version_path)}/shards/"), "name"
        )
        return cls(
            spark.read.parquet(f"{version_path}/manifest")
            .withColumn("path", shard_path)
            .drop("name")
        )

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def read_shard(shard: Shard, start: int) -> Iterator[dict]:
            tokens = shard.documents()
            batch_size = max(1, len(tokens) * _TOKENS_PER_BATCH // len(shard))
            for row_slice in (
                slice(i, i + batch_size) for i in range(0, len(tokens), batch_size)
            ):
                batch = tokens.rows(row_slice)
                yield {
                    "doc_id": shard.doc_ids[row_slice],
                    "start": start + tokens.offsets[:-1][row_slice],
                    "n_tokens": batch.lengths,
                    "ids": batch.with_values(batch.values.astype("<u4")).to_bytes(),
                }

        return _read_shards(
            self.manifest,
            read_shard,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position`` and ``token`` for a small set of positions, ignoring any that are out of range."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def read_tokens(shard: Shard, start: int) -> Iterator[dict]:
            positions_in_shard = unique_positions[
                (unique_positions >= start) & (unique_positions < start + len(shard))
            ]
            yield {
                "position": positions_in_shard,
                "token": shard.access(positions_in_shard - start),
            }

        contains_position = F.exists(
            F.lit(unique_positions),
            lambda pos: (pos - F.col("start")).between(0, F.col("n_tokens") - 1),
        )
        return _read_shards(
            self.manifest.where(contains_position),
            read_tokens,
            "position bigint, token bigint",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token`` and ``n_occurrences`` for a small set of tokens, using only rank queries."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard, start: int) -> Iterator[dict]:
            yield {
                "token": unique_tokens,
                "found": np.array(
                    [shard.count(token) for token in unique_tokens.tolist()], np.int64
                ),
            }

        shard_counts = _read_shards(
            self.manifest, count_tokens, "token bigint, found bigint"
        )
        return shard_counts.groupBy("token").agg(F.sum("found").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every stream ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document."""

        def find_occurrences(shard: Shard, start: int) -> Iterator[dict]:
            positions = shard.occurrences(token)
            doc_indices = np.searchsorted(shard.doc_bounds, positions, side="right") - 1
            offsets = positions - shard.doc_bounds[doc_indices]
            yield {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return _read_shards(
            self.manifest,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )


def _write_shards(
    texts: DataFrame, tokenizer: DocumentTokenizer, shard_dir: str, shard_tokens: int
) -> DataFrame:
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_arrow_path(shard_dir)
        file_system.create_dir(path)
        for doc_ids, tokens in _batch_into_shards(
            tokenizer.encode(batches), shard_tokens
        ):
            name = f"{uuid.uuid4().hex}.wavelet"
            with file_system.open_output_stream(
                f"{path}/{name}", buffer_size=1 << 20
            ) as file:
                write_shard(file, doc_ids, tokens)
            yield pa.record_batch(
                {
                    "name": [name],
                    "n_documents": [len(tokens)],
                    "n_tokens": [len(tokens.values)],
                }
            )

    return texts.mapInArrow(
        write_files, "name string, n_documents bigint, n_tokens bigint"
    )


def _batch_into_shards(
    encoded: Iterable[tuple[pa.RecordBatch, Ragged]], shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    doc_ids, parts = [], []
    for page, tokens in encoded:
        doc_ids.append(page["doc_id"])
        parts.append(
            tokens.with_values(
                tokens.values.astype(np.min_scalar_type(tokens.values.max()))
            )
        )
        if sum(len(part.values) for part in parts) >= shard_tokens:
            yield pa.concat_arrays(doc_ids), Ragged.stacked(parts)
            doc_ids, parts = [], []
    if parts:
        yield pa.concat_arrays(doc_ids), Ragged.stacked(parts)


def _read_shards(
    manifest: DataFrame, read_fn: Callable[[Shard, int], Iterator[dict]], schema: str
) -> DataFrame:
    """Build a DataFrame by applying ``read_fn`` to each shard and its start offset, with about one shard per task."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file_system, path = resolve_arrow_path(entry["path"])
            with file_system.open_input_file(path) as file:
                yield from map(pa.record_batch, read_fn(Shard(file), entry["start"]))

    entries = manifest.select("path", "start")
    return entries.repartitionByRange(max(1, entries.count()), "start").mapInArrow(
        read_files, schema
    )
