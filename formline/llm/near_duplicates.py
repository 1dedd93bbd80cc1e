"""Near-duplicate document clustering using locality-sensitive hashing (LSH) on DartMinHash signatures.

1. Documents with identical shingle sets are linked to the one with the smallest ID, which represents them from then on.
2. Documents with the same band hash share a bucket. Each is compared only with the bucket's most central member, so a
   group of near duplicates costs a few comparisons per member, and at most one per band.
3. A bucket whose other members span several clusters may still contain undetected matches. Those documents go through
   an exact prefix filter, which only pairs documents from different clusters that share enough of their rarest
   shingles. Each is compared first with the shortest candidate, then only with candidates of a compatible length. This
   avoids all-pairs comparison of pages generated from one template, whether just above or below the threshold.

Every match is verified on the full texts, and neither buckets nor candidate lists are capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.blocks import pages
from formline.llm.components import connected_components
from formline.llm.darts import (
    band_hashes,
    dart_signatures,
    build_shingle_sets,
    weighted_jaccard,
)
from formline.llm.frames import alias_passthrough_columns, select_ids_and_texts
from formline.llm.ragged import Ragged
from formline.operators.joins import lookup, semi_join, prepare_skew_join
from formline.operators.ranking import top_k
from formline.workspace import materialize

# Allows for rounding error in weight sums, so that a similarity exactly at the threshold still matches.
_FLOAT_TOLERANCE = 1e-9

# Even the shortest text needs a few darts per signature coordinate, so page sizing must reserve memory for them.
_PAGE_BYTES_PER_COORDINATE = 32

# Ratio between consecutive weight bucket (``grade``) boundaries. Weights up to a billion give about 4,000 buckets.
_WEIGHT_BUCKET_BASE = 1.005


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Text is lowercased and split on whitespace.
        threshold: Minimum weighted Jaccard similarity. A shingle's weight is ``1 + ln(occurrences)``, so this equals
            the unweighted Jaccard similarity for texts with no repeated shingles.
        bands: Number of bands per signature.
        band_rows: Number of coordinates per band. The defaults miss one in 17,000 pairs at similarity 0.8, and one in
            4 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold within (0, 1]: {self}"
            )


DEFAULT_SIMILARITY_SETTINGS = SimilaritySettings()


def cluster_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = DEFAULT_SIMILARITY_SETTINGS
) -> DataFrame:
    """Map each ``doc_id`` to a ``class_id``, the smallest ID in its connected component of near duplicates.

    Null, empty and blank texts are duplicates of each other. Texts shorter than a shingle match only texts with the
    same words. Texts are never truncated. Rows sharing an ID count as one document with the matches of all its texts.
    Rows with a null ID are dropped. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_ids_and_texts(documents).dropna(subset=["doc_id"])
    sketches = materialize(_compute_sketches(texts, likeness))
    representatives = sketches.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")
    )
    exact_pairs = lookup(
        sketches.select("content", "doc_id"),
        representatives.drop("bands"),
        ["content"],
        "inner",
    ).drop("content")

    members = materialize(
        _with_bucket_centres(
            _find_bucket_collisions(
                representatives.withColumnRenamed("first_id", "doc_id")
            )
        )
    )
    candidates = materialize(semi_join(texts, members.select("doc_id")).distinct())
    non_centres = members.where("doc_id != centre")
    clusters = connected_components(
        _confirmed(non_centres.select("doc_id", "centre"), candidates, likeness)
    )

    unresolved = materialize(
        lookup(
            candidates,
            _find_mixed_bucket_members(non_centres, clusters),
            ["doc_id"],
            "inner",
        )
    )
    prefixes = _extract_prefix_shingles(unresolved, likeness)
    clusters = connected_components(
        clusters.union(
            _confirmed(_min_weight_pairs(prefixes, likeness), unresolved, likeness)
        )
    )
    remaining_pairs = _prefix_pairs(
        _with_cluster_id(prefixes.drop("class_id"), clusters), likeness
    )
    components = connected_components(
        clusters.union(_confirmed(remaining_pairs, unresolved, likeness)).union(
            exact_pairs
        )
    )
    return _with_cluster_id(sketches.select("doc_id").distinct(), components)


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = DEFAULT_SIMILARITY_SETTINGS
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster from ``cluster_near_duplicates``, preserving all columns.

    If several rows share that ID, a hash of the text breaks the tie.
    """
    representative_ids = (
        cluster_near_duplicates(documents, likeness)
        .where("doc_id = class_id")
        .select("doc_id")
    )
    passthrough = alias_passthrough_columns(documents)
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("content"), *passthrough.hidden
    )
    return top_k(
        rows.join(representative_ids, "doc_id", "left_semi"),
        ["doc_id"],
        ["content"],
        1,
        "nth",
    ).select(*passthrough.restored)


def _compute_sketches(texts: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Compute each text's band hashes (``bands``) and a digest of its weighted shingle set (``content``)."""
    signature_size = likeness.bands * likeness.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in pages(batches, signature_size * _PAGE_BYTES_PER_COORDINATE):
            sets = build_shingle_sets(page["text"], likeness.shingle_words)
            entries = np.column_stack(
                [sets.shingles.values, sets.weights.round(6).view(np.uint64)]
            )
            digests = [
                xxhash.xxh3_128_digest(entries[start:stop])
                for start, stop in pairwise(sets.shingles.offsets)
            ]
            bands = band_hashes(dart_signatures(sets, signature_size), likeness.bands)
            rows = Ragged.from_lengths(
                bands.reshape(-1), np.full(len(page), likeness.bands)
            )
            yield pa.record_batch(
                {"doc_id": page["doc_id"], "content": digests, "bands": rows.to_lists()}
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id bigint, content binary, bands array<bigint>"
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members and ``size`` of every LSH bucket with more than one member."""
    members = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(lookup(members, sizes, ["bucket"], "inner"))


def _with_bucket_centres(members: DataFrame) -> DataFrame:
    """Add each bucket's ``centre``: the member with the most collisions across all bands, likely the original."""
    collision_counts = members.groupBy("doc_id").agg(
        F.sum(F.col("size") - 1).alias("company")
    )
    centre = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("centre")
    centres = (
        lookup(members, collision_counts, ["doc_id"], "inner")
        .groupBy("bucket")
        .agg(centre)
    )
    return lookup(members.drop("size"), centres, ["bucket"], "inner")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the distinct ID pairs whose weighted Jaccard similarity meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in pages(batches):
            sets = [
                build_shingle_sets(page[name], likeness.shingle_words)
                for name in ("text", "other_text")
            ]
            yield page.select(["doc_id", "other_id"]).filter(
                weighted_jaccard(*sets) >= likeness.threshold - _FLOAT_TOLERANCE
            )

    other_texts = texts.select(
        F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")
    )
    text_pairs = (
        pairs.toDF("doc_id", "other_id")
        .distinct()
        .join(texts, "doc_id")
        .join(other_texts, "other_id")
    )
    return text_pairs.mapInArrow(verify_pairs, "doc_id bigint, other_id bigint")


def _with_cluster_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    with_roots = lookup(
        rows, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    return with_roots.select(
        *rows.columns, F.coalesce("root", "doc_id").alias("class_id")
    )


def _find_mixed_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for members of buckets that span multiple clusters."""
    clustered = _with_cluster_id(members, components)
    mixed_members = lookup(
        clustered,
        _find_cross_cluster_keys(clustered, "bucket"),
        ["bucket"],
        "left_semi",
    )
    return mixed_members.select("doc_id", "class_id").distinct()


def _find_cross_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in multiple clusters, with their row counts as ``holders``."""
    spans_clusters = (F.min("class_id") != F.max("class_id")).alias("spans")
    return (
        rows.groupBy(key)
        .agg(spans_clusters, F.count("*").alias("holders"))
        .where("spans")
        .drop("spans")
    )


def _extract_prefix_shingles(
    texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return each text's prefix: shingles that could be the rarest it shares with a match in another cluster.

    With shingles sorted from rare to common, the overlap of two texts is bounded by ``rest``, the suffix weight
    starting at their first shared shingle. This must be at least ``threshold * total``. At the default threshold, a
    text that collides on boilerplate but is more than 20% unique therefore has an empty prefix.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in pages(batches):
            sets = build_shingle_sets(page["text"], likeness.shingle_words)
            row_indices = sets.shingles.row_numbers()
            ids = {
                name: page[name].take(row_indices) for name in ("doc_id", "class_id")
            }
            entries = {
                "total": sets.totals()[row_indices],
                "shingle": sets.shingles.values.view(np.int64),
            }
            yield pa.record_batch({**ids, **entries, "weight": sets.weights})

    shingles = texts.mapInArrow(
        explode_shingles,
        "doc_id bigint, class_id bigint, total double, shingle bigint, weight double",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    shared = lookup(
        shingles, _find_cross_cluster_keys(shingles, "shingle"), ["shingle"], "inner"
    )
    suffix_weights = shared.select(
        "shingle",
        "doc_id",
        "class_id",
        "total",
        F.sum("weight").over(frequency_window).alias("rest"),
    )
    return materialize(
        suffix_weights.where(
            F.col("rest") >= (likeness.threshold - _FLOAT_TOLERANCE) * F.col("total")
        )
    )


def _min_overlap_ratio(likeness: SimilaritySettings) -> float:
    """Return the minimum overlap of two near duplicates as a fraction of their combined weight."""
    return likeness.threshold / (1 + likeness.threshold) - _FLOAT_TOLERANCE


def _min_weight_pairs(prefixes: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Pair each text with the lowest-weight text per prefix shingle, since that text requires the least overlap."""
    entry = F.struct("total", "doc_id", "class_id", "rest")
    pairs = lookup(
        prefixes,
        prefixes.groupBy("shingle").agg(F.min(entry).alias("other")),
        ["shingle"],
        "inner",
    )
    return _filter_by_overlap_bound(pairs.where("class_id != other.class_id"), likeness)


def _prefix_pairs(prefixes: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Return all cross-cluster pairs that share a prefix shingle and have enough suffix weight to match."""
    entry = F.struct("total", "doc_id", "class_id", "rest")
    prefix_index = prefixes.select(
        "shingle", _weight_bucket(F.col("total")).alias("grade"), entry.alias("other")
    )
    pairs = _seekers(prefixes, likeness).join(prefix_index, ["shingle", "grade"])
    return _filter_by_overlap_bound(
        pairs.where("other.class_id = largest OR class_id < other.class_id"), likeness
    )


def _seekers(prefixes: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Build the probe side of the prefix join: one row per prefix entry and compatible weight bucket (``grade``).

    Entries in a shingle's ``largest`` cluster are excluded to avoid joining that cluster with itself.
    """
    cluster_sizes = prefixes.groupBy("shingle", "class_id").count()
    largest_clusters = cluster_sizes.groupBy("shingle").agg(
        F.max_by("class_id", F.struct("count", "class_id")).alias("largest")
    )
    weight_buckets = prefixes.groupBy("shingle").agg(
        F.collect_set(_weight_bucket(F.col("total"))).alias("grades")
    )
    probes = lookup(
        prefixes, largest_clusters.join(weight_buckets, "shingle"), ["shingle"], "inner"
    ).where("class_id != largest")
    min_weight = (likeness.threshold - _FLOAT_TOLERANCE) * F.col("total")
    max_weight = F.col("rest") / _min_overlap_ratio(likeness) - F.col("total")
    compatible_buckets = F.filter(
        "grades",
        lambda bucket: bucket.between(
            _weight_bucket(min_weight), _weight_bucket(max_weight)
        ),
    )
    return prepare_skew_join(
        probes.withColumn("grade", F.explode(compatible_buckets)).drop("grades"),
        ["shingle", "grade"],
    )


def _weight_bucket(weight: Column) -> Column:
    return F.floor(F.log(_WEIGHT_BUCKET_BASE, weight)).cast("int")


def _filter_by_overlap_bound(
    pairs: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the ID pairs where both texts have enough suffix weight to reach the minimum overlap."""
    min_overlap = _min_overlap_ratio(likeness) * (F.col("total") + F.col("other.total"))
    candidates = pairs.where(F.least("rest", "other.rest") >= min_overlap)
    return candidates.select("doc_id", F.col("other.doc_id").alias("other_id"))
