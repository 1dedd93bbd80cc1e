"""Toxicity scores from a factorization machine over hashed terms.

A term is a lower-cased word or the first letters of one, which inflected forms share. Besides a weight, every term has
a few factors. Their products let two terms count together, such as an insult and the name of a group, although each is
harmless alone. Terms count as present or absent, so one insult is not drowned by a long text.

Every term is hashed to a bucket of a fixed table, and every bucket that a training text fills takes part in the fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.blocks import pages
from formline.llm.factorization import FactorizationMachine, fit_factorization_machine
from formline.llm.frames import (
    alias_passthrough_columns,
    select_ids_and_texts,
    sanitized_text,
)
from formline.llm.ragged import Ragged, pack_varints, unpack_varints
from formline.llm.words import (
    NOT_ALPHANUMERIC,
    combine_hashes,
    hash_strings,
    split_words,
)
from formline.operators.checks import require_columns
from formline.operators.joins import lookup
from formline.workspace import materialize

TOXICITY_THRESHOLD = 0.5

_HASH_BITS = 20
_NUM_BUCKETS = 1 << _HASH_BITS
_STEM_LENGTHS = (4, 5)
_BATCH_ROWS = 512

# The fit holds about so many bytes of packed examples at a time, however long the texts are.
_PORTION_BYTES = 32 << 20

# The likelihood ratio statistic that chance exceeds once in a thousand terms.
_CHI2_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class ToxicitySettings:
    """The size of the model and of its training sample.

    Attributes:
        max_rows: different labelled texts to learn from, drawn by their hash.
        rank: factors per term; 0 gives a linear model.
        penalty: the price of a term's parameters when the evidence for it is just significant. Stronger evidence lowers
            the price, so that chance terms are not used where true ones suffice.
        steps: gradient steps.
    """

    max_rows: int = 100_000
    rank: int = 8
    penalty: float = 0.5
    steps: int = 600
    seed: int = 42


DEFAULT_SETTINGS = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """The buckets that have a parameter other than 0, ascending, and the machine whose features they are."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the chance that the whole text is toxic, and ``predicted``, which is 1 from 0.5 on.

        Only ``text`` is read, so repeated texts score alike. A null or empty text has no terms and gets the chance
        that the bias gives. Every row stays, with its other columns; those named like the two results are replaced.
        """

        def chances(texts: pa.Array) -> pa.Array:
            features = np.full(_NUM_BUCKETS, -1, np.int32)
            features[self.buckets] = np.arange(len(self.buckets))
            parts = (
                _binary_features(page, features)
                for page in pages([pa.record_batch({"text": texts})])
            )
            return pa.array(
                np.concatenate([self.machine.chances(present) for present in parts])
            )

        require_columns(documents, ["text"], "documents")
        carried = alias_passthrough_columns(documents, ["score", "predicted"])
        # A deterministic function would be run a second time for a filter on its result.
        score = F.arrow_udf(chances, "double").asNondeterministic()(sanitized_text())
        scored = documents.select(*carried.hidden, score.alias("score"))
        return scored.select(
            *carried.restored,
            "score",
            (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """The rows that are not predicted toxic, unchanged."""
        carried = alias_passthrough_columns(documents)
        return (
            self.score(documents.select("text", *carried.hidden))
            .where("predicted = 0")
            .select(*carried.restored)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = DEFAULT_SETTINGS,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with ``toxic`` 0 or 1.

    Other labels, and labels without a document, are ignored. Of a document's repeated labels, 1 wins. Copies of a text
    count once, as toxic if at least half of them are. Without both kinds of label every text gets the same chance, and
    without any label that is a third.
    """
    examples = materialize(
        _build_training_examples(documents, labels, settings.max_rows)
    )
    rows, toxic, size = (
        examples.agg(F.count("*"), F.sum("toxic"), F.sum(F.octet_length("gaps")))
        .fillna(0)
        .first()
    )
    rated = (
        _with_likelihood_ratio(_bucket_counts(examples), rows, toxic)
        .toArrow()
        .sort_by("bucket")
    )
    buckets, seen, evidence = (
        rated[name].to_numpy() for name in ("bucket", "seen", "evidence")
    )
    penalties = (
        settings.penalty
        * _CHI2_CRITICAL_VALUE
        / np.maximum(evidence, _CHI2_CRITICAL_VALUE / 4)
    )

    batches = _iter_training_batches(
        examples, buckets, size // _PORTION_BYTES + 1, settings.seed
    )
    machine = fit_factorization_machine(
        batches,
        rows,
        toxic,
        seen,
        penalties,
        settings.rank,
        settings.steps,
        settings.seed,
    )
    used = (machine.weights != 0) | machine.factors.any(axis=1)
    return ToxicityModel(
        buckets[used],
        replace(machine, weights=machine.weights[used], factors=machine.factors[used]),
    )


def _hash_terms(words: pa.Array) -> Ragged:
    """The buckets of each word and of those stems that it is long enough for."""
    stems = [
        combine_hashes(
            hash_strings(pc.utf8_slice_codeunits(words, 0, letters)), letters
        )
        for letters in _STEM_LENGTHS
    ]
    hashes = (
        np.column_stack([hash_strings(words), *stems]) >> (64 - _HASH_BITS)
    ).astype(np.int64)
    exists = pc.utf8_length(words).to_numpy()[:, None] >= (0, *_STEM_LENGTHS)
    return Ragged.from_lengths(hashes[exists], exists.sum(axis=1))


def _binary_features(
    page: pa.RecordBatch, features: np.ndarray | None = None
) -> Ragged:
    """The distinct buckets of each text, ascending, or their numbers in ``features``, where -1 stands for none."""
    places, words = split_words(page["text"], NOT_ALPHANUMERIC)
    terms = _hash_terms(words)
    if features is not None:
        numbers = features[terms.values]
        terms = terms.with_values(numbers).where(numbers >= 0)
    found = places.expand(terms)
    pairs = np.sort(found.row_numbers() << _HASH_BITS | found.values)
    return found.with_values(pairs & (_NUM_BUCKETS - 1)).where(
        np.diff(pairs, prepend=-1) > 0
    )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """A row for each text to learn from: its hash as ``content``, ``toxic``, and the ``gaps`` between its buckets."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in pages(batches):
            yield page.select(["content", "toxic"]).append_column(
                "gaps", _delta_encode(_binary_features(page))
            )

    require_columns(labels, ["doc_id", "toxic"], "labels")
    marks = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where("toxic IN (0, 1)")
        .dropna()
    )
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = select_ids_and_texts(documents).withColumn("content", F.xxhash64("text"))
    copies = lookup(texts.drop("text"), marks, ["doc_id"], "inner").groupBy("content")
    distinct = copies.agg(
        F.min("doc_id").alias("doc_id"),
        (F.avg("toxic") >= 0.5).cast("int").alias("toxic"),
    )
    drawn = texts.join(
        F.broadcast(distinct.orderBy("content").limit(max_rows)), ["doc_id", "content"]
    )
    return drawn.mapInArrow(pack, "content bigint, toxic int, gaps binary").distinct()


def _delta_encode(present: Ragged) -> pa.Array:
    gaps = np.diff(present.values, prepend=0)
    firsts = present.offsets[np.flatnonzero(present.lengths)]
    gaps[firsts] = present.values[firsts]
    return pack_varints(present.with_values(gaps))


def _delta_decode(column: pa.Array | pa.ChunkedArray) -> Ragged:
    gaps = unpack_varints(column)
    totals = np.concatenate([[0], np.cumsum(gaps.values.view(np.int64))])
    return gaps.with_values(
        totals[1:] - np.repeat(totals[gaps.offsets[:-1]], gaps.lengths)
    )


def _bucket_counts(examples: DataFrame) -> DataFrame:
    """In how many examples, and how many toxic ones, each bucket occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = np.zeros((2, _NUM_BUCKETS), np.int64)
        for page in pages(batches):
            present = _delta_decode(page["text"])
            np.add.at(seen, present.values, 1)
            np.add.at(
                toxic,
                present.values[
                    np.repeat(page["toxic"].to_numpy() == 1, present.lengths)
                ],
                1,
            )
        buckets = np.flatnonzero(seen)
        yield pa.record_batch(
            {"bucket": buckets, "seen": seen[buckets], "toxic": toxic[buckets]}
        )

    packed = examples.select(F.col("gaps").alias("text"), "toxic")
    partial = packed.mapInArrow(count, "bucket bigint, seen bigint, toxic bigint")
    return partial.groupBy("bucket").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )


def _with_likelihood_ratio(counts: DataFrame, rows: int, toxic_rows: int) -> DataFrame:
    """Every bucket with its likelihood ratio statistic against the label as ``evidence``."""

    def log_likelihood(toxic: Column, seen: Column) -> Column:
        return sum(
            F.when(part > 0, part * F.log(part / seen)).otherwise(0.0)
            for part in (toxic, seen - toxic)
        )

    seen = F.col("seen")
    toxic = F.col("toxic")
    all_seen = F.lit(rows)
    all_toxic = F.lit(toxic_rows)
    apart = log_likelihood(toxic, seen) + log_likelihood(
        all_toxic - toxic, all_seen - seen
    )
    return counts.withColumn(
        "evidence", 2 * (apart - log_likelihood(all_toxic, all_seen))
    )


def _iter_training_batches(
    examples: DataFrame, buckets: np.ndarray, portions: int, seed: int
) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Endless shuffled passes over all examples, as places in ``buckets`` and labels, read one portion at a time."""

    @lru_cache(maxsize=1)
    def read(portion: int) -> pa.Table:
        return (
            examples.where(F.pmod("content", F.lit(portions)) == portion)
            .toArrow()
            .sort_by("content")
        )

    random = np.random.default_rng(seed)
    features = np.zeros(_NUM_BUCKETS, np.intp)
    features[buckets] = np.arange(len(buckets))
    for rows in filter(len, map(read, cycle(range(portions)))):
        for chosen in np.array_split(
            random.permutation(len(rows)), -(-len(rows) // _BATCH_ROWS)
        ):
            batch = rows.take(chosen)
            present = _delta_decode(batch["gaps"])
            yield present.with_values(features[present.values]), batch[
                "toxic"
            ].to_numpy()
