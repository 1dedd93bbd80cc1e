"""License detection using a positional index of rare words and built-in Spark functions.

1. Read each text once and keep only the words in the template vocabulary, with their positions.
2. Compute each word's inverse document frequency (IDF) over the corpus and use the rarest word of every key phrase as
   an anchor. Only anchors are looked up, and each hit gives a candidate start position for a template in the file.
3. Intersect the template's postings with the file's, aligned at that position.
4. Report a match when all key phrases occur verbatim near their expected positions.

A key phrase cannot occur without its anchor, so the index adds no false negatives. Postings are shuffled by file and
position, never by word alone, and only tables derived from the templates are broadcast.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.frames import select_ids_and_texts
from formline.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from formline.operators.layout import pushdown_barrier
from formline.sources.tables import create_local_dataframe
from formline.workspace import materialize

# Limits the size of the broadcast tables and of the word counts collected to the driver.
MAX_TEMPLATE_WORDS = 500_000

_POSTING_SCHEMA = "template int, offset int, word string"


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, slack: int = 16
) -> DataFrame:
    """Scan for license notices and return ``doc_id``, ``n_words`` and ``matches`` for every row.

    Each match contains ``word`` (the zero-based position of its first key phrase), the ``template`` index, the
    ``label`` and a ``score`` (the matched fraction of the template's IDF weight). Matches are sorted by those fields,
    and overlapping matches are all included. Insertions and deletions may shift key phrases relative to each other:
    shifts of up to ``slack`` words are always tolerated, and shifts of ``2 * slack`` or more never are.

    Null and empty texts have no words or matches. Texts are never truncated. Rows with null or duplicate IDs are
    scanned normally. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < sum(len(template.words) for template in templates) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    vocabulary = sorted({word for template in templates for word in template.words})
    files = materialize(_build_postings(documents, vocabulary))
    idf = _compute_idf(files, vocabulary)
    matches = _score_matches(
        _verify_key_phrases(
            _intersect_postings(files, templates, idf), templates, slack
        ),
        templates,
        idf,
    )
    matches_by_file = matches.groupBy("file").agg(
        F.collect_list(F.struct("word", "template", "label", "score")).alias("found")
    )
    scanned = files.drop("postings").join(matches_by_file, "file", "left")
    return scanned.select(
        "doc_id",
        "n_words",
        F.sort_array(F.coalesce("found", F.array())).alias("matches"),
    )


def _build_postings(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Build each row's ``postings`` and assign a unique ``file`` ID, which is stable only after materialization."""

    def to_posting(word: Column, position: Column) -> Column:
        return F.when(
            word.isin(vocabulary),
            F.struct(word.alias("word"), position.alias("position")),
        )

    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )
    tokenized = select_ids_and_texts(documents).select(
        "doc_id", pushdown_barrier(words=words)
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("file"),
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.array_compact(F.transform("words", to_posting)).alias("postings"),
    )


def _compute_idf(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    words = files.select(F.explode(F.array_distinct("postings.word")).alias("word"))
    doc_frequencies = dict(words.groupBy("word").count().collect())
    n_docs = files.count()
    return {
        word: math.log(1 + (n_docs + 1) / (doc_frequencies.get(word, 0) + 1))
        for word in vocabulary
    }


def _intersect_postings(
    files: DataFrame, templates: Sequence[Template], idf: dict[str, float]
) -> DataFrame:
    """Return the matched word ``offsets`` for each ``template`` and candidate ``start`` implied by an anchor."""
    postings, anchors = [], []
    for template_id, template in enumerate(templates):
        template_postings = [
            (template_id, offset, word) for offset, word in enumerate(template.words)
        ]
        postings += template_postings
        for start, length in template.key_phrases:
            anchors.append(
                max(
                    template_postings[start : start + length],
                    key=lambda posting: idf[posting[2]],
                )
            )
    anchor_words = sorted({word for _, _, word in anchors})
    candidate_files = files.where(
        F.exists("postings", lambda posting: posting["word"].isin(anchor_words))
    )
    file_postings = candidate_files.select("file", F.inline("postings"))

    hits = file_postings.join(
        F.broadcast(
            create_local_dataframe(files.sparkSession, anchors, _POSTING_SCHEMA)
        ),
        "word",
    )
    starts = hits.select(
        "file", "template", (F.col("position") - F.col("offset")).alias("start")
    )
    expected = starts.join(
        F.broadcast(
            create_local_dataframe(files.sparkSession, postings, _POSTING_SCHEMA)
        ),
        "template",
    )
    expected = expected.withColumn("position", F.col("start") + F.col("offset"))
    matched = expected.join(
        file_postings, ["file", "position", "word"], "left_semi"
    ).repartition("file")
    return matched.groupBy("file", "template", "start").agg(
        F.collect_set("offset").alias("offsets")
    )


def _verify_key_phrases(
    intersections: DataFrame, templates: Sequence[Template], slack: int
) -> DataFrame:
    """Return ``places`` and ``offsets`` for templates whose key phrases all match exactly within one window.

    Windows group candidate start positions. They are ``2 * slack`` words long and overlap by half.
    """
    rows = [
        (
            template_id,
            len(template.key_phrases),
            phrase_id,
            list(range(start, start + length)),
        )
        for template_id, template in enumerate(templates)
        for phrase_id, (start, length) in enumerate(template.key_phrases)
    ]
    phrases = create_local_dataframe(
        intersections.sparkSession,
        rows,
        "template int, phrases int, phrase int, needed array<int>",
    )
    phrase_matches = intersections.join(F.broadcast(phrases), "template").where(
        "size(array_except(needed, offsets)) = 0"
    )
    window_id = F.floor(F.col("start") / slack)
    windowed = phrase_matches.withColumn(
        "stretch", F.explode(F.array(window_id, window_id + 1))
    )
    matches_by_window = windowed.groupBy("file", "template", "stretch").agg(
        (F.size(F.collect_set("phrase")) == F.max("phrases")).alias("complete"),
        F.expr("collect_set(start + needed[0]) FILTER (WHERE phrase = 0)").alias(
            "places"
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias(
            "offsets"
        ),
    )
    return matches_by_window.where("complete")


def _score_matches(
    verified: DataFrame, templates: Sequence[Template], idf: dict[str, float]
) -> DataFrame:
    rows = [
        (template_id, template.label, [idf[word] for word in template.words])
        for template_id, template in enumerate(templates)
    ]
    template_weights = create_local_dataframe(
        verified.sparkSession, rows, "template int, label string, weights array<double>"
    )
    matched_weight = F.aggregate(
        "offsets", F.lit(0.0), lambda acc, offset: acc + F.col("weights")[offset]
    )
    score = matched_weight / F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight
    )
    matches = verified.join(F.broadcast(template_weights), "template").withColumn(
        "word", F.explode("places")
    )
    return matches.groupBy("file", "word", "template", "label").agg(
        F.max(score).alias("score")
    )
