"""Quality filtering with built-in Spark functions: per-document text metrics and per-host boilerplate detection.

Menus, footers and cookie notices appear as lines shared by many documents from the same host. These lines are removed,
and documents with too little remaining text are rejected. The counts shuffle only hashes and are partially aggregated
before each shuffle, so neither a large host nor a line present in every document causes task skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.frames import alias_passthrough_columns, select_ids_and_texts
from formline.operators.checks import require_columns
from formline.operators.joins import lookup
from formline.operators.layout import pushdown_barrier
from formline.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = ("base_failed", "kept", "removed_lines", "n_removed_words")

_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing boilerplate lines and rejecting documents.

    Attributes:
        host: name of the column that identifies a document's source.
        min_words: minimum word count required to pass the base rules.
        max_repeat_percent: maximum percentage of words in repeated trigrams allowed by the base rules.
        max_line_documents: a line is removed when its document frequency within a host exceeds both this count
            and ``max_line_share``. Exact duplicates count as one document.
        max_line_share: document frequency threshold as a fraction of the host's documents.
        max_spared_documents: a line in more of a host's documents than this is removed regardless of ``max_line_share``.
        min_words_left: a document that loses lines is rejected if fewer words than this remain.
        min_share_left: a document that loses lines is rejected if less than this fraction of its words remains.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_words_left: int = 20
    min_share_left: float = 0.25
    max_spared_documents: int = 1000


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` and ``RESULT_COLUMNS`` to every row, replacing existing columns with those names.

    - ``n_words``, ``word_chars``: word count and total code points in words. Words are split on ASCII whitespace.
    - ``n_symbols``: number of characters typical of markup and spam.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: number of words in trigrams that occur more than once in the text.
    - ``removed_lines``, ``n_removed_words``: zero-based indices of the boilerplate lines and their total word count.
      Line comparison ignores case, spacing and the values of numbers. Blank lines are preserved.
    - ``base_failed``: the document is too short or too repetitive.
    - ``kept``: the document passes the base rules and has enough text left after boilerplate removal.

    Null text is treated as empty, with all metrics 0. Texts are never truncated. Documents with a null host are grouped
    as one host. Rows with null or duplicate ids are evaluated normally, and empty input gives empty output.
    """
    require_columns(documents, [rules.host], "documents")
    passthrough = alias_passthrough_columns(documents, METRIC_COLUMNS + RESULT_COLUMNS)
    texts = select_ids_and_texts(
        documents, F.xxhash64(documents[rules.host]).alias("host"), *passthrough.hidden
    )
    # Null struct fields compare equal, so this join key also works for rows with a null id.
    texts = texts.withColumn(
        "document", F.struct("doc_id", "host", F.xxhash64("text").alias("content"))
    )
    metrics = _compute_text_metrics(texts, ["document", *passthrough.names])
    joined = lookup(
        metrics,
        _find_boilerplate(materialize(_explode_lines(texts)), rules),
        ["document"],
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = (n_removed > 0) & (
        n_words - n_removed
        < F.greatest(F.lit(rules.min_words_left), rules.min_share_left * n_words)
    )
    return joined.select(
        *passthrough.restored,
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns and boilerplate lines removed.

    If there is an ``n_chars`` column, it is recomputed for rows whose text changes.
    """
    passthrough = alias_passthrough_columns(documents)
    projected = documents.select(
        *dict.fromkeys(["doc_id", "text", rules.host]), *passthrough.hidden
    )
    accepted = evaluate_quality(projected, rules).where("kept")
    column_aliases = dict(zip(documents.columns, passthrough.names, strict=True))
    lines = F.when(F.size("removed_lines") > 0, F.split(column_aliases["text"], "\n"))
    with_lines = accepted.select(
        *passthrough.names, "removed_lines", pushdown_barrier(lines=lines)
    )
    retained_indices = F.array_except(_index_range(F.size("lines")), "removed_lines")
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    cleaned = with_lines.select(
        *passthrough.names,
        pushdown_barrier(text=F.when(F.col("lines").isNotNull(), cleaned_text)),
    )
    updates = {
        column_aliases[name]: F.coalesce(
            value.cast(documents.schema[name].dataType), column_aliases[name]
        )
        for name, value in (("text", F.col("text")), ("n_chars", F.length("text")))
        if name in column_aliases
    }
    return cleaned.withColumns(updates).select(*passthrough.restored)


def _compute_text_metrics(texts: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` for each row and return them with ``passthrough_cols``.

    Repeated n-grams are found by sorting. Integer keys that pack an n-gram's hash and position are cheap to sort. Only
    n-grams with a duplicate hash are then sorted by their words, which keeps the count exact despite hash collisions.
    """
    words = F.col("words")

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    parsed_cols = pushdown_barrier(
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        n_symbols=F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
    )
    parsed = texts.select(*passthrough_cols, parsed_cols)

    starts = _index_range(F.size(words) - WINDOW_WORDS + 1)
    keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS)
        + start,
    )
    n_dup_lines = F.size("lines") - F.size(F.array_distinct("lines"))
    hashed = parsed.select(
        *passthrough_cols,
        "words",
        "n_symbols",
        pushdown_barrier(keys=F.sort_array(keys), n_dup_lines=n_dup_lines),
    )

    candidates = F.transform(
        _filter_repeated(F.col("keys"), lambda key: F.shiftright(key, _POSITION_BITS)),
        decode_key,
    )
    size_metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
    }
    with_counts = hashed.select(
        *passthrough_cols,
        "n_symbols",
        "n_dup_lines",
        pushdown_barrier(windows=F.sort_array(candidates), **size_metrics),
    )

    repeated_ngrams = _filter_repeated(F.col("windows"), lambda ngram: ngram["words"])
    word_indices = F.transform(
        repeated_ngrams,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + WINDOW_WORDS - 1),
    )
    metrics = with_counts.select(
        "*",
        pushdown_barrier(
            n_repeat_words=F.size(F.array_distinct(F.flatten(word_indices)))
        ),
    )
    return metrics.select(
        *passthrough_cols, *[F.col(name).cast("bigint") for name in METRIC_COLUMNS]
    )


def _index_range(stop: Column) -> Column:
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1)).otherwise(F.array())


def _filter_repeated(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key_fn`` value as an adjacent element."""
    return F.filter(
        sorted_array,
        lambda x, i: key_fn(x).isin(
            [key_fn(F.get(sorted_array, i + offset)) for offset in (-1, 1)]
        ),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with ``document``, ``number``, ``n_words`` and a hash of the normalized line."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    normalized = F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower("raw"), "[0-9]+", "0"), r"[\x20\x09-\x0D]+", " "
        )
    )
    n_spaces = F.octet_length("normal") - F.octet_length(
        F.replace("normal", F.lit(" "))
    )
    non_blank = lines.select(
        "document", "number", pushdown_barrier(normal=normalized)
    ).where("normal != ''")
    return non_blank.select(
        "document",
        "number",
        (n_spaces + 1).alias("n_words"),
        F.xxhash64("normal").alias("line"),
    )


def _find_boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each document that contains boilerplate."""
    lines = lines.withColumn("host", F.col("document.host"))
    doc_count = F.count_distinct("document.content")
    host_sizes = lines.groupBy("host").agg(doc_count.alias("host_size"))
    doc_frequencies = lines.groupBy("host", "line").agg(doc_count.alias("holders"))
    frequent_lines = lookup(
        doc_frequencies.where(F.col("holders") > rules.max_line_documents),
        host_sizes,
        ["host"],
        "inner",
    )
    threshold = F.least(
        rules.max_line_share * F.col("host_size"), F.lit(rules.max_spared_documents)
    )
    boilerplate = frequent_lines.where(F.col("holders") > threshold)
    removed_lines = lookup(lines, boilerplate, ["host", "line"], "left_semi").select(
        "document", "number", "n_words"
    )
    line_numbers = F.sort_array(F.collect_list("number")).alias("removed_lines")
    return (
        removed_lines.distinct()
        .groupBy("document")
        .agg(line_numbers, F.sum("n_words").alias("n_removed_words"))
    )
