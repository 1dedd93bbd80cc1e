"""Format preference pairs for reward models and direct preference optimization (DPO) with built-in Spark functions.

Chosen and rejected conversations usually start with the same turns. Their longest common prefix is rendered once as
the prompt. The remaining turns on each side form its completion, with a loss mask marking the assistant's output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.checks import require_columns
from formline.operators.joins import prepare_skew_join
from formline.operators.layout import pushdown_barrier
from formline.operators.running import running_sum, with_running_aggregates
from formline.operators.segments import plan_ordered_groups

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns, defaulting to ChatML.

    Each turn concatenates ``opening``, the role, ``after_role``, the text, ``closing`` and ``separator``. The loss mask
    covers the text and ``closing`` of turns from ``trained_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns,
            lambda turn: F.concat(
                self._header(turn), self._body(turn), F.lit(self.separator)
            ),
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans of ``render(turns)`` as zero-based ``start`` and ``end`` code point offsets."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = F.expr(
            "cast((0, array()) AS struct<length: int, spans: array<struct<start: int, end: int>>>)"
        )
        return F.aggregate(turns, initial, add_turn)["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair conversations by ``conv_id`` from two DataFrames with ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``prompt``, its turn count ``prompt_turns``, the ``chosen`` and ``rejected``
    completions, ``chosen_mask``, ``rejected_mask`` and ``usable`` (whether both completions contain a turn from the
    trained role). Each pair produces one row with part 0, unless it exceeds ``turns_per_part`` turns. Longer pairs are
    split into parts, each with its own masks, so that no conversation has to fit in a single task.

    Turns are compared by role and text; turn numbers only determine order. Null turn numbers sort last, with ties
    broken by role and text hash. Duplicate rows become repeated turns. Null roles default to ``unknown`` and null texts
    to an empty string. Texts are never truncated or modified. Rows with a null ``conv_id`` form one conversation. A
    missing side has no turns, and identical sides become a prompt with empty completions. Other columns are ignored,
    and empty input produces empty output.
    """
    parts = _group_turns_by_part(
        _normalize_turns(chosen, "chosen").unionByName(
            _normalize_turns(rejected, "rejected")
        ),
        turns_per_part,
    )
    part_offset = F.col("part") * turns_per_part
    mismatches = F.zip_with(*SIDES, lambda left, right: ~left.eqNullSafe(right))
    first_mismatch = (
        part_offset + F.nullif(F.array_position(mismatches, True), F.lit(0)) - 1
    )
    pairs = parts.groupBy("pair").agg(
        F.coalesce(F.min(first_mismatch), F.max(part_offset + F.size("chosen"))).alias(
            "prompt_turns"
        ),
        *[
            F.max(part_offset + _last_trained_turn_index(F.col(side), template)).alias(
                f"last_{side}"
            )
            for side in SIDES
        ],
    )

    n_shared_turns = F.greatest(
        F.lit(0), F.least(F.col("prompt_turns") - part_offset, F.lit(turns_per_part))
    ).cast("int")
    completions = {
        side: F.slice(side, n_shared_turns + 1, turns_per_part) for side in SIDES
    }
    return parts.join(prepare_skew_join(pairs, ["pair"]), "pair").select(
        "pair.conv_id",
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, n_shared_turns)).alias("prompt"),
        *[template.render(turns).alias(side) for side, turns in completions.items()],
        *[
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ],
        F.expr(
            "(last_chosen >= prompt_turns AND last_rejected >= prompt_turns) IS TRUE"
        ).alias("usable"),
    )


def _normalize_turns(conversations: DataFrame, side: str) -> DataFrame:
    require_columns(
        conversations, ["conv_id", "turn", "role", "text"], f"{side} conversations"
    )
    return conversations.select(
        F.struct("conv_id").alias("pair"),
        F.lit(side).alias("side"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _group_turns_by_part(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each side's turns into an ordered array per ``pair`` and ``part``."""
    groups = plan_ordered_groups(
        turns, ["pair"], [F.col("turn").isNull(), "turn", "role", F.xxhash64("text")]
    )
    running_counts = {
        f"earlier_{side}": running_sum((F.col("side") == side).cast("int"))
        for side in SIDES
    }
    turn_index = F.expr("if(side = 'chosen', earlier_chosen, earlier_rejected)")
    indexed = with_running_aggregates(turns, groups, **running_counts).withColumn(
        "place", turn_index
    )
    entry = F.struct("place", F.struct("role", "text").alias("turn"))
    grouped = indexed.groupBy(
        "pair", F.expr(f"place div {turns_per_part}").alias("part")
    ).agg(
        *[
            F.collect_list(F.when(F.col("side") == side, entry)).alias(side)
            for side in SIDES
        ]
    )
    return grouped.select(
        "pair",
        "part",
        pushdown_barrier(**{side: F.sort_array(side)["turn"] for side in SIDES}),
    )


def _last_trained_turn_index(turns: Column, template: ChatTemplate) -> Column:
    return F.array_max(
        F.transform(
            turns,
            lambda turn, index: F.when(turn["role"] == template.trained_role, index),
        )
    )
