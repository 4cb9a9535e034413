"""Split conversations into training windows that fit a token budget, and parse those windows back into turns.

A window contains the conversation's system turn, a few history turns, and a span of new turns. Each turn is new in
exactly one window, and assistant text counts toward the loss only in that window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    width_bucket,
)

from menagerie.llm.corpus import null_to_empty
from menagerie.operators.balance import ROWS_PER_TASK
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import join_lookup
from menagerie.sources.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Chat template overhead per turn: two delimiters, the role and two newlines.
_TEMPLATE_TOKENS = 5

# Partition key for formatting: identifies a whole conversation, or one part of an oversized conversation.
PART_COLUMNS = ["conv_id", "part", "n_parts"]


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: total tokens, tokens reserved for history, and the maximum number of history turns."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                "the history must not be negative, and must leave room for new turns"
            )


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary: one per 1-4 letters, 1-3 digits, or other non-space character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|[^ ]"))


def escape(text: Column) -> Column:
    """Escape special tokens by inserting a backslash after each ``<`` that precedes ``|`` or a backslash."""
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    turns_per_part: int = ROWS_PER_TASK,
) -> DataFrame:
    """Format turns ``(conv_id, turn, role, text)`` into one row per training window. The text is shuffled once.

    Each window has its ``conv_id``, the sort keys ``part`` and ``first_new_turn``, its ``text`` and ``n_tokens``,
    ``n_context_turns`` (the number of leading turns repeated from earlier windows), and ``loss_spans`` (``start`` and
    exclusive ``end`` offsets in code points). Turns are never truncated: a turn that does not fit alongside the system
    turn gets its own window, flagged ``over_budget``. Conversations with more than ``turns_per_part`` turns are split
    into ``n_parts`` parts and formatted in parallel. Each part starts with the system turn and no history.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Extra columns are ignored,
    and empty input produces empty output.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    n_tokens = count_tokens(escape(col("text"))) + _TEMPLATE_TOKENS
    parts = _split_conversations(turns, turns_per_part).withColumn("tokens", n_tokens)
    windows = _render_windows(
        _assign_turns_to_windows(_with_spans(parts, budget), budget)
    )
    return windows.withColumn("over_budget", col("n_tokens") > budget.tokens)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding ``new_turns`` (role and text) and ``loss_text`` (the text in its loss spans)."""

    def parse_turn(rendered: Column) -> Column:
        role_and_text = split(
            substr(rendered, lit(1), length(rendered) - len(TURN_END)), "\n", 2
        )
        return struct(
            url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    def extract_span_text(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["end"] - span["start"]))

    new_turns = F.filter(
        split("text", rf"\Q{TURN_START}\E"), lambda _, i: i > col("n_context_turns")
    )
    loss_text = array_join(transform("loss_spans", extract_span_text), "")
    return windows.withColumns(
        {"new_turns": transform(new_turns, parse_turn), "loss_text": loss_text}
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Bucket oversized conversations into equal-width turn ranges, replicating the system turn into later parts."""
    n_parts = ceil(count("turn") / turns_per_part).alias("n_parts")
    turn_ranges = turns.groupBy("conv_id").agg(
        n_parts, F.min("turn").alias("low"), F.max("turn").alias("high")
    )
    oversized = materialize(turn_ranges.filter(col("n_parts") > 1))
    part = least(width_bucket("turn", "low", "high", col("n_parts")), "n_parts") - 1
    bucketed = join_lookup(turns, oversized, ["conv_id"], "left").withColumn(
        "part", coalesce(part, lit(0))
    )

    oversized_turns = bucketed.filter(isnotnull("n_parts"))
    system_turns = first_per_group(oversized_turns, ["conv_id"], _turn_order()).filter(
        col("role") == "system"
    )
    system_turns = system_turns.select(*turns.columns, col("part").alias("own_part"))
    copies = join_lookup(
        oversized_turns.select(*PART_COLUMNS).distinct(), system_turns, ["conv_id"]
    ).filter(col("part") > col("own_part"))
    columns = [*turns.columns, "part", coalesce("n_parts", lit(1)).alias("n_parts")]
    return bucketed.select(*columns, lit(True).alias("is_new")).union(
        copies.select(*columns, lit(False))
    )


def _with_spans(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign the same ``span`` to turns whose cumulative token counts end in the same stride.

    A span's first turn may start before the stride by using the history budget. If it would exceed that budget, it
    gets its own span. A multi-turn span therefore always fits the window budget.
    """
    window_spec = (
        Window.partitionBy(*PART_COLUMNS)
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumns(
        {
            "position": row_number().over(window_spec) - 1,
            "so_far": F.sum("tokens").over(window_spec),
            "system_tokens": first(
                when(col("role") == "system", col("tokens")).otherwise(0)
            ).over(window_spec),
        }
    )
    available_tokens = greatest(budget.tokens - col("system_tokens"), lit(1))
    stride = greatest(available_tokens - budget.history_tokens, lit(1))
    end = col("so_far") - col("system_tokens")
    start = end - col("tokens")
    stride_idx = call_function("div", end - 1, stride)
    needs_own_span = start < (stride_idx + 1) * stride - available_tokens
    # The system turn always shares a span with the next turn, regardless of that turn's length.
    turns = turns.withColumn(
        "span",
        when(start <= 0, 0).otherwise(2 * stride_idx - needs_own_span.cast("int")),
    )
    return turns.withColumn(
        "span_end", F.max("so_far").over(Window.partitionBy(*PART_COLUMNS, "span"))
    )


def _assign_turns_to_windows(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Explode each turn into one row per window that includes it as a new, history or system turn."""
    window_spec = Window.partitionBy(*PART_COLUMNS).orderBy("position")
    turn = struct("position", "role", "text", "tokens")

    def build_member(span: Column, turn_struct: Column, is_new: Column) -> Column:
        return struct(
            span.alias("span"), turn_struct.alias("shown"), is_new.alias("is_new")
        )

    def build_history_member(offset: int) -> Column:
        span, span_end = (
            lead(name, offset).over(window_spec) for name in ("span", "span_end")
        )
        is_span_start = span > lead("span", offset - 1).over(window_spec)
        fits_budget = (
            col("system_tokens") + span_end - col("so_far") + col("tokens")
            <= budget.tokens
        )
        is_dialogue_turn = col("so_far") > col("system_tokens")
        return when(
            is_span_start & fits_budget & is_dialogue_turn,
            build_member(span, turn, lit(False)),
        )

    needs_system = (col("span") > lag("span").over(window_spec)) & (
        col("system_tokens") > 0
    )
    members = array(
        build_member(col("span"), turn, col("is_new")),
        when(
            needs_system,
            build_member(col("span"), first(turn).over(window_spec), lit(False)),
        ),
        *map(build_history_member, range(1, budget.history_turns + 1)),
    )
    member_arrays = turns.select(*PART_COLUMNS, array_compact(members).alias("members"))
    return member_arrays.select(*PART_COLUMNS, inline("members")).select(
        *PART_COLUMNS, "span", "shown.*", "is_new"
    )


def _render_windows(members: DataFrame) -> DataFrame:
    members = members.withColumn("text", escape(col("text")))
    rendered = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "text", lit(TURN_END)
    )
    window_spec = Window.partitionBy(*PART_COLUMNS, "span").orderBy("position")
    members = members.withColumn(
        "end", F.sum(length(rendered)).over(window_spec) - len(TURN_END)
    )

    is_target = col("is_new") & (col("role") == "assistant")
    loss_span = struct((col("end") - length("text")).alias("start"), "end")
    sorted_turns = sort_array(
        collect_list(struct("position", rendered.alias("marked")))
    )
    windows = members.groupBy(*PART_COLUMNS, "span").agg(
        F.min(when(col("is_new"), col("position"))).alias("first_new_turn"),
        array_join(sorted_turns["marked"], "").alias("text"),
        F.sum("tokens").alias("n_tokens"),
        count_if(~col("is_new")).alias("n_context_turns"),
        sort_array(collect_list(when(is_target, loss_span))).alias("loss_spans"),
    )
    return windows.drop("span")
