"""Chat formatting in windows of a token budget, with built-in functions only.

A conversation is numbered block by block and cut into chunks of a fixed number of turns, so even a huge one spreads
over many tasks. Within a chunk, prefix sums of the turns' tokens choose the longest windows that fit.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.chat_template import CLOSING_TAG, escape, opening_tag
from milepost.llm.columns import index_range, let, prefix_sums

SYSTEM, ASSISTANT = "system", "assistant"

_BLOCK_BITS = 10
_LAST_BLOCK = 2**63 - 1
_SPAN_ARRAY_TYPE = "array<struct<history: int, start: int, end: int>>"


@dataclass(frozen=True)
class WindowBudget:
    """A window holds up to `tokens`, and repeats up to `history_turns` that have at most `history_tokens` together.

    A new window begins at the latest after `chunk_turns` turns.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    chunk_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.chunk_turns:
            raise ValueError("history_turns must be at least 0 and below chunk_turns")


def estimated_tokens(text: Column) -> Column:
    """One token for up to four letters, and one for every other character but white space."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Format the rows (`conv_id`, `turn`, `role`, `text`) as training windows of whole turns.

    Each turn is new in exactly one window. Before its new turns, a window repeats the system turn that opens the
    conversation, if any, and as much recent history as the budget allows. Returns `conv_id`, `first_turn` (the place
    of the first new turn, from 0), `n_repeated`, `n_new`, `text`, `n_tokens`, `loss_spans` and `over_budget`. The
    spans (`start` and exclusive `end`, in code points) cover the texts of the new assistant turns.

    No turn is cut or lost: one that cannot fit gets a window of its own that is `over_budget`. A null role or text is
    empty. Null turns come last, ties go by role and text, and a repeated row is another turn. Rows with a null id form
    one conversation. Other columns are ignored.
    """
    chunks = _chunk_turns(_number_turns(turns), budget, count_tokens)
    start = F.col("chunk") * budget.chunk_turns
    windows = chunks.select(
        "conversation.conv_id",
        F.inline(
            let(F.col("turns"), lambda own: _split_into_windows(own, start, budget))
        ),
    )

    members = F.col("members")
    n_repeated = F.col("n_repeated")
    n_tokens = F.element_at(prefix_sums(members["tokens"]), -1)
    return windows.select(
        "conv_id",
        members[n_repeated]["place"].alias("first_turn"),
        n_repeated,
        (F.size(members) - n_repeated).alias("n_new"),
        F.array_join(members["formatted"], "").alias("text"),
        n_tokens.alias("n_tokens"),
        _compute_loss_spans(members, n_repeated).alias("loss_spans"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its `place` in its `conversation`, and that conversation's `n_turns`."""
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(
            F.shiftright(F.col("turn").cast("long"), _BLOCK_BITS), F.lit(_LAST_BLOCK)
        ).alias("block"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    conversation = Window.partitionBy("conversation")
    sizes = rows.groupBy("conversation", "block").count()
    blocks = sizes.withColumns(
        {
            "before": F.sum("count").over(conversation.orderBy("block"))
            - F.col("count"),
            "n_turns": F.sum("count").over(conversation),
        }
    )
    in_block = Window.partitionBy("conversation", "block").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    place = F.col("before") + F.row_number().over(in_block) - 1
    return rows.join(blocks, ["conversation", "block"]).withColumn("place", place)


def _chunk_turns(
    turns: DataFrame, budget: WindowBudget, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each `chunk` with its formatted `turns` in order, led by the earlier ones that its windows may repeat."""

    def chunk_of(place: Column) -> Column:
        return F.floor(F.least(place, F.col("n_turns") - 1) / budget.chunk_turns)

    place, role = F.col("place"), F.col("role")
    retained = (place == 0) & (role == SYSTEM)
    needed_until = F.when(retained, F.col("n_turns")).otherwise(
        place + budget.history_turns
    )
    turn = F.struct(
        place,
        retained.alias("retained"),
        (role == ASSISTANT).alias("target"),
        F.length(opening_tag(role)).alias("opening_chars"),
        "formatted",
        count_tokens(F.col("formatted")).cast("long").alias("tokens"),
    )
    formatted = turns.withColumn(
        "formatted",
        F.concat(opening_tag(role), escape(F.col("text")), F.lit(CLOSING_TAG)),
    )
    chunks = F.sequence(chunk_of(place), chunk_of(needed_until))
    dealt = formatted.select(
        "conversation", F.explode(chunks).alias("chunk"), turn.alias("turn")
    )
    return dealt.groupBy("conversation", "chunk").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _split_into_windows(
    turns: Column, first_place: Column, budget: WindowBudget
) -> Column:
    """The windows of a chunk, each with its `members` and the number of them that are repeated."""

    def window(span: Column) -> Column:
        members = F.filter(
            turns,
            lambda turn, at: turn["retained"]
            | at.between(span["history"], span["end"] - 1),
        )
        n_repeated = F.size(members) - (span["end"] - span["start"])
        return F.struct(members.alias("members"), n_repeated.alias("n_repeated"))

    def spans(sums: Column) -> Column:
        def extend(chosen: Column, at: Column) -> Column:
            begins = (turns[at]["place"] == first_place) | (
                at == F.try_element_at(chosen, F.lit(-1))["end"]
            )
            return F.when(
                begins,
                F.array_append(chosen, _compute_window_span(at, turns, sums, budget)),
            ).otherwise(chosen)

        return F.aggregate(
            index_range(F.size(turns)), F.array().cast(_SPAN_ARRAY_TYPE), extend
        )

    return F.transform(let(prefix_sums(turns["tokens"]), spans), window)


def _compute_window_span(
    start: Column, turns: Column, sums: Column, budget: WindowBudget
) -> Column:
    """Where the `history` of the window whose first new turn is `start` begins, and where the window `end`s.

    It ends after an answer if it can, so that a question shares a window with its answer.
    """
    n_retained = (turns[0]["retained"] & (start > 0)).cast("int")
    room = budget.tokens - sums[n_retained]
    lowest_sum = F.greatest(sums[start] - budget.history_tokens, sums[start + 1] - room)
    affordable = F.size(F.filter(sums, lambda total: total < lowest_sum))

    def span(history: Column) -> Column:
        ends = F.filter(
            F.sequence(start + 1, F.size(turns)),
            lambda end: sums[end] - sums[history] <= room,
        )
        tidy_ends = F.filter(
            ends, lambda end: turns[end - 1]["target"] | (end == F.size(turns))
        )
        end = F.coalesce(F.array_max(tidy_ends), F.array_max(ends), start + 1)
        return F.struct(
            history.alias("history"), start.alias("start"), end.alias("end")
        )

    return let(
        F.least(
            start, F.greatest(n_retained, start - budget.history_turns, affordable)
        ),
        span,
    )


def _compute_loss_spans(members: Column, n_repeated: Column) -> Column:
    def spans(offsets: Column) -> Column:
        def span(at: Column) -> Column:
            start = offsets[at] + members[at]["opening_chars"]
            end = offsets[at + 1] - len(CLOSING_TAG)
            return F.struct(start.alias("start"), end.alias("end"))

        targets = F.filter(
            index_range(F.size(members)),
            lambda at: (at >= n_repeated) & members[at]["target"],
        )
        return F.transform(targets, span)

    return let(
        prefix_sums(F.transform(members["formatted"], lambda text: F.length(text))),
        spans,
    )
