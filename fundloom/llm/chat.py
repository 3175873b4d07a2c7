r"""Format conversations as training text with a loss mask, using only native Spark expressions.

The turn format is `<turn>role<text>first message<next>second message</turn>\n`. Consecutive messages
with the same role are merged into one turn. `&` and `<` in roles and messages are escaped to prevent
delimiter injection, so `parse_messages` recovers every message exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from fundloom.llm.columns import let

TURN_START = "<turn>"
TEXT_START = "<text>"
NEXT_MESSAGE = "<next>"
TURN_END = "</turn>\n"
ESCAPES = {"&": "&amp;", "<": "&lt;"}
LOSS_ROLE = "assistant"

# Appending to an array copies it, so aggregations that append process messages in chunks of this size.
STRETCH = 256


def format_conversations(
    messages: DataFrame, turns_per_example: int | None = None
) -> DataFrame:
    """Format rows (`conv_id`, `turn`, `role`, `text`) as one training example per conversation.

    Returns `conv_id`, `part`, `formatted`, `n_merged_turns` and `loss_mask`. The mask holds the zero-based,
    half-open UTF-8 byte ranges of the assistant's messages. An example must fit in one row.
    For unbounded conversations, `turns_per_example` splits them by turn number into parts that
    are formatted independently; otherwise `part` is 0.

    A null text or role is treated as empty, and texts are never truncated. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    part = (
        floor(col("turn") / turns_per_example)
        if turns_per_example
        else lit(0).cast("long")
    )
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    message = struct(col("turn").isNull().alias("unnumbered"), "turn", role, text)
    conversations_df = messages.groupBy("conv_id", part.alias("part")).agg(
        collect_list(message).alias("messages")
    )

    def build_example(turns: Column) -> Column:
        formatted = array_join(transform(turns, _render_turn), "").alias("formatted")
        return struct(
            formatted,
            size(turns).alias("n_merged_turns"),
            _build_loss_mask(turns).alias("loss_mask"),
        )

    turns = let(sort_array("messages"), _merge_turns)
    return conversations_df.select(
        "conv_id", "part", inline(array(let(turns, build_example)))
    )


def parse_messages(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original messages (`role`, `text`)."""

    def parse_turn(parts: Column) -> Column:
        role = _unescape(replace(parts[0], lit(TURN_START))).alias("role")
        return transform(
            split(parts[1], NEXT_MESSAGE),
            lambda text: struct(role, _unescape(text).alias("text")),
        )

    turns = array_remove(split(formatted, TURN_END), "")
    return flatten(
        transform(turns, lambda turn: let(split(turn, TEXT_START), parse_turn))
    )


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Concatenate the spans selected by the loss mask, without separators, and unescape the result."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: substring(data, span.start + 1, span.stop - span.start),
        )

    return _unescape(
        array_join(
            let(formatted.cast("binary"), extract_spans).cast("array<string>"), ""
        )
    )


def _merge_turns(messages: Column) -> Column:
    """Merge consecutive same-role messages of a sorted array into escaped (`role`, `texts`) structs."""

    def append_turn_stop(acc: Column, i: Column) -> Column:
        next_has_same_role = messages[i].role == get(messages, i + 1).role
        return when(next_has_same_role, acc).otherwise(array_append(acc, i + 1))

    def find_turn_stops(chunk_start: Column) -> Column:
        indices = sequence(
            chunk_start, least(chunk_start + STRETCH, size(messages)) - 1
        )
        return aggregate(indices, array().cast("array<int>"), append_turn_stop)

    def build_turn(start: Column, stop: Column) -> Column:
        texts = transform(
            sequence(start, stop - 1), lambda i: _escape(messages[i].text)
        )
        return struct(_escape(messages[start].role).alias("role"), texts.alias("texts"))

    turn_stops = flatten(
        transform(sequence(lit(0), size(messages) - 1, lit(STRETCH)), find_turn_stops)
    )
    return let(
        turn_stops,
        lambda stops: transform(
            stops, lambda stop, i: build_turn(zeroifnull(get(stops, i - 1)), stop)
        ),
    )


def _render_turn(turn: Column) -> Column:
    texts = array_join(turn.texts, NEXT_MESSAGE)
    return concat(lit(TURN_START), turn.role, lit(TEXT_START), texts, lit(TURN_END))


def _build_loss_mask(turns: Column) -> Column:
    def build_segments(turn: Column) -> Column:
        """Return each message's byte `length`, end offset relative to the previous message's end, and loss flag."""
        prefix_length = octet_length(turn.role) + len(
            TURN_END + TURN_START + TEXT_START
        )
        return transform(
            turn.texts,
            lambda text, i: struct(
                octet_length(text).alias("length"),
                (
                    octet_length(text)
                    + when(i == 0, prefix_length).otherwise(len(NEXT_MESSAGE))
                ).alias("advance"),
                (turn.role == LOSS_ROLE).alias("trained"),
            ),
        )

    def build_span(segment: Column, cumulative_bytes: Column) -> Column:
        stop = cumulative_bytes - len(
            TURN_END
        )  # The first turn has no preceding TURN_END
        return when(
            segment.trained,
            struct((stop - segment.length).alias("start"), stop.alias("stop")),
        )

    all_segments = flatten(transform(turns, build_segments))
    return array_compact(
        let(
            all_segments,
            lambda segments: zip_with(
                segments, _prefix_sums(segments.advance), build_span
            ),
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes by doubling the stride each pass (Hillis-Steele scan)."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda value, i: value + zeroifnull(get(sums, i - stride))
        )

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )


def _escape(text: Column) -> Column:
    for char, entity in ESCAPES.items():
        text = replace(text, lit(char), lit(entity))
    return text


def _unescape(text: Column) -> Column:
    for char, entity in reversed(ESCAPES.items()):
        text = replace(text, lit(entity), lit(char))
    return text
