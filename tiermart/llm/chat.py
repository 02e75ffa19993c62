"""Conversion of conversations into training examples, using only DataFrame functions.

Each assistant turn becomes a separate example, with all earlier turns as context and a loss mask
covering only that reply. A turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. Within the
text, a `<` followed by `|` or a backslash is escaped by inserting a backslash after it, so content
can't be mistaken for a marker and the original can be restored. Roles are percent-encoded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    inline,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from tiermart.llm.corpus import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_TURN_SUFFIX = f"{TURN_END}\n"
# Output size is quadratic in conversation length, so examples are built in batches across tasks.
_EXAMPLES_PER_BATCH = 16


def escape(text: Column) -> Column:
    """Escape `text` so that it contains no `<|`."""
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Restore text encoded by `escape`."""
    return replace(text, lit("<\\"), lit("<"))


def _render_turns(conversations: DataFrame, target_role: str) -> DataFrame:
    role = coalesce("role", lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    body = escape(col("text"))
    turns = turns.withColumn("rendered", concat(header, body, lit(_TURN_SUFFIX)))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return turns.select(
        "conv_id",
        "rendered",
        row_number().over(turn_window).alias("n_turns"),
        F.sum(length("rendered")).over(cumulative_window).cast("int").alias("end"),
        (col("role") == target_role).alias("trainable"),
        length(body).alias("body_chars"),
    )


def expand_prefixes(
    conversations: DataFrame,
    target_role: str = "assistant",
    *,
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per `target_role` turn from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has `conv_id`, `n_turns`, `text`, a loss mask from `loss_start` to `loss_end`
    (zero-based code point offsets, end exclusive), and `is_whole`, which is true if it contains the
    entire conversation. With `keep_unanswered`, a conversation that ends on another role also gets
    a full-length example with an empty mask, so no turn is dropped.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null id form a single
    conversation. Nothing is truncated, so a conversation, like its last example, must fit in one
    column value. Empty input produces no examples.
    """
    turn_metadata = struct("n_turns", "end", "trainable", "body_chars")
    grouped = _render_turns(conversations, target_role).groupBy("conv_id")
    grouped = grouped.agg(
        sort_array(collect_list(struct("n_turns", "rendered")))["rendered"].alias(
            "turns"
        ),
        sort_array(collect_list(turn_metadata)).alias("marks"),
        count("*").alias("all_turns"),
    )

    def is_target(turn: Column) -> Column:
        is_last = turn["n_turns"] == col("all_turns")
        return turn["trainable"] | (is_last & keep_unanswered)

    full_text = array_join("turns", "")
    targets = F.filter("marks", is_target)
    with_targets = grouped.select(
        "conv_id", "all_turns", full_text.alias("text"), targets.alias("targets")
    )
    batch_starts = sequence(lit(1), size("targets"), lit(_EXAMPLES_PER_BATCH))
    batches = (
        with_targets.withColumn(
            "first", explode(when(size("targets") > 0, batch_starts))
        )
        .withColumn("targets", F.slice("targets", col("first"), _EXAMPLES_PER_BATCH))
        .withColumn("text", left("text", element_at("targets", -1)["end"]))
        .repartition("conv_id", "first")
    )
    body_end = col("end") - len(_TURN_SUFFIX)
    trainable = col("trainable")
    loss_end = body_end + (len(TURN_END) if train_end_marker else 0)
    return batches.select("conv_id", "all_turns", "text", inline("targets")).select(
        "conv_id",
        "n_turns",
        left("text", col("end")).alias("text"),
        when(trainable, body_end - col("body_chars")).otherwise(0).alias("loss_start"),
        when(trainable, loss_end).otherwise(0).alias("loss_end"),
        (col("n_turns") == col("all_turns")).alias("is_whole"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        line_end = instr(turn, "\n")
        role = substr(turn, lit(len(TURN_START) + 1), line_end - len(TURN_START) - 1)
        body = unescape(substr(turn, line_end + 1))
        return struct(url_decode(role).alias("role"), body.alias("text"))

    turns = split(text, rf"\Q{_TURN_SUFFIX}\E")
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    return unescape(substr("text", start + 1, col("loss_end") - start))
