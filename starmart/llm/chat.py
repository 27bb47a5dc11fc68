"""Format conversations for training using a finite-state machine over their roles.

The state is the role of the previous turn. A conversation can therefore be split into chunks of
turns, each depending only on the last role of the previous chunk, so even a very long conversation
never has to be collected in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from starmart.llm.columns import text_or_empty

TURNS_PER_CHUNK = 1024


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into segments with loss flags.

    The result has ``conv_id``, ``position`` (the number of earlier turns), ``n_turns``,
    ``is_last``, ``segments`` and ``fault``. It has one row per conversation, or more if the
    conversation spans multiple chunks of ``stretch_turns`` turn numbers. Every turn is formatted;
    ``fault`` holds the first validation error: 'unnumbered', 'repeated', 'unknown_role',
    'out_of_order' or 'unfinished'.

    A null text or role is treated as empty, and null ids form one conversation. Null turn numbers
    sort last, and ties are broken by role and text. Other columns are ignored. Empty input
    produces empty output.
    """
    chunk_id = F.floor(F.col("turn") / stretch_turns).alias("stretch")
    role = F.coalesce("role", F.lit("")).alias("role")
    key = F.struct("conv_id", chunk_id).alias("key")
    keyed_turns = turns.select(key, "turn", role, text_or_empty().alias("text"))
    turn_window = Window.partitionBy("key").orderBy("turn", "role", "text")
    row_number = F.row_number().over(turn_window)
    turns_with_state = keyed_turns.join(
        _compute_chunk_states(keyed_turns), "key"
    ).select(
        *keyed_turns.columns,
        F.floor((row_number - 1) / stretch_turns).alias("overflow"),
        (F.col("n_before") + row_number - 1).alias("position"),
        F.coalesce(F.lag("role").over(turn_window), "entry_state").alias("state"),
        (F.lag("turn").over(turn_window) == F.col("turn")).alias("is_repeated"),
        (F.col("is_last") & (row_number == F.col("n_turns"))).alias("is_last"),
    )
    segments = template.emit(F.col("state"), F.col("role"), F.col("text")).alias(
        "segments"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", segments, _validation_error(template)))
    )
    return (
        turns_with_state.groupBy("key", "overflow")
        .agg(sorted_turns.alias("turns"), F.bool_or("is_last").alias("is_last"))
        .select(
            "key.conv_id",
            F.col("turns")[0]["position"].alias("position"),
            F.size("turns").cast("long").alias("n_turns"),
            "is_last",
            F.flatten("turns.segments").alias("segments"),
            F.get(F.array_compact("turns.fault"), 0).alias("fault"),
        )
    )


def filter_valid_conversations(formatted: DataFrame) -> DataFrame:
    """Keep only the rows of conversations with no validation error in any turn."""
    invalid_ids = formatted.filter(F.isnotnull("fault")).select(
        F.col("conv_id").alias("rejected")
    )
    return formatted.join(
        invalid_ids.distinct(), F.expr("conv_id <=> rejected"), "left_anti"
    )


def formatted_text() -> Column:
    """Concatenate a row's ``segments`` into a single string."""
    return F.array_join("segments.text", "")


def _compute_chunk_states(keyed_turns: DataFrame) -> DataFrame:
    """Return the entry state and position within the conversation for each chunk ``key``."""
    chunk_window = Window.partitionBy("key.conv_id").orderBy(
        F.asc_nulls_last("key.stretch")
    )
    last_role = F.max(F.struct("turn", "role"))["role"]
    return (
        keyed_turns.groupBy("key")
        .agg(F.count("*").alias("n_turns"), last_role.alias("exit_state"))
        .select(
            "key",
            "n_turns",
            (F.sum("n_turns").over(chunk_window) - F.col("n_turns")).alias("n_before"),
            F.lag("exit_state").over(chunk_window).alias("entry_state"),
            F.lead("n_turns").over(chunk_window).isNull().alias("is_last"),
        )
    )


def _validation_error(template: ChatTemplate) -> Column:
    role = F.col("role")
    return (
        F.when(F.isnull("turn"), "unnumbered")
        .when(F.col("is_repeated"), "repeated")
        .when(~role.isin(list(template.roles)), "unknown_role")
        .when(~template.allows(F.col("state"), role), "out_of_order")
        .when(F.col("is_last") & ~template.may_end(role), "unfinished")
        .alias("fault")
    )
