"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds one row per event of a conversation.  Events are partitioned by
conversation and sorted by sequence; streamed deltas, edits and regenerations
are folded into the final messages.  Everything runs in Spark's own expressions,
with one shuffle, by conversation.

Rendered, a turn reads ``### role: text</turn>`` and a line end.  Characters that
could form one of these marks are escaped in roles and texts, so the original is
always recovered from the rendered text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
#: Escapes, in the order they are applied; undone in reverse order.
ESCAPES = [("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c")]


def escape(text: Column) -> Column:
    """Replace every character that occurs in a mark."""
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def turn_events(turns: DataFrame) -> DataFrame:
    """Finished turns (``conv_id``, ``turn``, ``role``, ``text``) as a log of complete messages.

    Each row is a message of its own, also if it repeats another; rows of equal
    ``turn`` are ordered by role and text.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select(
        "conv_id", number.alias("seq"), number.alias("message"), F.lit("message").alias("action"), "role", "text"
    )


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into the messages that stand at its end.

    ``events`` has ``conv_id``, ``seq``, ``message`` (the message's number in its
    conversation), ``action``, ``role`` and ``text``.  ``message`` starts a
    message, ``delta`` appends to it, ``edit`` replaces its text, ``regenerate``
    discards it and all later messages and starts it again.  An event delivered
    twice (all columns equal) counts once.  Null texts and roles count as empty.

    Returns ``conv_id``, ``message``, ``role`` and ``text``.
    """
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, -1)
    restart = F.min(F.when(F.col("action") == "regenerate", F.col("message"))).over(later)
    sets = F.col("action") != "delta"
    event = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), "action")
    return (
        events.withColumn("restart", restart)
        .where(F.col("restart").isNull() | (F.col("message") < F.col("restart")))
        .groupBy("conv_id", "message")
        .agg(
            F.array_sort(F.collect_set(event)).alias("events"),
            F.max(F.when(sets, F.col("seq"))).alias("since"),
            F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        )
        .select(
            "conv_id", "message", "role",
            F.array_join(
                F.transform(
                    F.filter("events", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since"))),
                    lambda e: e["text"],
                ), "",
            ).alias("text"),
        )
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``segments`` of rendered text, each in or out of the loss mask.

    Joined, the ``text`` of the segments is the training text; the loss is taken
    over segments with ``trained``, which hold exactly the texts of ``trained_role``.
    """
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    turns = F.transform(
        F.array_sort(F.collect_list(F.struct("message", "role", "text"))),
        lambda m: F.array(
            piece(F.concat(F.lit(START), escape(m["role"]), F.lit(AFTER_ROLE)), F.lit(False)),
            piece(escape(m["text"]), m["role"] == trained_role),
            piece(F.lit(END), F.lit(False)),
        ),
    )
    return messages.groupBy("conv_id").agg(F.flatten(turns).alias("segments"))


def formatted(segments: Column) -> Column:
    """The training text of rendered segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """Roles and texts of a rendered conversation, as an array of structs."""
    turns = F.filter(F.split(text, END), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(F.substring(t, len(START) + 1, 2**31 - 1), AFTER_ROLE, 2))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format conversations and report what the rendered text gives back.

    Returns ``conv_id``, the number of turns and a digest of them, length and
    digest of the unescaped text under the loss mask, and the length of the
    rendered text.
    """
    rendered = render(final_messages(turn_events(turns))).select("conv_id", "segments", formatted(F.col("segments")).alias("output"))
    loss = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: s["text"]), ""))
    read = rendered.select("conv_id", "output", read_turns(F.col("output")).alias("turns"), loss.alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("output").cast("bigint").alias("formatted_chars"),
    )
