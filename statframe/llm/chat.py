"""Rebuilding conversations from a log of events and rendering them as training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
"""Control strings: start of a turn, end of a turn, and a line break inside a role."""


def escape(text: Column) -> Column:
    r"""Put one more ``\`` between each ``<`` and ``|``, so that no text contains a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final text of every message in a log of chat events.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq`` (the order of events), ``role``, ``kind`` and ``text``. A ``delta``
    adds its text to the message, an ``edit`` replaces the message by its text,
    and a ``regenerate`` starts the message anew with its text. Other kinds
    count as deltas, null texts as empty. The role is that of the last event
    that names one. Events of one message that tie in ``seq`` are taken in the
    order of kind and text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    numbered = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i))
    start = F.coalesce(F.array_max(numbered), F.lit(0))
    current = F.slice("log", start + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return log.select("conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                      F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: its messages in order as ``segments`` of text, each with its ``loss`` flag.

    The formatted conversation is the texts of all segments joined. The loss
    mask covers what assistants say, and neither turn marks nor other roles.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE))
    turn = F.struct("message", F.array(
        F.struct(F.concat(F.lit(TURN), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss"))).alias("segments"))
    turns = F.array_sort(F.collect_list(turn))
    return messages.groupBy("conv_id").agg(F.flatten(F.transform(turns, lambda t: t["segments"])).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(head) + 2, F.length(part) - F.length(head) - F.lit(len(END) + 2))
        return F.struct(unescape(F.replace(head, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Fold and render a log of chat events, then read turns and loss text back from the output.

    Returns per conversation the number of turns, a checksum of roles and texts,
    the length and checksum of the text under the loss mask, and the length of
    the formatted conversation.
    """
    rendered = render(fold_events(events)).withColumn("formatted", formatted())
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (rendered.select("conv_id", turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
