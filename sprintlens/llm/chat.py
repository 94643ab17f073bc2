"""Chat logs folded into final messages and rendered for training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that the template uses, and the codes that stand for them inside
#: roles and texts. The backslash comes first, so codes are never coded again.
CODES = [("\\", "\\b"), ("#", "\\h"), ("<", "\\l")]
TURN_START, TURN_END = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    return reduce(lambda t, code: F.replace(t, F.lit(code[0]), F.lit(code[1])), CODES, text)


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return reduce(lambda t, code: F.replace(t, F.lit(code[1]), F.lit(code[0])), CODES[::-1], text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final ``conv_id, message, role, text`` from a log of chat events.

    ``events`` has ``conv_id, seq, message, kind, role, text``. In order of
    ``seq``, a ``delta`` adds to its message's text; a ``message``, ``edit`` or
    ``regenerate`` replaces all that the message held before. An event
    delivered twice (same conversation, message and ``seq``) counts once. The
    role is the last one given. Null texts are empty, a null ``seq`` comes
    first, and a null kind counts as a delta.
    """
    of_message = Window.partitionBy("conv_id", "message")
    starts_anew = F.col("kind").isin("message", "edit", "regenerate")
    last_start = F.max(F.when(starts_anew, F.col("seq"))).over(of_message)
    role = F.last("role", ignorenulls=True).over(
        of_message.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    live = events.withColumns({"last_start": last_start, "role": role}).where(
        "last_start is null or seq >= last_start"
    )
    part = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    parts = F.array_sort(F.collect_set(part))
    return live.groupBy("conv_id", "message", "role").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text")
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans``: one training text for each conversation.

    Each turn is ``### role``, a line break, the text and ``</turn>``, with
    control characters inside roles and texts escaped. ``loss_spans`` holds
    the 0-based start and the length, in code points, of each text by
    ``trained_role``. Null roles and texts are empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    messages = messages.select(
        "conv_id",
        "message",
        F.col("role").eqNullSafe(trained_role).alias("trained"),
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    size = F.length("head") + F.length("body") + len(TURN_END)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    turn = F.struct(
        "message",
        F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
        F.col("trained"),
        F.struct(F.col("start"), F.length("body").alias("length")).alias("span"),
    )
    turns = messages.withColumn("start", start).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a rendered conversation."""
    pieces = F.split(formatted, TURN_END)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        role = F.replace(F.substr(line, F.lit(len(TURN_START) + 1)), F.lit("\\n"), F.lit("\n"))
        text = F.substr(piece, F.length(line) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    texts = F.transform(
        loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))
    )
    return F.array_join(texts, "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows and digest what reads back.

    Every row is a message of its own, in order of ``turn``; rows that repeat a
    turn follow each other by role and text, and a null turn comes first.
    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, formatted, loss_spans``.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = conversations.select(
        "conv_id", place.alias("message"), F.lit("message").alias("kind"), "role", "text"
    ).withColumn("seq", F.col("message"))
    out = render(fold_events(events))
    out = out.withColumns(
        {
            "turns": read_turns(F.col("formatted")),
            "loss_text": masked_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )
