"""Chat logs to training text.

A log is a stream of events per conversation.  Events are folded into final
messages (streamed pieces appended, edits and regenerations replacing what was
there), and messages are rendered with a template whose control strings cannot
be forged by a text.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    r"""Break up ``<|`` in a text with a backslash (``<\|``).  A text that already
    has backslashes there gets one more, so ``unescape`` restores it exactly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def events_of_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A table of whole turns as events: each row is a message of its own, also
    where a turn number is repeated or null (nulls first)."""
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    return rows.select(
        F.col(conversation).alias("conv_id"), F.row_number().over(order).alias("message"), F.lit(0).alias("sequence"), F.lit("message").alias("kind"), F.col(role).alias("role"), F.col(text).alias("text")
    )


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``(conv_id, message, sequence, kind, role, text)`` into one row
    ``(conv_id, message, role, text)`` per message.

    In order of ``sequence``, a ``delta`` appends to its message; any other kind
    (``message``, ``edit``, ``regenerate``) starts the text anew.  Null texts are
    empty, and the last role given counts.
    """
    parts = F.sort_array(F.collect_list(F.struct("sequence", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(parts.alias("parts"))
    since = F.array_position(F.reverse(F.transform("parts", lambda p: F.coalesce(p["kind"] != "delta", F.lit(False)))), True).cast("int")
    kept = F.when(since > 0, F.slice("parts", -since, since)).otherwise(F.col("parts"))
    roles = F.filter(F.transform("parts", lambda p: p["role"]), lambda r: r.isNotNull())
    return folded.select("conv_id", "message", F.try_element_at(roles, F.lit(-1)).alias("role"), F.array_join(F.transform(kept, lambda p: p["text"]), "").alias("text"))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``(conv_id, segments)``: the rendered conversation as an array of
    ``(text, loss)``.  The joined texts are the training text; ``loss`` marks the
    parts a model learns to write, the texts of the ``learn_from`` role.  A null
    role is empty."""
    role = F.coalesce("role", F.lit(""))
    turns = F.sort_array(F.collect_list(F.struct("message", role.alias("role"), "text")))
    rendered = messages.groupBy("conv_id").agg(turns.alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return rendered.select(
        "conv_id",
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.array(
                    segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
                    segment(escape(t["text"]), t["role"] == learn_from),
                    segment(F.lit(END), F.lit(False)),
                ),
            )
        ).alias("segments"),
    )


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a rendered conversation."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(
        F.slice(pieces, F.lit(2), F.size(pieces)),
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format a table of turns and describe each result by what can be read back
    from it: the turns, and the text under the loss mask."""
    formatted = format_conversations(final_messages(events_of_turns(rows)))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select("conv_id", joined(F.col("segments")).alias("text"), F.array_join(learned, "").alias("loss"))
    turns = read.select("conv_id", "text", "loss", parse(F.col("text")).alias("turns"))
    content = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(content, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
