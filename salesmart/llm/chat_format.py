"""Formatting of conversations as training text with a loss mask, from a declarative template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are learnt from, and which turn orders are valid.

    ``moves`` is the transition table of a finite-state machine: the state reached from a
    state by a role.  A conversation is valid when every turn has a move and the last
    state is in ``final``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    final: tuple[str, ...] = ("answered",)


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``formatted`` text, its ``segments`` and whether the turn order is ``valid``.

    ``segments`` are the pieces of ``formatted`` in order, each with a ``loss`` flag, which
    holds for the texts of the template's loss roles and never for markup.  ``state`` is where
    the template's state machine ended, NULL after a turn that it has no move for; such
    conversations are formatted all the same.

    Rows go by turn number; ties go by role, then text, and repeated rows are repeated turns.
    A NULL role or text counts as empty, a NULL turn number comes first, and rows with a NULL
    conversation id form one conversation.  Other columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    moves = F.create_map(*(F.lit(x) for (state, role), to in template.moves.items() for x in (f"{state}\n{role}", to)))
    state = F.aggregate("turns", F.lit(template.start), lambda at, t: F.try_element_at(moves, F.concat(at, F.lit("\n"), t.role)))
    markup = lambda *parts: F.struct(F.concat(*parts).alias("text"), F.lit(False).alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        markup(F.lit(template.turn_start), _role_out(t.role), F.lit(template.role_end)),
        F.struct(escape(t.text).alias("text"), t.role.isin(*template.loss_roles).alias("loss")),
        markup(F.lit(template.turn_end)))))
    return (
        talks.select("conv_id", state.alias("state"), segments.alias("segments"))
        .withColumn("valid", F.coalesce(F.col("state").isin(*template.final), F.lit(False)))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back to an array of ``role`` and ``text``, as they were before formatting."""
    pieces = F.split(formatted, re.escape(template.turn_end), -1)
    marked = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    opened, parted = len(template.turn_start), len(template.role_end)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, template.role_end, 1)
        return F.struct(
            _role_in(F.substr(head, F.lit(opened + 1))).alias("role"),
            unescape(F.substr(piece, F.length(head) + F.lit(parted + 1))).alias("text"))

    return F.transform(marked, turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the formatted text and its loss mask."""
    chats = format_conversations(turns).withColumn("read", read_turns(F.col("formatted")))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.withColumn("learnt", learnt).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
