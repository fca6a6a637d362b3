"""Chats as training text: one string per conversation, cut into segments that do or do not count for the loss.

A template states how each role's turns are headed, which roles are learned from, and which role may follow which, as a
finite-state machine.  Everything is DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN = "struct<role: string, text: string>"


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written.

    A turn is ``opening``, the role's heading, ``colon``, its text and ``closing``.  Roles without a heading are written as
    ``@`` and their name.  Only texts of the ``learned`` roles count for the loss.  ``steps`` gives, for each state, the roles that
    may speak next and the state that follows; a conversation starts in ``start`` and is complete in the ``complete`` states.
    """

    headings: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    opening: str = "### "
    colon: str = ": "
    closing: str = "</turn>\n"
    steps: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    complete: tuple[str, ...] = ("answered",)

    def controls(self) -> list[str]:
        return [self.opening.strip(), self.closing.strip()]


def _map(entries: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in entries.items() for x in pair))


def escape(text: Column, controls: list[str]) -> Column:
    """Quote backslashes and break up control strings with a backslash after their first character, so that none is left."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    for control in controls:
        text = F.regexp_replace(text, f"{re.escape(control[0])}(?={re.escape(control[1:])})", re.escape(control[0]) + r"\\")
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Write each conversation of ``turns`` (conv_id, turn, role, text) by the template.

    One row per ``conv_id``: ``segments`` (array of ``text`` and ``loss``; joined end to end they are the training text),
    ``state`` (where the state machine ended, null if a turn came out of order) and ``complete`` (whether it may end there).
    No conversation is left out.  Turns are ordered by ``turn``, then role and text; repeated rows are repeated turns.  A null text
    or role counts as empty, other columns are ignored, and an empty table gives no rows.  Texts are escaped before turns are
    brought together, so a long conversation costs one task no more than joining it.
    """
    template = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    heading = F.coalesce(_map(template.headings)[role], F.concat(F.lit("@"), escape(role, [*template.controls(), template.colon])))
    segments = F.array(
        F.struct(F.concat(F.lit(template.opening), heading, F.lit(template.colon)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(text, template.controls()).alias("text"), role.isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
    )
    said = turns.select("conv_id", F.struct("turn", role.alias("role"), segments.alias("segments")).alias("said"))
    chats = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    moves = _map({f"{state}>{speaker}": then for state, options in template.steps.items() for speaker, then in options.items()})
    state = F.aggregate("said", F.lit("start"), lambda at, turn: moves[F.concat(at, F.lit(">"), turn["role"])])
    return chats.select(
        "conv_id", F.flatten(F.transform("said", lambda turn: turn["segments"])).alias("segments"), state.alias("state")
    ).withColumn("complete", F.coalesce(F.col("state").isin(*template.complete), F.lit(False)))


def training_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What the segments under the loss mask say, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    template = template or ChatTemplate()
    roles = _map({heading: role for role, heading in template.headings.items()})

    def turn(written: Column) -> Column:
        inner = F.substring(written, F.lit(len(template.opening) + 1), F.length(written))
        colon = F.locate(template.colon, inner)
        heading = F.substring(inner, F.lit(1), colon - 1)
        role = F.coalesce(roles[heading], unescape(F.substring(heading, F.lit(2), F.length(heading))))
        return F.struct(role.alias("role"), unescape(F.substring(inner, colon + len(template.colon), F.length(inner))).alias("text"))

    pieces = F.split(formatted, re.escape(template.closing))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn).cast(f"array<{_TURN}>")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report, read back from the output, what each holds and what is learned from it."""
    chats = format_chats(turns).select("conv_id", "state", "complete", training_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    read = chats.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "state",
        "complete",
    )
