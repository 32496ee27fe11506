"""Conversations as training text, with the parts that a model learns from marked.

A template declares the markers, which roles may follow each other and whose
text is learned. Control strings inside a text are escaped, so that a text can
neither end a turn nor begin one, and reading the output back gives the texts as
they were.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``<|role|>``, a line end, the text, ``</s>``, a line end.

    ``order`` has the roles that may follow each role; "" is the start of a
    conversation. ``last`` has the roles that may end it. ``controls`` are the strings
    that texts may not hold as such; those of other common templates are among
    them. No string of ``controls`` may hold the first character of another
    one after its own second character.
    """

    opening: str = "<|"
    named: str = "|>\n"
    closing: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _patterns(self, slash: str) -> list[str]:
        """One for each control string: its first character, if the rest follows, after any backslashes."""
        return [f"({re.escape(c[0])}){slash}(?=\\\\*{re.escape(c[1:])})" for c in self.controls]

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of each control string, also of those that have some already."""
        return F.regexp_replace(text, "|".join(self._patterns("")), "".join(f"${i + 1}" for i in range(len(self.controls))) + "\\\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, "|".join(self._patterns("\\\\")), "".join(f"${i + 1}" for i in range(len(self.controls))))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``n_turns``, ``valid`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are put in the
    order of ``turn``, equal ones in that of role and text, and none is dropped. A
    null role or text is empty; rows with a null ``conv_id`` are one
    conversation. ``segments`` holds pieces of text, each with ``learned``, true for
    the texts under the loss. The joined segments are the formatted conversation.
    ``valid`` tells whether the roles follow the template's order; others
    are formatted too, for the caller to keep or leave. Other columns don't matter.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(F.col("turn"), text("role"), text("text")))).alias("turns"))

    allowed = F.array(*(F.array(F.lit(a), F.lit(b)) for a, nexts in template.order.items() for b in nexts))
    step = lambda state, turn: F.struct(turn["role"].alias("role"), (state["valid"] & F.array_contains(allowed, F.array(state["role"], turn["role"]))).alias("valid"))
    ended = F.aggregate("turns", F.struct(F.lit("").alias("role"), F.lit(True).alias("valid")), step)

    segment = lambda piece, learned: F.struct(piece.alias("text"), learned.alias("learned"))
    written = lambda turn: F.array(
        segment(F.concat(F.lit(template.opening), template.escape(turn["role"]), F.lit(template.named)), F.lit(False)),
        segment(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
        segment(F.lit(template.closing), F.lit(False)),
    )
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        (ended["valid"] & ended["role"].isin(*template.last)).alias("valid"),
        F.flatten(F.transform("turns", written)).alias("segments"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, re.escape(template.closing))
    end = F.lit(template.named)
    turn = lambda part: F.struct(
        template.unescape(F.substr(part, F.lit(len(template.opening) + 1), F.instr(part, end) - len(template.opening) - 1)).alias("role"),
        template.unescape(F.substr(part, F.instr(part, end) + len(template.named))).alias("text"),
    )
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: template.unescape(s["text"])), "")
