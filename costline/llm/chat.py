"""Format conversations as marked text for supervised training.

A template says how each role's turns are marked and which are trained on.  A state machine over the
roles checks the order of turns.  Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Marks:
    """The control strings around a turn, and whether the model learns to write its text."""

    opening: str
    closing: str
    trained: bool = False


@dataclass(frozen=True)
class Template:
    """Marks per role, and the roles that may follow each role ("" is the start).

    No mark may hold the first character of another mark beyond its own start; this keeps a mark from
    arising where texts and marks meet.  Turns of other roles are written with their role's name.
    """

    roles: Mapping[str, Marks] = field(default_factory=lambda: {
        "system": Marks("[SYS]", "[/SYS]"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", trained=True),
    })
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    other: Marks = Marks("[ROLE]", "[/ROLE]")
    other_text: str = "[TEXT]"

    def __post_init__(self) -> None:
        starts = {m[0] for m in self.controls}
        if any(c in starts for m in self.controls for c in m[1:]):
            raise ValueError("a mark holds the first character of a mark")

    @property
    def controls(self) -> list[str]:
        return [m for marks in (*self.roles.values(), self.other) for m in (marks.opening, marks.closing)] + [
            self.other_text]

    def _places(self, slash: str) -> str:
        return "|".join(rf"(?<={re.escape(m[0])}){slash}(?=\\*{re.escape(m[1:])})" for m in self.controls)

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of control strings, escaped ones included."""
        return F.regexp_replace(text, self._places(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(r"\\"), "")


def format_conversations(rows: DataFrame, template: Template = Template(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: the id column, ``segments``, ``formatted`` and ``valid``.

    ``segments`` are (text, trained) in order; joined, they are ``formatted``.  ``valid`` says whether the
    roles follow each other as the template allows.  Null roles and texts count as empty.  Turns are
    ordered by number, nulls first, then by role and text, and repeated rows are repeated turns.  Rows
    with a null id form one conversation.  Other columns are not read.
    """
    turn = F.struct(F.col(f"`{turn_col}`").alias("turn"),
                    F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
                    F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    turns = rows.groupBy(F.col(f"`{id_col}`")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column | str, trained: bool = False) -> Column:
        text = F.lit(text) if isinstance(text, str) else text
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def segments(turn: Column) -> Column:
        text = template.escape(turn["text"])
        other = template.other
        named = F.concat(F.lit(other.opening), template.escape(turn["role"]), F.lit(template.other_text))
        chosen = F.array(segment(named), segment(text, other.trained), segment(other.closing))
        for role, marks in template.roles.items():
            chosen = F.when(turn["role"] == role, F.array(
                segment(marks.opening), segment(text, marks.trained), segment(marks.closing))).otherwise(chosen)
        return chosen

    allowed = [f"{before}>{role}" for before, roles in template.follows.items() for role in roles]
    last = F.aggregate("turns", F.lit(""), lambda state, turn: F.when(
        F.concat(state, F.lit(">"), turn["role"]).isin(allowed), turn["role"]).otherwise("?"))
    parts = turns.select(id_col, F.flatten(F.transform("turns", segments)).alias("segments"),
                         (last != "?").alias("valid"))
    return parts.select(id_col, "segments", F.array_join("segments.text", "").alias("formatted"), "valid")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    either = lambda marks: "|".join(map(re.escape, marks))
    every = [*template.roles.values(), template.other]
    pattern = F.lit(f"(?s)({either(m.opening for m in every)})(.*?)({either(m.closing for m in every)})")

    def turn(opening: Column, body: Column) -> Column:
        name = F.substring_index(body, template.other_text, 1)
        text = F.substring(body, F.char_length(name) + len(template.other_text) + 1, F.char_length(body))
        role = template.unescape(name)
        for known, marks in template.roles.items():
            role = F.when(opening == marks.opening, F.lit(known)).otherwise(role)
        text = F.when(opening == template.other.opening, text).otherwise(body)
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    return F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)),
                      F.regexp_extract_all(formatted, pattern, F.lit(2)), turn)


def conversation_digests(formatted: DataFrame, template: Template = Template(), id_col: str = "conv_id") -> DataFrame:
    """Digests of what formatted conversations say and of what a model trained on them learns to write."""
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: template.unescape(s["text"]))
    parts = formatted.select(id_col, read_turns(F.col("formatted"), template).alias("turns"),
                             F.array_join(trained, "").alias("trained"),
                             F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parts.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(said, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"), "formatted_chars", "valid")
