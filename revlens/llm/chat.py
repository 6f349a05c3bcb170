"""Format conversations as training text with a loss mask.

A template says how each turn is marked, which roles are learned, and which
role may follow which.  The order of roles is checked by a finite-state
machine.  Control strings inside a text are escaped, and ``read_turns`` gets
the turns back from the output.  All steps are built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Escapes are this character and one more.  It is all but unknown in texts.
ESCAPE = "␛"


@dataclass(frozen=True)
class ChatTemplate:
    """``opening``, the role, ``divider``, the text and ``closing`` make a turn."""

    opening: str = "<s>"
    divider: str = "\n"
    closing: str = "</s>"
    #: Other strings that the tokenizer treats as control strings.
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned: tuple[str, ...] = ("assistant",)
    #: State and role -> next state.  Any other pair makes a conversation invalid.
    order: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    final: tuple[str, ...] = ("answered",)

    def codes(self) -> list[tuple[str, str]]:
        """Control strings and what stands for them, the escape itself first."""
        marks = [self.opening, self.closing, *self.reserved]
        return [(ESCAPE, ESCAPE + "0"),
                *((mark, ESCAPE + chr(ord("A") + k)) for k, mark in enumerate(marks))]


def escaped(text: Column, template: ChatTemplate) -> Column:
    for mark, code in template.codes():
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescaped(text: Column, template: ChatTemplate) -> Column:
    for mark, code in reversed(template.codes()):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                         conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted``, ``valid``.

    ``segments`` holds the pieces of ``formatted`` with a flag for those that
    count in the loss: the texts of learned roles.  Turns come in the order of
    ``turn``, then of role and text where that repeats; repeated rows stay.
    Null texts and roles count as empty.  ``valid`` says whether the roles
    follow the template's order; invalid conversations are formatted too.
    """
    rows = turns.select(
        turns[conversation].alias("conversation"), turns[turn].alias("turn"),
        F.coalesce(turns[role].cast("string"), F.lit("")).alias("role"),
        F.coalesce(turns[text].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumns({
        "body": escaped(F.col("text"), template),
        "who": F.replace(escaped(F.col("role"), template), F.lit(template.divider),
                          F.lit(ESCAPE + "1"))})
    ordered = rows.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "who", "body"))).alias("turns"))
    order = F.create_map(*[F.lit(x) for (state, who), to in template.order.items()
                           for x in (f"{state}\n{who}", to)])
    state = F.aggregate("turns", F.lit("start"),
                        lambda at, t: F.coalesce(order[F.concat(at, F.lit("\n"), t.role)], F.lit("invalid")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.opening), t.who, F.lit(template.divider)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(t.body.alias("text"), t.role.isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))))
    return (ordered.select("conversation", segments.alias("segments"), state.isin(*template.final).alias("valid"))
            .select(F.col("conversation").alias(conversation), "segments",
                    F.array_join("segments.text", "").alias("formatted"), "valid"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.split(formatted, _literally(template.closing))
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    start = len(template.opening) + 1

    def turn(part: Column) -> Column:
        cut = F.instr(part, template.divider)
        name = F.replace(F.substring(part, F.lit(start), cut - start), F.lit(ESCAPE + "1"),
                         F.lit(template.divider))
        return F.struct(unescaped(name, template).alias("role"),
                        unescaped(F.substring(part, cut + len(template.divider), F.length(part)),
                                  template).alias("text"))

    return F.transform(turns, turn)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    learned = F.filter(segments, lambda s: s.loss)
    return F.array_join(F.transform(learned, lambda s: unescaped(s.text, template)), "")


def _literally(text: str) -> str:
    return "\\Q" + text + "\\E"
