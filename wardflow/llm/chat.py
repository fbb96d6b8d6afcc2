"""Conversations as training text, with marks for turns and a loss flag for each segment."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: `turn` role `body` text `end`.

    `learned` names the roles whose text counts for the loss.  `order` gives, for a
    state and the role of the next turn, the new state; a conversation is valid if it
    leads from "start" to a state of `final`.  `reserved` lists other strings that a
    tokenizer may take for marks.
    """

    turn: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "told",
        ("start", "user"): "asked",
        ("told", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    final: tuple[str, ...] = ("answered",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def __post_init__(self):
        if any(re.search(self._pattern(""), mark[1:]) for mark in self._marks()):
            raise ValueError("a mark must not hold another one")

    def _marks(self) -> list[str]:
        return [self.turn, self.body, self.end, *self.reserved]

    def _pattern(self, escape: str) -> str:
        """The first character of a mark and the backslashes before the rest of it."""
        first = "".join(sorted({re.escape(mark[0]) for mark in self._marks()}))
        return f"([{first}]){escape}(\\\\*)(?={'|'.join(re.escape(mark[1:]) for mark in self._marks())})"

    def escaped(self, text: Column) -> Column:
        """`text` with one more backslash after the first character of every mark."""
        return F.regexp_replace(text, F.lit(self._pattern("")), F.lit(r"$1\\$2"))

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._pattern(r"\\")), F.lit("$1$2"))


def joined(parts: Column, text) -> Column:
    return F.array_join(F.transform(parts, text), "")


def format_chats(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """A row per conversation: conv_id, valid, segments (text, loss) and formatted.

    `conversations` has a row per turn: conv_id, turn, role, text.  Turns are put in the
    order of their number, rows with the same one in that of role and text; null
    numbers come first.  The roles run through the state machine of the template;
    conversations in another order are formatted too, but not valid.  Null texts and
    roles count as empty, null ids form one conversation, repeated rows are turns of
    their own.  `formatted` joins the segments.  An empty table gives no rows.
    """
    t = template or Template()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    order = F.create_map(*(F.lit(x) for (state, role), to in t.order.items() for x in (f"{state} {role}", to)))
    state = F.aggregate("turns", F.lit("start"), lambda s, x: F.coalesce(order[F.concat_ws(" ", s, x.role)], F.lit("wrong")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda x: F.array(
        segment(F.concat(F.lit(t.turn), t.escaped(x.role), F.lit(t.body)), F.lit(False)),
        segment(t.escaped(x.text), x.role.isin(*t.learned)),
        segment(F.lit(t.end), F.lit(False)))))
    return chats.select("conv_id", state.isin(*t.final).alias("valid"), segments.alias("segments")).withColumn(
        "formatted", joined(F.col("segments"), lambda x: x.text))


def read_chats(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """The other way: `formatted` plus turns (role, text) and learned, the text under the loss."""
    t = template or Template()

    def read(x: Column) -> Column:
        role = F.substring_index(x, t.body, 1)
        text = F.substring(x, F.length(role) + len(t.body) + 1, F.length(x) - F.length(role) - len(t.body) - len(t.end))
        return F.struct(t.unescaped(role).alias("role"), t.unescaped(text).alias("text"))

    parts = F.split("formatted", F.lit(re.escape(t.turn)))
    return formatted.withColumns({
        "turns": F.transform(F.slice(parts, F.lit(2), F.size(parts)), read),
        "learned": joined(F.filter("segments", lambda x: x.loss), lambda x: t.unescaped(x.text))})


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and describes what can be read back from the result."""
    chats = read_chats(format_chats(conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")))
    newline = F.lit("\n")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(F.col("turns"), lambda x: F.concat(x.role, newline, x.text, newline)), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
