"""Formats conversations as training texts, marks the characters to learn from, and reads both back.

The turns of a conversation are collected, sorted and written with a template of control strings.  Adjacent turns of one role
share a header.  Control strings inside roles and texts are escaped, so a text can't end its own turn, and reading the formatted
text gives back every turn as it was.  All of it is built from Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Control strings around turns: ``start role says text (more text)* end``.

    ``reserved`` lists other strings that tokenizers read as control tokens; they are escaped as well.  An escaped string has the
    mark ``escape`` after its first character; one that has marks there already gets one more.
    """

    start: str = "<|im_start|>"
    says: str = "<|im_sep|>"
    more: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    escape: str = "~"

    def _patterns(self) -> tuple[str, str]:
        """Where a mark goes in, and where one comes out."""
        controls = (self.start, self.says, self.more, self.end, *self.reserved)
        first = "".join(sorted({re.escape(c[0]) for c in controls}))
        mark = re.escape(self.escape)
        behind = f"(?={mark}*(?:{'|'.join(re.escape(c[1:]) for c in controls)}))"
        return f"([{first}]){behind}", f"([{first}]){mark}{behind}"

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._patterns()[0], "$1" + self.escape)

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._patterns()[1], "$1")


def format_conversations(turns: DataFrame, template: Template = Template(), learn_from: str = "assistant") -> DataFrame:
    """One row for each conv_id: ``formatted``, and ``loss_spans``, the place and length of every text of the role ``learn_from``.

    Turns are taken by turn, null turns first; turns with equal numbers by role, then text.  A null role or text counts as empty.
    Repeated rows are turns of their own.  Rows without a conv_id form one conversation.  Other columns are ignored.  A
    conversation is one string, so it has to stay below Spark's 2 GB for a value.
    """
    said = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    chats = chats.withColumn("firsts", F.filter(places, lambda i: (i == 0) | (role(i) != role(i - 1))))

    def block(first: Column, k: Column) -> Column:
        """The adjacent turns of one role, from ``first`` to where the next block starts."""
        size = F.coalesce(F.get("firsts", k + 1), F.size("turns")) - first
        return F.struct(role(first).alias("role"), F.concat(F.lit(template.start), template.escaped(role(first)), F.lit(template.says))
                        .alias("head"), F.transform(F.slice("turns", first + 1, size), lambda t: template.escaped(t["text"])).alias("texts"))

    def runs(b: Column, k: Column) -> Column:
        """For each text of a block: the control characters before it, and its length."""
        head = F.length(b["head"]) + F.when(k > 0, len(template.end)).otherwise(0)
        return F.transform(b["texts"], lambda t, i: F.struct(F.when(i == 0, head).otherwise(len(template.more)).alias("gap"),
                                                             F.length(t).alias("length"), (b["role"] == learn_from).alias("learn")))

    def add(done: Column, run: Column) -> Column:
        start = done["at"] + run["gap"]
        span = F.struct(start.alias("start"), run["length"].alias("length"))
        return F.struct((start + run["length"]).alias("at"),
                        F.when(run["learn"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    written = F.transform("blocks", lambda b: F.concat(b["head"], F.array_join(b["texts"], template.more), F.lit(template.end)))
    return (chats.withColumn("blocks", F.transform("firsts", block))
            .select("conv_id", F.array_join(written, "").alias("formatted"),
                    F.aggregate(F.flatten(F.transform("blocks", runs)), none, add, lambda done: done["spans"]).alias("loss_spans")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text, as an array of (role, text) in their order."""
    split = lambda text, control: F.split(text, re.escape(control))
    blocks = F.filter(split(formatted, template.end), lambda b: b != "")

    def turns(b: Column) -> Column:
        parts = split(F.substr(b, F.lit(len(template.start) + 1)), template.says)
        role = template.unescaped(F.get(parts, F.lit(0)))
        return F.transform(split(F.get(parts, F.lit(1)), template.more),
                           lambda t: F.struct(role.alias("role"), template.unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, spans: Column, template: Template = Template()) -> Column:
    """The texts under the loss mask, as an array in their order."""
    return F.transform(spans, lambda s: template.unescaped(F.substr(formatted, s["start"] + 1, s["length"])))
