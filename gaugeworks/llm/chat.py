"""Format conversations for training, with typed content parts and a loss mask.

A turn's content is a list of parts: texts, images, audio and documents.  A
visitor with one method for each type flattens them, in order, into the turn's
text, where attachments stand as placeholders; their references and the number of
tokens each placeholder expands to are recorded beside it.

Marks of the template begin with ``<|``.  Texts that contain such marks, or the
control strings of other common templates, get a backslash after the first
character, which reading takes out again, so no text can pass for a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.session import ship_package

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_TAIL}")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*)<\|end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """Break up control strings; ``unescape`` restores them."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_TAIL}", r"$1\\$2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class PartVisitor:
    """What each type of part becomes: the text shown and the tokens it expands to."""

    patch, tokens_per_second, tokens_per_page = 28, 25, 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part.text, F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        side = lambda pixels: F.greatest(F.ceil(F.coalesce(pixels, F.lit(0)) / self.patch), F.lit(1))
        return F.lit("<|image|>"), side(part.width) * side(part.height)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.greatest(F.ceil(F.coalesce(part.seconds, F.lit(0.0)) * self.tokens_per_second), F.lit(1))

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.greatest(F.coalesce(part.pages, F.lit(0)), F.lit(1)) * self.tokens_per_page

    def flatten(self, content: Column) -> Column:
        """Parts as (type, ref, shown, tokens); a part of another type is read as text."""
        def visit(part: Column) -> Column:
            known = {kind: getattr(self, kind)(part) for kind in ("image", "audio", "document")}
            plain, none = self.text(part)
            shown, tokens = plain, none.cast("long")
            for kind, (mark, size) in known.items():
                shown = F.when(part.type == kind, mark).otherwise(shown)
                tokens = F.when(part.type == kind, size.cast("long")).otherwise(tokens)
            kind = F.when(part.type.isin(*known), part.type).otherwise("text")
            return F.struct(kind.alias("type"), part.ref.alias("ref"), shown.alias("shown"), tokens.alias("tokens"))

        return F.transform(F.coalesce(content, F.array().cast(f"array<{PART}>")), visit)


def text_part(text: Column) -> Column:
    """Plain text as a turn's content."""
    unset = (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *(F.lit(None).cast(t).alias(n) for n, t in unset)))


def format_turns(turns: DataFrame, content: Column, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 learn: str = "assistant", visitor: PartVisitor | None = None) -> DataFrame:
    """Format each turn; a conversation is its turns' ``formatted`` texts in order of ``turn``.

    Returns ``conv_id``, ``turn``, ``formatted``, ``loss`` (spans of code points
    to learn from: the texts of ``learn`` turns, without marks), ``attachments``
    (type, ref, tokens, in order) and ``expanded_tokens``.  A NULL role or text
    is empty, a NULL turn comes first, and repeated rows are turns of their own.
    """
    parts = turns.select(turns[conv_id].alias("conv_id"), turns[turn].alias("turn"), turns[role].alias("role"),
                         (visitor or PartVisitor()).flatten(content).alias("parts"))
    head = F.concat(F.lit("<|turn|>"), escape(F.coalesce("role", F.lit(""))), F.lit("<|text|>"))
    begin = F.struct(F.char_length(head).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        end = done.at + F.char_length(part.shown)
        span = F.array(F.struct(done.at.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part.type == "text", F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    loss = F.when(F.col("role") == learn, F.aggregate("parts", begin, add, lambda done: done.spans)).otherwise(F.array().cast("array<struct<start: int, end: int>>"))
    attached = F.filter("parts", lambda p: p.type != "text")
    return parts.select(
        "conv_id", "turn", F.concat(head, F.array_join(F.transform("parts", lambda p: p.shown), ""), F.lit("<|end|>\n")).alias("formatted"),
        loss.alias("loss"), F.transform(attached, lambda p: F.struct(p.type.alias("type"), p.ref.alias("ref"), p.tokens.alias("tokens"))).alias("attachments"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p.tokens).alias("expanded_tokens"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _DIGEST.split(", ")]
    current = None

    def row() -> list:
        conv_id, n, turns, chars, loss, formatted = current
        return [conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), formatted]

    done = []
    for batch in batches:
        for conv_id, formatted, loss in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != conv_id:
                done += [row()] if current else []
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_turn(formatted)
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            for span in loss:
                learned = unescape(formatted[span["start"]:span["end"]])
                current[3] += len(learned)
                current[4].update(learned.encode())
            current[5] += len(formatted)
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*done))))
            done = []
    if current:
        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(row()))))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: size and hash of each conversation's turns and learned texts.

    A conversation streams through one task turn by turn and is never held whole.
    Turns with equal numbers are taken in the order of their formatted texts.
    """
    ship_package(formatted.sparkSession)
    return (formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").select("conv_id", "formatted", "loss").mapInArrow(_digests, _DIGEST))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and report, per conversation, what the output holds."""
    return conversation_digests(format_turns(conversations, text_part(conversations["text"])))
