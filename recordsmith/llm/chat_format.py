"""Chat conversations as single training texts.

A turn has typed content parts. A visitor turns each part into text: text parts
are escaped, images, audio and documents become placeholders in their place,
with a reference to the attachment and the number of tokens that it expands to.
Every turn is written as ``<|start|>role<|message|>content<|end|>``. Control
strings inside a text, those of this template and other common ones, get a
backslash after their first character, which reading back removes again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
CONTROL = re.compile("|".join(map(re.escape, (START, MESSAGE, END, *PLACEHOLDERS.values(), *FOREIGN))))
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MESSAGE)}(.*?){re.escape(END)}", re.DOTALL)

PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
FORMATTED = ("struct<formatted: string, loss: array<struct<start: bigint, `end`: bigint>>, "
             "attachments: array<struct<kind: string, ref: string, place: bigint, tokens: bigint>>>")


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


@dataclass
class PartVisitor:
    """Flattens content parts in order; ``attachments`` collects what the placeholders stand for.

    An image costs a token for each square patch of ``patch`` pixels, audio
    ``per_second`` and a document ``per_page`` tokens.
    """
    patch: int = 28
    per_second: float = 12.5
    per_page: int = 1024
    written: list[str] = field(default_factory=list)
    length: int = 0
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        """An unknown or missing kind is read as text."""
        getattr(self, f"visit_{part['kind']}" if part["kind"] in PLACEHOLDERS else "visit_text")(part)

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self.attach(part, ceil((part["width"] or 0) / self.patch) * ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, ceil((part["seconds"] or 0) * self.per_second))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * self.per_page)

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "place": self.length, "tokens": tokens})
        self.write(PLACEHOLDERS[part["kind"]])


def format_turns(turns: list[dict]) -> dict:
    """The formatted text, the places of assistant content in it, and its attachments."""
    visitor, loss = PartVisitor(), []
    for turn in turns:
        visitor.write(START + escape(turn["role"] or "") + MESSAGE)
        begin = visitor.length
        for part in turn["parts"] or []:
            visitor.visit(part)
        if turn["role"] == "assistant":
            loss.append({"start": begin, "end": visitor.length})
        visitor.write(END)
    return {"formatted": "".join(visitor.written), "loss": loss, "attachments": visitor.attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and content of each turn of a formatted text; placeholders stay in the content."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def text_part(text: Column) -> Column:
    """Content parts for a plain text; a null text is empty."""
    none = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            *[F.lit(None).cast(t).alias(n) for n, t in none.items()])).cast(PARTS)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss, attachments``.

    ``turns`` has ``conv_id, turn, role, parts`` (typed as ``PARTS``). Turns are
    ordered by number, equal numbers by role and content, a missing number comes
    first. Repeated rows stay. A conversation becomes one text, so its turns meet
    in one row.
    """
    @F.arrow_udf(FORMATTED)
    def formatted(conversations: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        attachment = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("place", pa.int64()), ("tokens", pa.int64())])
        return pa.array([format_turns(c.as_py()) for c in conversations], pa.struct(
            [("formatted", pa.string()), ("loss", pa.list_(span)), ("attachments", pa.list_(attachment))]))

    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "parts")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")) \
        .select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*")
