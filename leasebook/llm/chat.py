"""Formatting conversations as training text, with typed content parts.

A turn's content is a list of parts: text, images, audio and documents. A visitor flattens them
in order. Texts are escaped, so nothing in them can pass for a mark of the template, and other
parts become placeholders, with a record of what they stand for and how many tokens it takes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>>"
FORMATTED = """formatted string, loss array<struct<start:int,stop:int>>,
attachments array<struct<kind:string,reference:string,place:int,tokens:long>>, attachment_tokens long"""
LEARNED = "assistant"  # the role whose texts are trained on


class Template(NamedTuple):
    """Marks of a chat format, and how many tokens its attachments take."""

    role: str = "<|role|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    # control strings of common chat formats, which tokenizers may treat as such
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    patch: int = 28  # pixels on each side of what makes one token of an image
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024


class Escapes:
    """Takes control strings out of texts, reversibly: a backslash goes behind their first character.

    One that has backslashes there already gets another, so each text has one escaped form.
    """

    def __init__(self, template: Template):
        strings = [*template[:6], *template.reserved]
        firsts = "".join({s[0] for s in strings})
        if any(c in s[1:] for s in strings for c in firsts):
            raise ValueError("characters that begin control strings may not occur further inside one")
        first, rest = f"([{re.escape(firsts)}])", rf"(?=\\*(?:{'|'.join(re.escape(s[1:]) for s in strings)}))"
        self.whole, self.escaped = re.compile(first + rest), re.compile(first + r"\\" + rest)

    def escape(self, text: str) -> str:
        return self.whole.sub(r"\1\\", text)

    def restore(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)


class Flattener:
    """Visits the parts of one turn after the other and writes the turn as text."""

    def __init__(self, template: Template):
        self.template, self.escapes = template, Escapes(template)

    def turn(self, role: str | None, parts) -> tuple[str, list[dict], list[dict], int]:
        """The formatted turn, places of texts to learn, attachments with their places, and the tokens these take."""
        self.written, self.length, self.texts, self.attachments = [], 0, [], []
        self.write(self.template.role + self.escapes.escape(role or "") + self.template.text)
        for part in () if parts is None else parts:
            getattr(self, f"visit_{part['kind']}", self.visit_text)(part)
        self.write(self.template.end)
        return ("".join(self.written), self.texts if role == LEARNED else [], self.attachments, sum(a["tokens"] for a in self.attachments))

    def write(self, text: str) -> int:
        """Append ``text`` and return where it starts."""
        self.written.append(text)
        self.length += len(text)
        return self.length - len(text)

    def attach(self, part: dict, tokens: int) -> None:
        place = self.write(getattr(self.template, part["kind"]))
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "place": place, "tokens": tokens})

    def visit_text(self, part: dict) -> None:
        start = self.write(self.escapes.escape(part["text"] or ""))
        self.texts.append({"start": start, "stop": self.length})

    def visit_image(self, part: dict) -> None:
        self.attach(part, ceil((part["width"] or 0) / self.template.patch) * ceil((part["height"] or 0) / self.template.patch))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, ceil((part["seconds"] or 0) * self.template.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * self.template.tokens_per_page)


def text_part(text: Column) -> Column:
    """A plain text as content of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *[F.lit(None)] * 5)).cast(PARTS)


def formatted_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Write each turn (``role``, ``content``) in the template's format; the turns of a conversation follow one another.

    Adds ``formatted``; ``loss``, the places in it that hold texts of the assistant; and
    ``attachments`` with their kind, reference, place and tokens, in order, and
    ``attachment_tokens``, their sum. ``content`` goes, and given columns of the new names are
    replaced. A null role, text or content is empty, a size that is missing counts 0, and parts of
    another kind count as text. No turn needs another one, so nothing is shuffled.
    """

    @F.pandas_udf(FORMATTED)
    def write(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        flattener = Flattener(template)
        for roles, contents in batches:
            yield pd.DataFrame([flattener.turn(role, parts) for role, parts in zip(roles, contents)],
                               columns=["formatted", "loss", "attachments", "attachment_tokens"])

    new = ("content", "formatted", "loss", "attachments", "attachment_tokens")
    carried = [F.col(f"`{c}`") for c in turns.columns if c not in new]
    return turns.select(*carried, write("role", "content").alias("written_turn")).select(*carried, "written_turn.*")


class Conversation:
    """Digests of one conversation, taken in turn by turn."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.turns, self.characters, self.learned = conv_id, 0, 0, 0
        self.all_turns, self.all_learned = sha256(), sha256()

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all_turns.hexdigest(), self.learned, self.all_learned.hexdigest(), self.characters


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What formatted conversations hold, read back from their text, to compare them with their source.

    ``formatted`` has ``conv_id``, ``turn``, ``formatted`` and ``loss``. ``turns_sha256`` covers
    role, line break, text and line break of every turn, ``loss_chars`` and ``loss_sha256`` all
    texts to learn, ``formatted_chars`` the whole conversation as written. Turns are taken in
    order of ``turn`` (nulls first), then of their text. They stream through, so memory doesn't
    depend on their number.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        escapes, current = Escapes(template), None
        turn = re.compile(f"{re.escape(template.role)}(.*?){re.escape(template.text)}(.*){re.escape(template.end)}", re.DOTALL)
        for batch in batches:
            done = []
            for conv_id, text, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"]):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = Conversation(conv_id)
                role, said = map(escapes.restore, turn.fullmatch(text).groups())
                current.all_turns.update(f"{role}\n{said}\n".encode())
                for place in loss:
                    learned = escapes.restore(text[place["start"]:place["stop"]])
                    current.all_learned.update(learned.encode())
                    current.learned += len(learned)
                current.turns += 1
                current.characters += len(text)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    schema = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [column.split()[0] for column in schema.split(", ")]
    turns = formatted.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", "formatted", "loss")
    found = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInPandas(read, schema)
    return found.withColumn("conv_id", F.col("conv_id").cast(formatted.schema["conv_id"].dataType))
