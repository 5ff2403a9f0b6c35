r"""Chat formatting that can be read back exactly.

A conversation is written as one text. Its grammar, with the control strings in capitals:

    turn      = user | assistant | other
    user      = "[INST] " text " [/INST]"
    assistant = text "</s>"
    other     = "[ROLE]" role "[/ROLE]" text "</s>"

Every turn is parsed again after it is rendered. If the text read back differs, because it
holds control strings, those are escaped by a backslash behind their bracket and the turn
is rendered anew; strings that already have backslashes there get one more, so the parser
can always take exactly one away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.llm.frames import map_rows

CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE\]|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?ROLE\]|/?s>)")
DIGESTS = (
    "conv_id {}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def parse_turn(formatted: str, at: int = 0) -> tuple[str, str, int] | None:
    """Role, text and end of the turn that starts at ``at``; None if it has no end."""
    role, close = "assistant", "</s>"
    if formatted.startswith("[INST] ", at):
        role, close, at = "user", " [/INST]", at + len("[INST] ")
    elif formatted.startswith("[ROLE]", at):
        name = at + len("[ROLE]")
        name_end = formatted.find("[/ROLE]", name)
        if name_end < 0:
            return None
        role, at = unescape(formatted[name:name_end]), name_end + len("[/ROLE]")
    end = formatted.find(close, at)
    return None if end < 0 else (role, unescape(formatted[at:end]), end + len(close))


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as formatted text, and where its message begins and ends in it."""
    name, message = role, text
    while True:
        if role == "user":
            opening, closing = "[INST] ", " [/INST]"
        elif role == "assistant":
            opening, closing = "", "</s>"
        else:
            opening, closing = f"[ROLE]{name}[/ROLE]", "</s>"
        formatted = f"{opening}{message}{closing}"
        if parse_turn(formatted) == (role, text, len(formatted)):
            return formatted, len(opening), len(opening) + len(message)
        if message != text or name != role:
            raise ValueError("escaping did not make the turn readable")
        name, message = escape(role), escape(text)


def format_turns(conversations: DataFrame) -> DataFrame:
    """Render every row of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``turn`` and the turn's ``formatted`` text; a conversation's text
    is the concatenation in turn order. ``loss_start`` and ``loss_end`` bound the part that
    a model is trained on (assistant messages; else null). Null roles and texts count as
    empty. Repeated rows are turns of their own; other columns are ignored.
    """

    def make():
        def convert(batch: pa.RecordBatch) -> dict:
            roles = [role or "" for role in batch.column(2).to_pylist()]
            texts = [text or "" for text in batch.column(3).to_pylist()]
            rendered = [render_turn(role, text) for role, text in zip(roles, texts)]
            trained = [role == "assistant" for role in roles]
            return {
                "conv_id": batch.column(0),
                "turn": batch.column(1),
                "formatted": [r[0] for r in rendered],
                "loss_start": [r[1] if t else None for r, t in zip(rendered, trained)],
                "loss_end": [r[2] if t else None for r, t in zip(rendered, trained)],
            }

        return convert

    rows = conversations.select("conv_id", "turn", "role", "text")
    kinds = [rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    schema = f"conv_id {kinds[0]}, turn {kinds[1]}, formatted string, loss_start int, loss_end int"
    return map_rows(rows, make, schema)


class ConversationReader:
    """Reads a conversation's formatted text back piece by piece and keeps digests only."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.rest = ""
        self.turns = self.loss_chars = self.chars = 0
        self.turn_digest, self.loss_digest = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        self.chars += len(formatted)
        if loss_start is not None:
            trained = unescape(formatted[loss_start:loss_end])
            self.loss_chars += len(trained)
            self.loss_digest.update(trained.encode())
        self.rest += formatted
        at = 0
        while at < len(self.rest) and (turn := parse_turn(self.rest, at)):
            role, text, at = turn
            self.turns += 1
            self.turn_digest.update(f"{role}\n{text}\n".encode())
        self.rest = self.rest[at:]

    def row(self) -> tuple:
        if self.rest:
            raise ValueError(f"conversation {self.conv_id} ends within a turn")
        return (
            self.conv_id, self.turns, self.turn_digest.hexdigest(),
            self.loss_chars, self.loss_digest.hexdigest(), self.chars,
        )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests per conversation of what a parser recovers from ``format_turns``' output.

    A conversation's turns are read in order (``turn``, then their text) as a stream, so
    its length does not matter for memory.
    """
    schema = DIGESTS.format(formatted.schema["conv_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        names = [part.split()[0] for part in schema.split(", ")]

        def out(rows, kind):
            columns = list(zip(*rows)) or [[]] * len(names)
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=names
            )

        kind = pa.int64()
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")]
            for conv_id, *turn in zip(*columns):
                if reader is None or reader.conv_id != conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = ConversationReader(conv_id)
                reader.read(*turn)
            yield out(done, kind)
        if reader:
            yield out([reader.row()], kind)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, schema)
