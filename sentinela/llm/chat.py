r"""Format conversations for training, with attachments as placeholders and a loss mask.

A turn is a list of typed content parts: text, images, audio clips and
documents. A visitor walks the parts in order and writes one line of text per
turn::

    ### assistant: See <image 1> and <document 2>.</turn>

Each placeholder is numbered within its turn; the attachment table records what
it refers to and how many tokens it expands to. ``\``, ``<``, ``#`` and ``:``
open control strings, so inside texts and roles they are written with a
backslash before them; :func:`read_turn` undoes this exactly. The loss mask
lists the character ranges that hold the assistant's own words.

Turns are formatted one by one, so a conversation of any length needs no task
to hold it; its text is that of its turns in order.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TYPE = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
IMAGE_PATCH = 28
"""Side in pixels of the square of an image that one token stands for."""
AUDIO_TOKENS_PER_SECOND = 12.5
TOKENS_PER_PAGE = 600

OPENS_CONTROL = re.compile(r"[\\<#:]")
ESCAPED = re.compile(r"\\([\\<#:])")
TURN = re.compile(r"### ((?:\\.|[^\\:])*): (.*)</turn>\n", re.DOTALL)
PLACEHOLDER = re.compile(r"(?<!\\)((?:\\\\)*)<[a-z]+ \d+>")


def escape(text: str) -> str:
    return OPENS_CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class TurnWriter:
    """Visits the content parts of one turn and collects its text, attachments and loss ranges."""

    def __init__(self, role: str | None):
        self.role = role or ""
        self.text = f"### {escape(self.role)}: "
        self.attachments: list[dict] = []
        self.loss: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_file)(part)

    def visit_text(self, part: dict) -> None:
        start = len(self.text)
        self.text += escape(part["text"] or "")
        if self.role == "assistant" and len(self.text) > start:
            self.loss.append({"start": start, "end": len(self.text)})

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / IMAGE_PATCH) for side in ("width", "height"))
        self.attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * TOKENS_PER_PAGE)

    def visit_file(self, part: dict) -> None:
        """Anything of another type, which no token stands for."""
        self.attach("file", part, 0)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.attachments.append({"number": len(self.attachments) + 1, "type": kind, "ref": part["ref"], "tokens": tokens})
        self.text += f"<{kind} {len(self.attachments)}>"

    def end(self) -> str:
        return self.text + "</turn>\n"


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, placeholders left out."""
    role, body = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(PLACEHOLDER.sub(r"\1", body))


_ATTACHMENTS = pa.list_(pa.struct([("number", pa.int32()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_turns(turns: DataFrame) -> DataFrame:
    """One formatted row per turn: ``(conv_id, turn, formatted, loss, attachments, attachment_tokens)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``text``, or typed
    parts in ``content`` (:data:`PART_TYPE`), or both, the text then coming
    first. Null texts and roles are empty; other columns are ignored. Repeated
    rows are turns of their own.
    """
    parts = F.col("content") if "content" in turns.columns else F.lit(None)
    wanted = turns.select(
        "conv_id", "turn", F.col("role").cast("string").alias("role"),
        (F.col("text") if "text" in turns.columns else F.lit(None)).cast("string").alias("text"),
        parts.cast(PART_TYPE).alias("content"),
    )

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            writers = []
            for role, text, content in zip(*(batch.column(c).to_pylist() for c in ("role", "text", "content"))):
                writer = TurnWriter(role)
                for part in [{"type": "text", "text": text}, *(p for p in content or () if p)]:
                    writer.visit(part)
                writers.append(writer)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"), batch.column("turn"), pa.array([w.end() for w in writers], pa.string()),
                    pa.array([w.loss for w in writers], _RANGES), pa.array([w.attachments for w in writers], _ATTACHMENTS),
                    pa.array([sum(a["tokens"] for a in w.attachments) for w in writers], pa.int64()),
                ],
                names=["conv_id", "turn", "formatted", "loss", "attachments", "attachment_tokens"],
            )

    types = dict(turns.dtypes)
    return wanted.mapInArrow(
        per_batch,
        f"conv_id {types['conv_id']}, turn {types['turn']}, formatted string, loss array<struct<start:long,end:long>>, "
        "attachments array<struct<number:int,type:string,ref:string,tokens:long>>, attachment_tokens long",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, one row per ``conv_id``.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)``. The first digest covers role, line feed, text and line
    feed of each turn; the second all text under the loss mask, unescaped, with
    nothing between. Turns follow their number, those without one last; equal
    numbers follow the formatted text. Turns stream through the digests in
    order, so memory does not grow with a conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, n, chars, loss_chars = None, 0, 0, 0

        def row() -> list:
            return [current, n, said.hexdigest(), loss_chars, learned.hexdigest(), chars]

        for batch in batches:
            done = []
            for conv, formatted, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                if not n or conv != current:
                    if n:
                        done.append(row())
                    current, n, chars, loss_chars = conv, 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                role, text = read_turn(formatted)
                said.update(f"{role}\n{text}\n".encode())
                for r in loss:
                    own = unescape(formatted[r["start"] : r["end"]])
                    learned.update(own.encode())
                    loss_chars += len(own)
                n, chars = n + 1, chars + len(formatted)
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*done))))
        if n:
            yield pa.RecordBatch.from_pydict(dict(zip(names, ([v] for v in row()))))

    formatted = format_turns(turns).select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "formatted", "loss")
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
    return ordered.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
