"""Chat conversations as training text with typed content, reversible escapes and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TYPE = "struct<kind:string,text:string,ref:string,units:double>"
FORMATTED = (
    "conv_id long, position long, formatted string, loss array<struct<start:int,end:int>>, "
    "attachments array<struct<kind:string,ref:string,at:int,tokens:long>>, expanded_tokens long"
)
_FORMATTED_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("position", pa.int64()),
        ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        (
            "attachments",
            pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())])),
        ),
        ("expanded_tokens", pa.int64()),
    ]
)
#: Tokens that one unit of an attachment becomes: an image tile, a second of sound, a page of a document.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 600.0}
TURN_END = "<|end|>\n"
_TURN = re.compile(r"<\|turn:((?:[^\\|]|\\.)*)\|>(.*)<\|end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no control string can occur: every one starts with `<|`."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Flattener:
    """Visits the typed parts of one turn and writes them as one string."""

    learn: bool
    tokens_per_unit: dict[str, float]
    text: str = ""
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        getattr(self, f"visit_{kind}", self.visit_attachment)(part)

    def visit_text(self, part: dict) -> None:
        start = len(self.text)
        text = escape(part["text"] or "")
        # a control string must not come about where two parts meet either
        self.text += "\\" + text if self.text.endswith("<") and text.startswith("|") else text
        if self.learn and len(self.text) > start:
            self.loss.append({"start": start, "end": len(self.text)})

    def visit_attachment(self, part: dict) -> None:
        kind = part["kind"]
        tokens = round(self.tokens_per_unit.get(kind, 1.0) * (1.0 if part["units"] is None else part["units"]))
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": len(self.text), "tokens": tokens})
        name = kind.replace("\\", "\\\\").replace("|", "\\|")
        self.text += f"<|{name}:{len(self.attachments)}|>"


def format_conversations(
    turns: DataFrame, learn_roles: tuple[str, ...] = ("assistant",), tokens_per_unit: dict[str, float] | None = None
) -> DataFrame:
    """One formatted string per turn; a conversation's text is its strings put together by position.

    `turns` has conv_id, turn, role and `parts`, a list of typed parts (text,
    image, audio, document or any other kind). Text is escaped so that it
    cannot imitate the template; every other part becomes a numbered
    placeholder, whose reference, place and expanded token count are listed in
    `attachments`. `loss` marks the texts of `learn_roles` as code-point
    ranges of the string. Turns follow `turn` (nulls first, then role and
    text); null roles, texts and parts count as empty, repeated rows stay, and
    other columns are ignored. Rows leave each partition grouped by
    conversation and in order, so a reader can stream them: no conversation is
    ever held whole in memory.
    """
    costs = tokens_per_unit or TOKENS_PER_UNIT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position = object(), 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                position = position + 1 if row["conv_id"] == current else 0
                current, role = row["conv_id"], row["role"] or ""
                head = "<|turn:" + role.replace("\\", "\\\\").replace("|", "\\|") + "|>"
                flat = Flattener(role in learn_roles, costs, head)
                for part in row["parts"] or []:
                    if part:
                        flat.visit(part)
                out.append(
                    {
                        "conv_id": current,
                        "position": position,
                        "formatted": flat.text + TURN_END,
                        "loss": flat.loss,
                        "attachments": flat.attachments,
                        "expanded_tokens": sum(a["tokens"] for a in flat.attachments),
                    }
                )
            yield pa.RecordBatch.from_pylist(out, schema=_FORMATTED_ARROW)

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", F.col("parts").cast(f"array<{PART_TYPE}>").alias("parts")
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts").mapInArrow(run, FORMATTED)


def text_parts(text: str) -> F.Column:
    """A text column as a list with one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def parse_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of a formatted turn; placeholders of attachments stay in the text."""
    role, body = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(body)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, parsed from its formatted turns.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars and loss_sha256 (all text under the loss mask,
    unescaped), and formatted_chars. Expects the row order that
    `format_conversations` gives; digests are updated turn by turn.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, state = [], None

        def close() -> None:
            if state:
                done.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))

        def emit() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if not state or row["position"] == 0:
                    close()
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(row["formatted"])
                learned = "".join(unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss"])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                state[3] += len(learned)
                state[4].update(learned.encode("utf-8", "surrogatepass"))
                state[5] += len(row["formatted"])
            yield emit()
            done = []
        close()
        yield emit()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "position", "formatted", "loss").mapInArrow(run, schema)
