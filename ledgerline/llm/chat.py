"""Format conversations as training texts, with the spans a model should learn.

``INSTRUCTIONS`` marks turns with control strings. Where a message contains one
of them, ``escape`` breaks it up with a backslash, so a message can't end its
own turn; ``read_turns`` takes a formatted text apart again without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import ship_package
from ledgerline.llm.templates import compile_template

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ANS]", "[ROLE]", "[SAYS]", "[/ROLE]"]

INSTRUCTIONS = (
    "<s>{% for m in messages %}"
    "{% if m.role == 'user' %}[INST] {{ m.text | escape }} [/INST]"
    "{% elif m.role == 'assistant' %}[ANS] {% generation %}{{ m.text | escape }}{% endgeneration %} </s>"
    "{% elif m.role == 'system' %}<<SYS>> {{ m.text | escape }} <</SYS>>"
    "{% else %}[ROLE] {{ m.role | escape }} [SAYS] {{ m.text | escape }} [/ROLE]{% endif %}"
    "{% endfor %}"
)

_RISKY = re.compile("|".join([r"\\", *map(re.escape, CONTROLS)]))
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[ANS\] (?P<assistant>.*?) </s>|<<SYS>> (?P<system>.*?) <</SYS>>"
    r"|\[ROLE\] (?P<role>.*?) \[SAYS\] (?P<text>.*?) \[/ROLE\]",
    re.S,
)
_FORMATTED = "conv_id long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    """Text without control strings: a backslash follows their first character, and backslashes are doubled."""
    return _RISKY.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a text formatted with ``INSTRUCTIONS``."""
    turns = []
    for m in _TURN.finditer(formatted):
        role, text = (m["role"], m["text"]) if m.lastgroup == "text" else (m.lastgroup, m[m.lastgroup])
        turns.append((unescape(role), unescape(text)))
    return turns


def format_conversations(messages: DataFrame, template: str = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``text`` and ``loss_spans`` (characters, end exclusive).

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are taken in order
    of turn, NULL first, and equal turns by role and text; repeated rows are turns of their own. NULL roles and texts
    are empty. Rows are streamed in that order, so a task holds one conversation at a time, and its formatted text is
    one string, whose size Spark limits to 2 GB. An empty table gives no rows.
    """
    ship_package(messages.sparkSession)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = compile_template(template, {"escape": escape})
        done: list[tuple] = []
        size = 0
        current: int | None = None
        turns: list[dict[str, str]] = []

        def close() -> int:
            out = formatted(messages=turns)
            done.append((current, len(turns), out.text, [{"start": a, "end": b} for a, b in out.spans]))
            return out.length

        def flush() -> pa.RecordBatch:
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = pa.int64(), pa.int64(), pa.string(), span
            names = ["conv_id", "n_turns", "text", "loss_spans"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if turns and conv != current:
                    size += close()
                    turns = []
                    if size > 4_000_000:
                        yield flush()
                        done, size = [], 0
                current = conv
                turns.append({"role": role or "", "text": text or ""})
        if turns:
            close()
        if done:
            yield flush()

    rows = messages.select(F.col("conv_id").cast("long"), F.coalesce("role", F.lit("")).alias("role"), "text", "turn")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, _FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum them up.

    Per conversation: ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed for every turn; ``loss_chars``
    and ``loss_sha256`` of the unescaped text inside the loss spans; ``formatted_chars``.
    """
    ship_package(formatted.sparkSession)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in range(3))):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = digest("".join(f"{role}\n{content}\n" for role, content in turns))
                rows.append((conv, len(turns), said, len(loss), digest(loss), len(text)))
            types = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(read, schema)
