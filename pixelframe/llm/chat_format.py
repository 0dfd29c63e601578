"""Formatting conversations for training with any chat template, known only by what it writes.

A template is a function from turns to a text. Rendering one turn more at a time and comparing consecutive outputs shows
where each turn lies, and rendering the turn once more with a mark in place of its text shows where that text lies. Both
work without knowing the template. Some templates rewrite what earlier turns said, for example to drop reasoning. Then an
output doesn't begin with the one before, and the conversation gives several training texts, so that every reply is
learned after exactly the history that a model would see.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[Sequence[Turn]], str]

#: Stands for a turn's text while its place is sought. Unicode gives this character no meaning.
MARK = "\ufdd0"
END = " </turn>\n"
_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_SIGN = re.compile(r"[^A-Za-z0-9]")


def marked_turns(turns: Sequence[Turn]) -> str:
    """A template that writes ``### role: text </turn>`` lines.

    A backslash goes before every control string within a text and before every backslash, so texts come back
    unchanged from :func:`read_marked_turns`.
    """
    return "".join(f"### {_SIGN.sub(_escape, role)}: {_CONTROL.sub(_escape, text)}{END}" for role, text in turns)


def _escape(found: re.Match) -> str:
    return "\\" + found[0]


def unescape(text: str) -> str:
    """A text as it was before :func:`marked_turns` wrote it."""
    return _ESCAPED.sub(r"\1", text)


def read_marked_turns(text: str) -> list[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    turns = (line.removeprefix("### ").partition(": ") for line in text.split(END)[:-1])
    return [(unescape(role), unescape(own)) for role, _, own in turns]


def _own_text(render: Template, history: Sequence[Turn], role: str, after: str) -> tuple[int, int]:
    """Where the last turn's text lies in ``after``: all of it but what surrounds a mark in its place."""
    marked = render([*history, (role, MARK)])
    start = marked.rfind(MARK)
    if start < 0:
        raise ValueError("the template leaves out or changes the text of its last turn")
    return start, len(after) - (len(marked) - start - len(MARK))


def render_turns(turns: Sequence[Turn], render: Template, near: int = 32) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Training texts of a conversation, each with ``(turn, start, end)`` for the texts of turns that are new in it.

    There is one training text unless the template rewrites history. In long conversations turns are located by the
    ``near`` turns before them, so the work grows with their length and not its square. That holds only if the pieces
    found make up the whole output; otherwise every turn is rendered after its whole history.
    """
    if len(turns) > near:
        spans, pieces, at = [], [], 0
        for i, turn in enumerate(turns):
            history = turns[max(0, i - near):i]
            before, after = render(history), render([*history, turn])
            start, end = _own_text(render, history, turn[0], after)
            spans.append((i, at + start - len(before), at + end - len(before)))
            pieces.append(after[len(before):])
            at += len(pieces[-1])
        if (whole := render(turns)) == "".join(pieces):
            return [(whole, spans)]
    outputs, before, spans = [], "", []
    for i, turn in enumerate(turns):
        after = render(turns[:i + 1])
        if i and not after.startswith(before):
            outputs.append((before, spans))
            spans = []
        spans.append((i, *_own_text(render, turns[:i], turn[0], after)))
        before = after
    return [*outputs, (before, spans)]


def format_conversations(turns: DataFrame, render: Template = marked_turns, learned: Sequence[str] = ("assistant",),
                         near: int = 32) -> DataFrame:
    """Training texts for ``turns(conv_id, turn, role, text)``: ``(conv_id, part, text, loss, rewrites)``.

    ``loss`` lists the places (``start``, ``end``, in code points) of what is to be learned: each text of a ``learned``
    role, once. ``rewrites`` says whether the template changes earlier turns; only then does a conversation have more
    than one ``part``. Null roles and texts are empty. Turns come by number, then role and text, and repeated rows are
    turns of their own. A conversation must fit in a task's memory, as it must in a model's.
    """
    place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("loss", place),
                        ("rewrites", pa.bool_())])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for conv_id, said in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    own = [(t["role"], t["text"]) for t in said]
                    outputs = render_turns(own, render, near)
                    rows += [(conv_id, part, text, [{"start": s, "end": e} for i, s, e in spans if own[i][0] in learned],
                              len(outputs) > 1) for part, (text, spans) in enumerate(outputs)]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    said = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("said"))
    return whole.mapInArrow(formatted, "conv_id long, part int, text string, "
                                       "loss array<struct<start: long, end: long>>, rewrites boolean")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the outputs: all turns, and the learned text."""
    fields = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(*batch.columns):
                text = text.as_py()
                said = read_marked_turns(text)
                learned = "".join(unescape(text[p["start"]:p["end"]]) for p in loss.as_py())
                rows.append((conv_id.as_py(), len(said), _sha256("".join(f"{role}\n{own}\n" for role, own in said)),
                             len(learned), _sha256(learned), len(text)))
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return format_conversations(turns).select("conv_id", "text", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
