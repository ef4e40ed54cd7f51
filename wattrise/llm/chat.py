"""Chat formatting: conversations become marked text segments with loss flags.

A finite-state machine over roles checks the order of turns while a conversation
streams by, and a declarative template says what stands around each turn and which
texts a model learns from. Texts are escaped so that none can forge a mark, and the
output can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattrise.llm.common import stream_rows


@dataclass(frozen=True)
class Template:
    """How turns are written: the marks around a text, by role, and whose texts bear loss.

    ``marks`` holds the opening mark of each role; roles without one use ``other``
    with their name in it. Every mark starts with one of the characters in
    ``reserved``, which escaped texts never hold.
    """

    marks: dict[str, str] = field(
        default_factory=lambda: {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
    )
    other: str = "### Role {}: "
    close: str = " </turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    #: next state by state and role; a role that is missing breaks the order.
    order: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "told", "user": "asked"},
            "told": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final: frozenset[str] = frozenset({"answered"})
    reserved: str = "#<"


ESCAPE = "\\"


def escape(text: str, template: Template) -> str:
    """Write the escape character twice and each reserved character as its number."""
    text = text.replace(ESCAPE, ESCAPE * 2)
    for k, c in enumerate(template.reserved):
        text = text.replace(c, f"{ESCAPE}{k}")
    return text


def unescape(text: str, template: Template) -> str:
    back = {str(k): c for k, c in enumerate(template.reserved)} | {ESCAPE: ESCAPE}
    return re.sub(r"\\(.)", lambda m: back[m[1]], text, flags=re.S)


SEGMENTS = "conv_id bigint, seq bigint, segment string, kind string, loss boolean, state string"


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", template: Template | None = None
) -> DataFrame:
    """Text segments of each conversation, in order within its partition.

    Input rows are turns with ``role`` and ``text`` (null: empty); turns with equal
    numbers follow by role and text. One turn gives three rows: its opening mark, its
    escaped text and its closing mark; ``loss`` is true for texts to learn from.
    ``state`` is the machine's state after the turn, ``broken`` from the first turn
    out of order on; nothing is left out. Conversations stream through sorted
    partitions, so a single one may be longer than a task's memory.
    """
    form = template or Template()
    rows = turns.select(
        F.col(key).cast("bigint").alias("conv_id"),
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def run(turns: Iterator[tuple]) -> Iterator[tuple]:
        current, state, seq = object(), "start", 0
        for conv, _, role, text in turns:
            if conv != current:
                current, state, seq = conv, "start", 0
            state = form.order.get(state, {}).get(role, "broken")
            mark = form.marks.get(role) or form.other.format(escape(role, form))
            for kind, piece in (("open", mark), ("text", escape(text, form)), ("close", form.close)):
                yield conv, seq, piece, kind, kind == "text" and role in form.learned, state
                seq += 1

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return stream_rows(ordered, run, SEGMENTS)


def read_turns(segments: DataFrame, template: Template | None = None) -> DataFrame:
    """Read the turns back from formatted segments, in their order.

    Takes rows as ``format_conversations`` gives them. Roles come from the opening
    marks and texts are unescaped; ``formatted_chars`` counts the turn's output.
    """
    form = template or Template()
    roles = {mark: role for role, mark in form.marks.items()}
    before, after = form.other.split("{}")

    def run(pieces: Iterator[tuple]) -> Iterator[tuple]:
        role, text, learned, chars = "", "", False, 0
        for conv, _, piece, kind, loss, state in pieces:
            chars += len(piece)
            if kind == "open":
                role = roles.get(piece)
                if role is None:
                    role = unescape(piece[len(before) : len(piece) - len(after)], form)
            elif kind == "text":
                text, learned = unescape(piece, form), loss
            else:
                yield conv, role, text, learned, chars, state
                chars = 0

    return stream_rows(segments, run, TURNS)


TURNS = "conv_id bigint, role string, text string, loss boolean, formatted_chars bigint, state string"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, valid boolean"
)


def conversation_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row for each conversation: counts and SHA-256 digests of its turns and learned texts.

    Takes turns as ``read_turns`` gives them, a conversation's rows in succession.
    ``valid`` tells whether the roles' order was kept up to an allowed end.
    """
    final = (template or Template()).final

    def run(turns: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(turns, key=itemgetter(0)):
            n = learned = chars = 0
            whole, loss_only, state = hashlib.sha256(), hashlib.sha256(), ""
            for _, role, text, loss, size, state in own:
                whole.update(f"{role}\n{text}\n".encode())
                if loss:
                    learned += len(text)
                    loss_only.update(text.encode())
                n, chars = n + 1, chars + size
            yield conv, n, whole.hexdigest(), learned, loss_only.hexdigest(), chars, state in final

    return stream_rows(turns, run, DIGESTS)
