"""Personal data in whole texts, also where it is disguised, with exact source offsets.

Plain identifiers are found in the text as it stands. Texts that show a disguise
(look-alike characters, spelled digits, "at" and "dot" for the signs) also pass
through a chain of rewriting steps, each of which keeps its edits, so what is found in
the rewritten text maps back to the original.

Every span has a confidence. "At" and "dot" as plain words also stand in ordinary sentences,
so an address made of them is sure only where something announces it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattrise.llm.common import append_columns

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_TAIL = re.compile(rf"{_LOCAL}+\Z")
# Possessive runs: a digit run that fails once fails from each of its later digits too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @ signs so that long words cost no rescans."""
    done, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > done and text[first - 1] in _LOCAL_CHARS:
            first -= 1
        m = _EMAIL.match(text, first) if first < at else None
        if m:
            yield m.start(), m.end(), "email"
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))


_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def identifiers(text: str) -> list[Span]:
    """Every plain email address, IPv4 address, card number and phone number."""
    found = list(_emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return found


#: Cyrillic and Greek letters that look like Latin ones, each pair side by side.
LOOK_ALIKES = "аaеeоoрpсcхxуyіiјjѕsԁdАAВBЕEКKМMНHОOРPСCТTХXοoαaνvρpΑAΒBΕEΖZΗHΙIΚKΜMΝNΟOΡPΤTΥYΧX"
#: Full-width forms of ASCII, and other dashes, full stops and plus or at signs.
_SIGNS = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | dict(zip("‐‑‒–。․﹫﹢", "----..@+"))
_SAME = dict(zip(LOOK_ALIKES[::2], LOOK_ALIKES[1::2])) | _SIGNS
_SAME_TABLE = str.maketrans(_SAME)
_ODD = re.compile("[" + "".join(map(re.escape, _SAME)) + "]")

DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine oh".split(), "01234567890"))
_NUMBER = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"\b{_NUMBER}(?:[ -]{_NUMBER}){{2,}}\b", re.I)
_DOT_WORD = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_DOT = re.compile(rf"(?<=[A-Za-z0-9]){_DOT_WORD}(?=[A-Za-z0-9])", re.I)
_AT_BRACKETS = re.compile(r"(?<=[A-Za-z0-9])\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*(?=[A-Za-z0-9])", re.I)
#: A bare "at" is also a word of plain text: it counts only before a disguised dot.
_AT_WORD = re.compile(rf"(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+{_DOT_WORD}[A-Za-z0-9])", re.I)
#: Spelled numbers with disguised dots between them, however short each number is.
_NUMBERS = rf"{_NUMBER}(?:[ -]{_NUMBER})*"
_DOT_BETWEEN = re.compile(_DOT_WORD, re.I)
_SPELLED_DOTS = re.compile(rf"\b{_NUMBERS}(?:{_DOT_WORD}{_NUMBERS})+\b", re.I)
_WORDS_FOR_SIGNS = re.compile(r"[a-z]\s+(?:at|dot)\s+(?=[a-z])", re.I)
#: What stands before an address that is written out: a word for mail or contact, or a colon or bracket.
_ANNOUNCED = re.compile(r"(?:\b(?:e-?mail|mail|contact|address|write|reach)\b[^.!?\n]*|[:<(\[]\s*)\Z", re.I)
_PLUS = re.compile(r"\bplus\s+(?=[0-9])", re.I)
_HINTS = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]|\sdot\s|\bplus\s+[0-9]", re.I)


class Rewritten:
    """A text under rewriting, with the edits of every step."""

    def __init__(self, text: str) -> None:
        self.text = text
        #: For each step the edits' new starts, new ends, old starts and old ends.
        self.steps: list[tuple[list[int], list[int], list[int], list[int]]] = []

    def replace(self, pattern: re.Pattern[str], by: Callable[[str], str]) -> None:
        """Replace each match; all new characters stand for the whole match."""
        parts, edits, done, size = [], ([], [], [], []), 0, 0
        for m in pattern.finditer(self.text):
            new = by(m[0])
            size += m.start() - done
            for column, place in zip(edits, (size, size + len(new), *m.span())):
                column.append(place)
            parts += [self.text[done : m.start()], new]
            size, done = size + len(new), m.end()
        if parts:
            self.text = "".join([*parts, self.text[done:]])
            self.steps.append(edits)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The range of the first text that a range of the present one stands for."""
        for new_starts, new_ends, old_starts, old_ends in reversed(self.steps):
            k, n = bisect_right(new_starts, start) - 1, bisect_right(new_starts, end - 1) - 1
            if k >= 0:
                start = old_starts[k] if start < new_ends[k] else start - new_ends[k] + old_ends[k]
            if n >= 0:
                end = old_ends[n] if end <= new_ends[n] else end - new_ends[n] + old_ends[n]
        return start, end


def _digits(words: str) -> str:
    return "".join(DIGIT_WORDS[w] for w in re.split("[ -]", words.lower()))


def _dotted(words: str) -> str:
    return ".".join(map(_digits, _DOT_BETWEEN.split(words)))


def _confidence(text: str, start: int, end: int) -> float:
    """How surely a disguised span is one: less where it rests on plain words that nothing announces."""
    signs = "@" in text[start:end] or not _WORDS_FOR_SIGNS.search(text, start, end)
    if signs or _ANNOUNCED.search(text[max(0, start - 40) : start]):
        return 0.9
    return 0.5


def disguised(text: str) -> list[Span]:
    """Identifiers that show only once look-alikes, spelled digits and signs are undone.

    An address that ends in a single letter is none.
    """
    odd = not text.isascii() and _ODD.search(text)
    spelled = _SPELLED.search(text)
    if not (odd or spelled or _HINTS.search(text)):
        return []
    r = Rewritten(text.translate(_SAME_TABLE) if odd else text)
    r.replace(_SPELLED_DOTS, _dotted)
    r.replace(_SPELLED, _digits)
    r.replace(_AT_WORD, lambda _: "@")
    r.replace(_AT_BRACKETS, lambda _: "@")
    r.replace(_DOT, lambda _: ".")
    r.replace(_PLUS, lambda _: "+")
    return [(*r.source(a, b), kind) for a, b, kind in identifiers(r.text) if kind != "email" or r.text[b - 2] != "."]


def _beyond(spans: Iterable[Span], plain: Iterable[Span]) -> list[Span]:
    """Those of the spans that hold text which no plain one covers."""
    starts, ends = [], []
    for a, b, _ in sorted(plain):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return [s for s in spans if not (k := bisect_right(starts, s[0])) or ends[k - 1] < s[1]]


def personal_spans(text: str | None) -> list[dict]:
    """All spans by start and kind: plain ones, and disguised ones that reach beyond these.

    A partly disguised identifier can show a plain one inside it; both are listed then.
    """
    if not text:
        return []
    plain = identifiers(text)
    spans = [(a, KINDS.index(kind), b, True, 1.0) for a, b, kind in plain]
    spans += [(a, KINDS.index(kind), b, False, _confidence(text, a, b)) for a, b, kind in _beyond(disguised(text), plain)]
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": p, "confidence": c} for a, k, b, p, c in sorted(set(spans))]


SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean,confidence:double>>"
#: Spans less sure than this are reported but not masked.
LEAST_CONFIDENCE = 0.6


def find_personal_data(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: where each whole text holds personal data, in code points, end exclusive.

    A null or empty text has none. ``plain`` is false for what a disguise hid, and
    ``confidence`` from 0 to 1 says how surely it did.
    """
    return append_columns(df, [text], lambda: lambda texts: ((personal_spans(t),) for t in texts), f"`{spans}` {SPANS}")


def _mask(text: str | None, spans: Iterable[dict]) -> str | None:
    if text is None:
        return None
    out, done = [], 0
    for s in spans:
        if s["start"] >= done:
            out += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def mask_personal_data(df: DataFrame, text: str = "text", least: float = LEAST_CONFIDENCE) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind in brackets, as ``[EMAIL]``.

    Spans with less than the ``least`` confidence stay.
    Of overlapping spans the first names the kind and all are removed. Null stays null.
    """

    def masked_text(value: str | None) -> str | None:
        return _mask(value, (s for s in personal_spans(value) if s["confidence"] >= least))

    masked = append_columns(df, [text], lambda: lambda texts: ((masked_text(t),) for t in texts), f"`{text}` string")
    return masked.select(*(F.col(f"`{c}`") for c in df.columns))
