"""License detection by ordered signature rules over whole texts.

A rule is a phrase with a label, a priority and a keyword without which it cannot
match. Keywords found in a text select the rules whose patterns then run. Where
detections overlap, the one of higher priority (then the longer, then the earlier)
suppresses those that lie inside its interval.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wattrise.llm.common import append_columns

#: Phrases whose every occurrence is reported, whatever other rules find around it.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label: (names that stand for themselves, versions). A word ending in ? may be missing.
FAMILIES = {
    "agpl": (["gnu? affero general public license", "agpl"], ["1 0", "3", "3 0"]),
    "lgpl": (["gnu? lesser general public license", "gnu? library general public license", "gnu lgpl", "lgpl"], ["2", "2 0", "2 1", "3", "3 0"]),
    "gpl": (["gnu general public license", "gnu gpl", "gpl"], ["1", "1 0", "2", "2 0", "3", "3 0"]),
    "fdl": (["gnu? free documentation license", "gfdl"], ["1 1", "1 2", "1 3"]),
    "apache": (["apache software? license"], ["1 0", "1 1", "2", "2 0"]),
    "mit": (["mit license", "expat license", "x11 license"], []),
    "bsd": (["bsd license", "bsd style license", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause", "bsd zero? clause", "0bsd"], []),
    "isc": (["isc license"], []),
    "mpl": (["mozilla public license"], ["1 0", "1 1", "2 0"]),
    "epl": (["eclipse public license"], ["1 0", "2 0"]),
    "cddl": (["common development and distribution license", "cddl"], ["1 0", "1 1"]),
    "cpl": (["common public license"], ["1 0"]),
    "eupl": (["european union public licen[cs]e", "eupl"], ["1 0", "1 1", "1 2"]),
    "artistic": (["artistic license"], ["1 0", "2 0"]),
    "bsl": (["boost software license"], ["1 0"]),
    "busl": (["business source license"], ["1 0", "1 1"]),
    "sspl": (["server side public license", "sspl"], ["1", "1 0"]),
    "zlib": (["zlib license", "zlib libpng license"], []),
    "unlicense": (["the unlicense"], []),
    "wtfpl": (["do what the fuck you want to public license", "wtfpl"], ["1", "2"]),
    "psf": (["python software foundation license", "psf license"], ["2", "2 0"]),
    "ofl": (["sil open font license"], ["1 0", "1 1"]),
    "osl": (["open software license"], ["1 0", "2 0", "2 1", "3 0"]),
    "afl": (["academic free license"], ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    "ms-pl": (["microsoft public license"], []),
    "ms-rl": (["microsoft reciprocal license"], []),
    "ecl": (["educational community license"], ["1 0", "2 0"]),
    "upl": (["universal permissive license"], ["1 0"]),
    "odbl": (["open database license", "odbl"], ["1 0"]),
    "pddl": (["public domain dedication and license"], ["1 0"]),
    "cc0": (["cc0", "creative commons zero"], ["1 0"]),
    "cc-by-nc-nd": (["cc by nc nd", "creative commons attribution non commercial no derivatives", "creative commons attribution noncommercial noderivatives"], ["2 0", "2 5", "3 0", "4 0"]),
    "cc-by-nc-sa": (["cc by nc sa", "creative commons attribution non commercial share alike", "creative commons attribution noncommercial sharealike"], ["2 0", "2 5", "3 0", "4 0"]),
    "cc-by-nc": (["cc by nc", "creative commons attribution non commercial", "creative commons attribution noncommercial"], ["2 0", "2 5", "3 0", "4 0"]),
    "cc-by-nd": (["cc by nd", "creative commons attribution no derivatives", "creative commons attribution noderivatives"], ["2 0", "2 5", "3 0", "4 0"]),
    "cc-by-sa": (["cc by sa", "creative commons attribution share alike", "creative commons attribution sharealike"], ["2 0", "2 5", "3 0", "4 0"]),
    "cc-by": (["cc by", "creative commons attribution"], ["2 0", "2 5", "3 0", "4 0"]),
}

#: Names that also mean other things, and so count only where a notice names a license.
SHORT_NAMES = {
    "apache": (["apache", "asl"], ["1 0", "1 1", "2", "2 0"]),
    "mit": (["mit", "expat"], []),
    "bsd": (["bsd"], []),
    "isc": (["isc"], []),
    "zlib": (["zlib"], []),
    "mpl": (["mpl", "mozilla"], ["1 0", "1 1", "2 0"]),
    "epl": (["epl", "eclipse"], ["1 0", "2 0"]),
    "ofl": (["ofl"], ["1 0", "1 1"]),
    "osl": (["osl"], ["1 0", "2 0", "2 1", "3 0"]),
    "afl": (["afl"], ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    "bsl": (["bsl", "boost"], ["1 0"]),
    "busl": (["busl"], ["1 1"]),
    "artistic": (["artistic"], ["1 0", "2 0"]),
    "ms-pl": (["ms pl"], []),
    "ecl": (["ecl"], ["2 0"]),
    "upl": (["upl"], ["1 0"]),
    "psf": (["psf", "python"], ["2 0"]),
    "unlicense": (["unlicense"], []),
}

#: Sentences of license texts and notices that are known for one license: label, phrase, priority.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 90),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies", 85),
    ("mit", "to deal in the software without restriction", 80),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy", 92),
    ("isc", "permission to use copy modify and or? distribute this software for any purpose with or without fee", 90),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 90),
    ("bsd", "redistributions of source code must retain the above copyright notice", 85),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice", 85),
    ("bsd", "nor the names of its contributors may be used to endorse or promote products", 85),
    ("bsd", "all advertising materials mentioning features or use of this software must display", 88),
    ("bsd", "this software is provided by the copyright holders and contributors as is", 80),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors", 90),
    ("zlib", "altered source versions must be plainly marked as such", 88),
    ("zlib", "the origin of this software must not be misrepresented", 88),
    ("apache-2.0", "you may not use this file except in compliance with the license", 70),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license", 75),
    ("apache", "this product includes software developed by the apache software foundation", 70),
    ("gpl", "this program is free software you can redistribute it and or modify it", 80),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty", 78),
    ("gpl", "the licenses for most software are designed to take away your freedom to share and change it", 85),
    ("lgpl", "this library is free software you can redistribute it and or modify it", 80),
    ("lgpl", "this library is distributed in the hope that it will be useful but without any warranty", 78),
    ("agpl", "if your software can interact with users remotely through a computer network", 85),
    ("fdl", "with no invariant sections no front cover texts and no back cover texts", 88),
    ("fdl", "permission is granted to copy distribute and or modify this document", 80),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", 85),
    ("mpl", "incompatible with secondary licenses as defined by the mozilla public license", 85),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", 85),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license", 85),
    ("artistic", "the copyright holder maintains some semblance of artistic control", 85),
    ("ofl", "this font software is licensed under the sil open font license", 85),
    ("ofl", "the fonts including any derivative works can be bundled embedded redistributed", 85),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed", 90),
    ("unlicense", "this is free and unencumbered software released into the public domain", 90),
    ("cc0", "to the extent possible under law the authors? has? waived all copyright and related or neighboring rights", 85),
    ("cc0", "no rights reserved", 50),
    ("cc-by", "you must give appropriate credit provide a link to the license and indicate if changes were made", 70),
    ("cc-by-sa", "you must distribute your contributions under the same license as the original", 75),
    ("cc-by-nc", "you may not use the material for commercial purposes", 75),
    ("cc-by-nd", "you may not distribute the modified material", 75),
    ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer", 90),
    ("json", "the software shall be used for good not evil", 90),
    ("public-domain", "released into the public domain", 60),
    ("public-domain", "dedicated to the public domain", 60),
    ("public-domain", "placed in the public domain", 60),
    ("proprietary", "all rights reserved", 20),
    ("proprietary", "confidential and proprietary", 50),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited", 70),
    ("proprietary", "this software is the proprietary information of", 70),
    ("proprietary", "no part of this publication may be reproduced", 60),
]

#: Words that many rules hold, and so poor keywords.
COMMON = set("license public software general open version v the of".split())

_WORD = rb"[0-9a-z\x80-\xff]"
_GAP = rb"[^0-9a-z\x80-\xff]+"
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


#: What names a license when it stands right before or after a name.
_BEFORE = re.compile(
    rb"(?<!" + _WORD + rb")(?:(?:licen[cs]ed|available|released|distributed|published|offered)" + _GAP + rb"under" + _GAP
    + rb"(?:the" + _GAP + rb")?(?:terms" + _GAP + rb"of" + _GAP + rb"(?:the" + _GAP + rb")?)?"
    rb"|spdx" + _GAP + rb"license" + _GAP + rb"identifier" + _GAP + rb"|licen[cs]e" + _GAP + rb"(?:is" + _GAP + rb")?)\Z"
)
_AFTER = re.compile(_GAP + rb"(?:software" + _GAP + rb")?licen[cs]ed?(?!" + _WORD + rb")")
#: Longest stretch before a name that is looked at for such words.
REACH = 80


@dataclass(frozen=True)
class Rule:
    """A phrase that gives ``label``; with ``near`` only next to words that name a license."""

    label: str
    phrase: str
    priority: int
    near: bool = False

    @property
    def keyword(self) -> bytes:
        """The longest word that every match holds, if possible one that few rules share."""
        sure = [w.rstrip("~") for w in self.phrase.split() if not re.search(r"[?\[]", w)]
        return max(sure, key=lambda w: (w not in COMMON and not w.isdigit(), len(w))).encode()


def phrase_pattern(phrase: str) -> re.Pattern[bytes]:
    """A phrase's words, in order, with only non-word bytes between them.

    A word that ends in ``?`` may be missing, and one in ``~`` may be joined to the next.
    """
    parts = []
    for word in phrase.split():
        optional, joined = word.endswith("?"), "~" in word
        edge = b"" if joined else rb"(?!" + _WORD + rb")"
        body = word.rstrip("?~").encode() + edge + rb"(?:" + _GAP + rb")?"
        parts.append(rb"(?:" + body + rb")?" if optional else body)
    return re.compile(rb"(?<!" + _WORD + rb")" + b"".join(parts))


def signature_rules() -> list[Rule]:
    """All rules: the notices, and each family's names, by themselves and with each version."""
    rules = [Rule(label, phrase, priority) for label, phrase, priority in NOTICES]
    for families, near in ((FAMILIES, False), (SHORT_NAMES, True)):
        for label, (names, versions) in families.items():
            for name in names:
                rules.append(Rule(label, name, 50, near))
                # As in "gpl 3", "gpl version 3", "gpl v3" and "gplv3".
                rules += [Rule(f"{label}-{v.replace(' ', '.')}", f"{name}~ version? v~? {v}", 80, near) for v in versions]
    return sorted(rules, key=lambda r: (-r.priority, r.label, r.phrase))


Detection = tuple[int, int, str, int]  # start and end byte, label, priority


def _in_context(data: bytes, m: re.Match[bytes], rule: Rule) -> Detection | None:
    """A match together with the words beside it that name a license, which make it surer."""
    start, end = m.span()
    while end > start and not _IN_WORD[data[end - 1]]:
        end -= 1
    reach = max(0, start - REACH)
    before, after = _BEFORE.search(data[reach:start]), _AFTER.match(data, end)
    if not before and not after:
        return None if rule.near else (start, end, rule.label, rule.priority)
    return reach + before.start() if before else start, after.end() if after else end, rule.label, rule.priority + 10


def _rank(d: Detection) -> tuple:
    return -d[3], d[0] - d[1], d[0], d[2]


def suppress_contained(found: Iterable[Detection]) -> list[Detection]:
    """Drop each detection that lies inside one of higher rank."""
    kept: list[Detection] = []
    group: list[Detection] = []  # detections that overlap one another in a chain

    def close() -> None:
        own: list[Detection] = []
        for d in sorted(group, key=_rank):
            if not any(k[0] <= d[0] and d[1] <= k[1] for k in own):
                own.append(d)
        kept.extend(sorted(own))
        group.clear()

    end = 0
    for d in sorted(set(found)):
        if d[0] >= end:
            close()
        group.append(d)
        end = max(end, d[1])
    close()
    return kept


class Scanner:
    """Finds word counts, base phrases and ranked license detections in texts."""

    def __init__(self) -> None:
        self._base = [(phrase_pattern(p), label, p.split()[0].encode()) for p, label in BASE_PHRASES.items()]
        self._rules: dict[bytes, list[tuple[re.Pattern[bytes], Rule]]] = {}
        for rule in signature_rules():
            self._rules.setdefault(rule.keyword, []).append((phrase_pattern(rule.phrase), rule))

    def scan(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        data = (text or "").encode().lower()  # of bytes: A-Z only
        inside = _IN_WORD[np.frombuffer(data, dtype=np.uint8)]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        words = np.flatnonzero(first)

        def rows(found: Iterable[Detection]) -> list[dict]:
            own = list(found)
            if not own:
                return []
            starts = np.searchsorted(words, [d[0] for d in own])
            ends = np.searchsorted(words, [d[1] for d in own])
            return [
                {"label": d[2], "first_word": int(a), "end_word": int(b), "priority": d[3]}
                for d, a, b in zip(own, starts, ends)
            ]

        base = [
            (m.start(), m.end(), label, 100)
            for pattern, label, word in self._base
            if word in data
            for m in pattern.finditer(data)
        ]
        found = [
            d
            for keyword, rules in self._rules.items()
            if keyword in data
            for pattern, rule in rules
            for m in pattern.finditer(data)
            if (d := _in_context(data, m, rule))
        ]
        return len(words), rows(sorted(base)), rows(suppress_contained(found))


FOUND = "array<struct<label:string,first_word:int,end_word:int,priority:int>>"


def detect_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add what the license rules find in each whole text (null: empty).

    ``n_words`` counts the words; ``base`` lists every place of a base phrase and
    ``detections`` the rules' surviving matches, each as a half-open range of words.
    """

    def start() -> Callable[[list], Iterable[tuple]]:
        scanner = Scanner()
        return lambda texts: map(scanner.scan, texts)

    return append_columns(df, [text], start, f"n_words bigint, base {FOUND}, detections {FOUND}")
