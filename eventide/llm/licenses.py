"""Licence notices in texts, with spelling errors allowed.

A notice with at most ``k`` edits still holds one of its ``k + 1`` parts
unchanged.  So plain searches for the parts find every place where it may
stand, and only those places are matched with errors.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word sequences that are a notice as they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short notices that may hold errors: text in lower case, label, edits allowed.
NOTICES = [
    ("general public license", "gpl", 2),
    ("gnu lesser general public license", "lgpl", 3),
    ("gnu library general public license", "lgpl", 3),
    ("gnu affero general public license", "agpl", 3),
    ("gnu free documentation license", "gfdl", 3),
    ("all rights reserved", "reserved", 2),
    ("licensed under the apache license", "apache", 3),
    ("released under the mit license", "mit", 2),
    ("licensed under the mit license", "mit", 2),
    ("permission is hereby granted free of charge", "mit", 4),
    ("permission to use copy modify and or distribute this software", "isc", 4),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("mozilla public license", "mpl", 2),
    ("eclipse public license", "epl", 2),
    ("boost software license", "boost", 2),
    ("creative commons attribution", "cc-by", 2),
    ("creative commons attribution sharealike", "cc-by-sa", 3),
    ("creative commons attribution share alike", "cc-by-sa", 3),
    ("creative commons attribution noncommercial", "cc-by-nc", 3),
    ("creative commons attribution non commercial", "cc-by-nc", 3),
    ("creative commons attribution noderivatives", "cc-by-nd", 3),
    ("dedicated to the public domain", "public-domain", 3),
]
#: What follows "SPDX-License-Identifier:", as words, with the labels.
IDENTIFIERS = {"agpl": "agpl", "apache": "apache", "bsd": "bsd", "bsl": "boost", "cc by": "cc-by",
               "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa",
               "cc0": "public-domain", "epl": "epl", "gfdl": "gfdl", "gpl": "gpl", "isc": "isc",
               "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "public-domain"}
NOTICES += [(f"spdx license identifier {name}", label, 0) for name, label in IDENTIFIERS.items()]

#: A-Z in lower case, the rest of ASCII but digits and letters as spaces.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def normal_words(text: str | None) -> str:
    """The words of ``text`` in lower case (A-Z only), one space between them."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS)
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    return words.strip().decode("utf-8", "replace")


def _places(words: str, part: str) -> Iterator[int]:
    at = words.find(part)
    while at >= 0:
        yield at
        at = words.find(part, at + 1)


def _apart(found: set[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Of (edits, start, end) those with the fewest edits that don't overlap."""
    taken: list[tuple[int, int]] = []
    for edits, start, end in sorted(found):
        at = bisect.bisect(taken, (start, end))
        if (not at or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
            taken.insert(at, (start, end))
            yield edits, start, end


def _outermost(found: list[tuple]) -> Iterator[tuple]:
    """Of (start, end, ...) those that don't lie inside another."""
    reach = -1
    for span in sorted(found, key=lambda f: (f[0], -f[1])):
        if span[1] > reach:
            reach = span[1]
            yield span


class NoticeSearch:
    """Finds ``phrases`` word by word and ``notices`` within their edits."""

    def __init__(self, phrases: dict[str, str] | None = None,
                 notices: list[tuple[str, str, int]] | None = None):
        self.phrases = PHRASES if phrases is None else phrases
        self.notices = []
        for notice, label, edits in NOTICES if notices is None else notices:
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            parts = [(notice[i:j], i) for i, j in zip(cuts, cuts[1:])]
            pattern = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}")
            self.notices.append((notice, label, edits, parts, pattern))

    def _fuzzy(self, words: str) -> Iterator[tuple[int, int, str, int, int]]:
        for notice, label, edits, parts, pattern in self.notices:
            found = set()
            for at in {at - shift for part, shift in parts for at in _places(words, part)}:
                match = pattern.search(words, max(0, at - edits), at + len(notice) + edits)
                if match:
                    found.add((sum(match.fuzzy_counts), *match.span()))
            for errors, start, end in _apart(found):
                yield start, end, label, errors, len(notice)

    def spans(self, text: str | None) -> tuple[int, list[dict]]:
        """(number of words, notices found).  Each notice has its label, its
        first word (from 0), how many words it takes, its edits, whether it is
        one of the exact phrases, and its likeness to the notice, up to 1.  A
        notice inside a longer one is left out, an exact phrase never.  Time
        grows in step with the text."""
        words = normal_words(text)
        if not words:
            return 0, []
        found, exact, padded = [], set(), f" {words} "
        for phrase, label in self.phrases.items():
            for at in _places(padded, f" {phrase} "):
                exact.update((label, c) for c in range(at, at + len(phrase)))
                found.append((label, at, at + len(phrase), 0, True, 1.0))
        for start, end, label, edits, size in _outermost(list(self._fuzzy(words))):
            if not any((label, c) in exact for c in range(start, end)):
                found.append((label, start, end, edits, False, 1 - edits / size))
        found.sort(key=lambda f: (f[1], f[0], f[2]))
        spans, at, word = [], 0, 0
        for label, start, end, edits, phrase, likeness in found:
            word, at = word + words.count(" ", at, start), start
            spans.append({"label": label, "word": word,
                          "words": words.count(" ", start, end) + 1, "edits": edits,
                          "phrase": phrase, "likeness": likeness})
        return words.count(" ") + 1, spans


def notices(text: Column, phrases: dict[str, str] | None = None,
            fuzzy: list[tuple[str, str, int]] | None = None) -> Column:
    """``n_words`` and ``spans`` of a text column, as a struct; null and empty
    texts have no words and no spans.  See ``NoticeSearch.spans``."""
    search = NoticeSearch(phrases, fuzzy)

    @F.pandas_udf("n_words long, spans array<struct<label string, word long, words long, "
                  "edits int, phrase boolean, likeness double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([search.spans(t) for t in texts], columns=["n_words", "spans"])

    return scan(text)


def with_notices(docs: DataFrame, text: str = "text", name: str = "notices", **lists) -> DataFrame:
    """``docs`` with the licence notices of each whole text in column ``name``; a
    column that has this name already is replaced."""
    return docs.withColumn(name, notices(F.col(text), **lists))
